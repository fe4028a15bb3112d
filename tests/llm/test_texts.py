"""Text operators against brute force, on small rows made up for the tests."""

import collections
import hashlib
import math
import os
import zlib

import pytest
from pyspark.sql import functions as F

from adlift.llm import backoff_model, blocks, mixing, near_duplicates, packing, quality_rules, repeated_passages, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, component_id string"


def _prose(seed: int, n: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))


def _edited(text: str, every: int) -> str:
    return " ".join(w if i % every else f"x{i}" for i, w in enumerate(text.split(), 1))


@pytest.fixture(scope="module")
def texts() -> list:
    long = _prose(1, 300)
    return [None, "", " \t\n", "one", "One", "two words", "a b c d e", long, long, long.upper(), _edited(long, 60),
            _edited(long, 9), _prose(2, 40) + " " + " ".join(long.split()[50:90]), "same " * 80,
            "line one\nline one\nline two é ß x", _prose(3, 9000), "odd space naïve İstanbul 42nd it's <|endoftext|>",
            *(_prose(i, 60) for i in range(10, 20))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts under clashing extra columns; sources repeat and one is null."""
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], "extra", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text, lower=False):
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "block_count", lambda *_: 4)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = _words(text)
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            if window in seen:
                gone[a:a + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.passage_digest(docs).collect()} == want
    whole = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert all(whole[i].text == t for i, t in enumerate(texts) if not want[i][1])


def test_long_neighbours_are_cut_by_bytes(spark):
    """Rows made up for the test: a hundred long texts with neighbouring keys among short ones."""
    docs = spark.range(4000).select("id", F.expr("repeat('x', if(id between 700 and 799, 20000, 50))").alias("text"))
    count = blocks.block_count(docs, block_bytes=100_000)
    sizes = blocks.ordered_blocks(docs, "id", count).groupBy("_block").agg(
        F.sum(F.length("text") + blocks.ROW_BYTES).alias("size"), F.min("id").alias("low"), F.max("id").alias("high"))
    found = sizes.orderBy("_block").collect()
    assert max(r.size for r in found) <= 200_000
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        w = _words(text, lower=True)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_scores_follow_the_smoothed_counts(docs, texts):
    counts = collections.Counter()
    tokens = [[*_words(t, lower=True), None] for t in texts]
    for i, words in enumerate(tokens):
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update(words)
    total, distinct = sum(counts.values()), len(counts)
    for r in backoff_model.held_out_scores(docs).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words)) and r.score < 0


def test_arc_weights_sum_to_one():
    """After a state, all known words and the unknown class share exactly 1."""
    import numpy as np

    counts, after = np.array([5.0, 2.0, 1.0, 1.0, 0.0]), np.array([3.0, 0.0, 1.0, 0.0, 0.0])
    vocabulary = backoff_model.Vocabulary(tokens=9, words=4, once=2, twice=1)
    steps = backoff_model.Automaton(after, np.full(5, 4.0), counts, vocabulary, backoff=2.0).steps()
    assert (10 ** steps).sum() == pytest.approx(1)


def test_mix_meets_its_targets(docs, texts):
    out = mixing.mix_sources(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in out}
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in out:
        source = ["b", "a", None][r.doc_id % 3]
        assert r.size == len(_words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert all(abs(taken[s] - target[s]) <= 300 for s in size if s != "b")


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_pieces(packing.token_pieces(docs, packing.default_tokenizer()), 1).collect()
    sequences, ids = collections.defaultdict(list), collections.defaultdict(bytes)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) // 4
        ids[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert list(memoryview(bytes(ids[i])).cast("I")) == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-sum(len(x) // 4 for x in ids.values()) // 4096)


def test_cutoffs_need_enough_good_labels():
    assert quality_rules.most_false_rejections(10, 0.01, 0.001) == -1
    allowed = quality_rules.most_false_rejections(5000, 0.01, 0.001)
    assert quality_rules.binomial_tail(allowed, 5000, 0.01) <= 0.001 < quality_rules.binomial_tail(allowed + 1, 5000, 0.01)


def test_rules_reject_only_what_labels_condemn(spark):
    """Made-up texts: symbols mark the bad ones in "en"; "fr" has too few labels."""
    rows = [(i, " ".join(f"w{i}_{k}" + ("###" if i % 10 == 0 else "") for k in range(60)), "fr" if i < 40 else "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(kept[i] == (i % 10 != 0 or i < 40) for i in kept)


def test_a_hundred_good_labels_allow_a_rule(spark):
    """Made-up texts in one language: symbols mark the 30 bad ones among 130."""
    rows = [(i, " ".join(f"w{i}_{k}" + ("###" if i < 30 else "") for k in range(60)), "de") for i in range(130)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 30).cast("int").alias("quality"))
    assert all(r.kept == (r.doc_id >= 30) for r in quality_rules.judge_quality(docs, labels).collect())


def test_toxicity_on_held_out_rows(spark):
    """Made-up texts in which one harmless word stands for an insult."""
    rows = [(i, _prose(i, 80) + (" zonk " if i % 4 == 0 else " ") + _prose(i + 9000, 20)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 9000").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    out = toxicity.held_out_toxicity(docs, labels).collect()
    right = [r.predicted == (r.doc_id % 4 == 0) for r in out if r.held_out and r.doc_id < 9000]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in out)


def test_phrase_of_ordinary_words_is_toxic(spark):
    """Made-up texts: all have the same harmless words, and a fixed order of three stands for an insult."""
    rows = [(i, f"{_prose(i, 40)} {('red green blue', 'blue red green x green blue red')[i % 4 > 0]} {_prose(i + 9000, 40)}")
            for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    out = [r for r in toxicity.held_out_toxicity(docs, labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in out) / len(out) > 0.95


def test_empty_tables(docs):
    none = docs.where("false")
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    for out in (repeated_passages.passage_digest(none), near_duplicates.near_duplicate_groups(none),
                backoff_model.held_out_scores(none), mixing.mix_sources(none), quality_rules.judge_quality(none, labels),
                toxicity.held_out_toxicity(none, labels)):
        assert out.count() == 0
