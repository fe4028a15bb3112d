"""Prefix trie, token counts and hard negatives against brute force, on rows made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlift.llm import hard_negatives, prefix_trie, token_counts


def _trie(sequences: dict) -> set:
    members = collections.defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p])
            for p, m in members.items()}


@pytest.fixture(scope="module")
def talks() -> dict:
    """Chat turns made up for the test: few different ones, so that many conversations begin alike."""
    dice = random.Random(3)
    turn = lambda: (dice.choice(["user", "assistant", ""]), dice.choice(["é", "hello", "", "x" * 50]))
    some = {c: tuple(turn() for _ in range(dice.randrange(5))) for c in range(300)}
    long = tuple(turn() for _ in range(40))
    return some | {c: long for c in range(300, 400)} | {400: long + (("user", "more"),), 401: ()}


@pytest.mark.parametrize("shard", [500_000, 60])
def test_trie_equals_brute_force(spark, talks, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rows = [(c, i or None, role or None, text or None, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "extra")],
                                  "conv_id long, turn int, role string, text string, ids string")
    trie = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    found = trie.nodes.collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _trie(talks)
    ends = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.end_digests(trie.ends).collect()}
    same = collections.defaultdict(list)
    for conv, seq in talks.items():
        same[seq].append(conv)
    names = {seq: min(c for c, other in talks.items() if other[:len(seq)] == seq) for seq in same}
    assert ends == {(names[seq], len(seq)): hashlib.sha256(",".join(map(str, sorted(m))).encode()).hexdigest() for seq, m in same.items()}


def test_trie_of_no_conversations_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).nodes.count() == 0


def test_token_counts_equal_whole_texts(spark, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    dice = random.Random(4)
    signs = ["a", "É", "it's", "12", "²", "  ", " ", "\n\n", "\t", "\x1c", "\x85", "\xa0", "　", "。", "中文", "か", "<|endoftext|>", "😀", "!"]
    texts = [None, "", " ", "word " * 60_000, "x1" * 50_000, "中。" * 40_000,
             *("".join(dice.choices(signs, k=dice.randrange(60))) for _ in range(2000))]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate([*texts, "twice", "twice"])], "doc_id long, text string, n_tokens string")
    whole = Tokenizer.from_file(file)
    want = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate([*texts, "twice", "twice"])]
    assert sorted(map(tuple, token_counts.count_tokens(docs, file).collect())) == want
    assert token_counts.count_tokens(docs.where("false"), file).count() == 0
    for text in texts[6:]:
        assert "".join(token_counts.pieces(text, 3)) == text
        assert sum(len(whole.encode(p, add_special_tokens=False).ids) for p in token_counts.pieces(text, 3)) == len(whole.encode(text, add_special_tokens=False).ids)


def _negatives(rows: list, anchors: range) -> set:
    out = set()
    for a, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.floor(np.array(v) * 256) @ np.floor(np.array(vector) * 256)), i, other) for i, other, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(i, t) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, k, i, -s, -t) for k, (i, t) in enumerate(fit[:10], 1)}
    return out


@pytest.mark.parametrize("blocks", [(1 << 20, 1 << 17), (900, 100)])
def test_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    dice = np.random.default_rng(5)
    vectors = np.concatenate([dice.normal(size=(200, 20)), np.repeat(dice.normal(size=(5, 20)), 8, axis=0), np.zeros((3, 20))])
    # Label 9 has two rows only, so the second-best "positive" of one scores low or below zero.
    rows = [(i, 9 if i in (3, 150) else i % 4, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None, [1.0] * 20), (501, 1, None), (502, 1, [1.0, None] * 10), (503, 1, [float("inf")] * 20), (None, 1, [1.0] * 20),
           (504, 1, []), (505, 1, [9.0, 9.0])]
    df = spark.createDataFrame([(*r, "extra") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives.hard_negatives(df, F.col("vec_id") < 12).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _negatives(rows, range(12))
    assert hard_negatives.hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_index_leaves_out_weak_rows():
    rows = np.array([[10.0] * 16, [0.1] * 16, [10.0] * 8 + [0.0] * 8])
    index = hard_negatives.ThresholdIndex(rows, 5.0)
    assert [x.tolist() for x in index.lists] == [[0, 2], [0]]
    live, products = index.search(np.ones(16), np.ones(3, bool))
    assert live.tolist() == [0, 2] and products.tolist() == [160.0, 80.0]
