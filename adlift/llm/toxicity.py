"""Find toxic texts with one Kneser-Ney language model per class.

A word's probability in a class depends on the word before it. The count of each
pair is discounted, and what the discounts free goes to the words by their
weight alone: the number of different words they follow in the class. These
continuation counts are discounted too, and what that frees is shared out by
those of both classes together, so a rare word alone says little.

A text is compared by its log-likelihood ratio per word, over the whole text
and over its most toxic passage of ``PASSAGE`` words; an insult in a long text
would vanish in the first alone. Both are taken for words alone and in pairs:
insults of one word show in the former, phrases of ordinary words in the latter.
A logistic curve turns all four into a score. It is fitted on labelled texts
that the models it uses have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm import logistic
from adlift.llm.tokens import inside, join_hashes, slices, split_words
from adlift.session import run_folder

#: At most so many labelled texts are used, those with the smallest key hashes, and of these the first that have
#: so many bytes together. The models hold their word pairs, so this bounds what every task gets.
LABELLED_TEXTS, LABELLED_BYTES = 8_000, 20 << 20
#: Off each count of words before a word, and off each count of a pair. One word before it says little of a
#: word alone; the pair tells it.
DISCOUNT, PAIR_DISCOUNT = 1.5, 0.75
PASSAGE = 2
FEATURES = ("whole", "passage", "whole_pairs", "passage_pairs")
#: Bits of the labelled texts that a model learns from.
PARTS = {"all": 15, "first": 3, "second": 12}


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True).bare()
    return words.hashes(), words.first


def _before(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word; 0 where a text begins."""
    before = np.concatenate([[0], words[:-1]]).astype(np.uint64)
    before[first[:-1][np.diff(first) > 0]] = 0
    return before


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, other: float | np.ndarray) -> np.ndarray:
    """Value of each wanted key in the sorted ``keys``, or ``other``."""
    if not len(keys):
        return np.full(len(wanted), other)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


@dataclass(frozen=True)
class ClassModels:
    """Log-likelihood ratios, toxic to ordinary.

    ``alone`` has those of ``words`` by themselves; any other word has ``other``.
    ``after`` has those of word pairs: the second word, given the first. For any
    other pair, ``fail`` of the first word is added to what the second has alone.
    Keys are sorted hashes.
    """

    words: np.ndarray
    alone: np.ndarray
    other: float
    contexts: np.ndarray
    fail: np.ndarray
    pairs: np.ndarray
    after: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Ratio per word of each whole text and of its most toxic passage: words alone, then in pairs."""
        words, first = _words(texts)
        alone = _find(self.words, words, self.alone, self.other)
        before = _before(words, first)
        unseen = alone + _find(self.contexts, before, self.fail, 0.0)
        after = _find(self.pairs, join_hashes(before, words), self.after, unseen)
        return np.column_stack([_per_word(alone, first), _per_word(after, first)])


def _per_word(ratio: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of each text, and of its passage with the highest mean."""
    total = np.concatenate([[0.0], np.cumsum(ratio)])
    count = np.diff(first)
    out = np.zeros((len(count), 2))
    some = count > 0
    out[some, 0] = (total[first[1:]] - total[first[:-1]])[some] / count[some]
    out[some, 1] = out[some, 0]
    start = inside(first, PASSAGE)
    if len(start):
        long = count >= PASSAGE
        size = count[long] - PASSAGE + 1
        passages = (total[start + PASSAGE] - total[start]) / PASSAGE
        out[long, 1] = np.maximum.reduceat(passages, np.cumsum(size) - size)
    return out


def learn_models(pairs: pa.Table, part: str = "all") -> ClassModels:
    """Models of one part of the labelled texts, from the pair counts that ``_pair_counts`` gives.

    Those of a half are for judging the texts of the other half.
    """
    bits = PARTS[part]
    toxic, ordinary = (sum(pairs[f"n{i}"].to_numpy() for i in places if bits >> i & 1) for places in ((1, 3), (0, 2)))
    some = (toxic > 0) | (ordinary > 0)
    counts = (toxic[some], ordinary[some])
    if not all(c.any() for c in counts):
        none, keys = np.zeros(0), np.zeros(0, np.uint64)
        return ClassModels(keys, none, 0.0, keys, none, keys, none)
    before, word = (pairs[name].to_numpy()[some].view(np.uint64) for name in ("before", "word"))
    words, w = np.unique(word, return_inverse=True)
    contexts, u = np.unique(before, return_inverse=True)
    follows = np.bincount(w)
    shared = (follows + 0.5) / (follows.sum() + 0.5 * (len(words) + 1))
    alone, other, fail, after = [], [], [], []
    for count in counts:
        # Alone, a word weighs as much as the number of different words it follows.
        follows = np.bincount(w, count > 0)
        kept = np.maximum(follows - DISCOUNT, 0) / follows.sum()
        free = 1 - kept.sum()
        alone.append(kept + free * shared)
        other.append(free)
        total = np.maximum(np.bincount(u, count), 1)
        kinds = np.bincount(u, count > 0)
        fail.append(np.where(kinds > 0, PAIR_DISCOUNT * kinds / total, 1.0))
        after.append(np.maximum(count - PAIR_DISCOUNT, 0) / total[u] + fail[-1][u] * alone[-1][w])
    # The model of one half only meets the pairs of the other.
    met = sum(pairs[f"n{i}"].to_numpy()[some] for i in range(4) if part == "all" or not bits >> i & 1) > 0
    keys, ratio = join_hashes(before[met], word[met]), np.log(after[0][met] / after[1][met]).astype(np.float32)
    order = np.argsort(keys)
    return ClassModels(words, np.log(alone[0] / alone[1]), float(np.log(other[0] / other[1])),
                       contexts, np.log(fail[0] / fail[1]), keys[order], ratio[order])


def _pair_counts(labelled: DataFrame) -> DataFrame:
    """How often each word follows another: ``n0`` and ``n1`` in ordinary and toxic
    texts of the first half, ``n2`` and ``n3`` in those of the second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            word, first = _words(part.column("text"))
            before = _before(word, first)
            kind = np.repeat(part.column("kind").to_numpy(), np.diff(first))
            pair, at, same = np.unique(join_hashes(before, word), return_index=True, return_inverse=True)
            counts = np.bincount(same * 4 + kind, minlength=4 * len(pair)).reshape(-1, 4).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"before": before[at].view(np.int64), "word": word[at].view(np.int64),
                                              **{f"n{i}": counts[:, i] for i in range(4)}})

    return (labelled.select("text", "kind").mapInArrow(count, "before long, word long, n0 int, n1 int, n2 int, n3 int")
            .groupBy("before", "word").agg(*(F.sum(f"n{i}").cast("int").alias(f"n{i}") for i in range(4))))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: str, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", labelled_texts: int = LABELLED_TEXTS) -> DataFrame:
    """Score every text from 0 to 1; 1 is surely toxic.

    Learns from rows of ``labels`` (``key`` and ``label``, 1 for toxic and 0
    for ordinary) where the SQL condition ``training`` on the key holds, at most
    ``labelled_texts`` of them and ``LABELLED_BYTES`` of text. Returns ``key``, ``training`` and ``score``.
    Null and blank texts get the score of a text that says nothing either way.
    Without labels of both kinds every text has the share of toxic labels.
    """
    docs = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    known = (labels.where(F.col(label).isin(0, 1) & F.expr(training))
             .select(F.col(key).alias("_key"), (F.col(label) == 1).alias("toxic"))
             .orderBy(F.xxhash64("_key"), "_key").limit(labelled_texts))
    # The labels are bounded by labelled_texts, so they can go to every task.
    half = F.pmod(F.hash("_key", F.lit(7)), F.lit(2))
    stored = f"{run_folder(docs.sparkSession, 'labelled')}/texts"
    (docs.join(F.broadcast(known), F.col(key) == F.col("_key"))
     .select("text", "toxic", half.alias("half"), F.octet_length("text").alias("size"), F.xxhash64("_key").alias("place"))
     .withColumn("kind", F.col("toxic").cast("int") + 2 * F.col("half"))
     .write.option("compression", "zstd").parquet(stored))
    labelled = docs.sparkSession.read.parquet(stored)
    sizes = labelled.select("place", F.coalesce("size", F.lit(0)).alias("size")).orderBy("place").toArrow()
    within = np.cumsum(sizes["size"].to_numpy()) <= LABELLED_BYTES
    if not within.all():
        labelled = labelled.where(F.col("place") < int(sizes["place"][int(within.sum())].as_py()))
    pairs = _pair_counts(labelled).toArrow()
    seen, models = [], learn_models(pairs)
    for half, name in enumerate(("first", "second")):
        partial = learn_models(pairs, name)

        def judge(batches: Iterator[pa.RecordBatch], partial: ClassModels = partial) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                found = partial.features(part.column("text"))
                yield pa.RecordBatch.from_pydict({**{name: found[:, i] for i, name in enumerate(FEATURES)}, "toxic": part.column("toxic")})

        seen.append(labelled.where(F.col("half") != half).select("text", "toxic")
                    .mapInArrow(judge, ", ".join(f"{name} double" for name in FEATURES) + ", toxic boolean").toArrow())
    fitted = pa.concat_tables(seen)
    weights = logistic.fit(np.column_stack([fitted[name].to_numpy() for name in FEATURES]),
                           fitted["toxic"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = logistic.chances(models.features(part.column("text")), weights)
            yield pa.RecordBatch.from_pydict({key: part.column(key), "score": found})

    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(score, f"`{key}` {kind}, score double").select(
        key, F.coalesce(F.expr(training), F.lit(False)).alias("training"), "score")


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels: those
    whose CRC-32 of the id, modulo 5, is not 0."""
    scored = score_toxicity(docs, labels, "crc32(cast(doc_id as string)) % 5 <> 0")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
