"""Score texts with a word-pair language model held as a backoff automaton.

The model is a weighted automaton. Each word is a state that remembers it as
context. An arc leaves the state for every word that followed in training,
weighted with the smoothed log-probability of the pair. For any other word the
state's failure arc goes to the root, which adds the state's backoff weight
and then the word's own weight. Reading a text once from left to right carries
the state along and adds up one log-probability per token.

Smoothing: after context u, word v has probability

    (count(u v) + BACKOFF * p(v)) / (count(u) + BACKOFF)

so an unseen pair costs the failure weight BACKOFF / (count(u) + BACKOFF) and
p(v). Alone, a known word has (count(v) - D) / N; the mass D * V / N that the
discount frees goes to the one class of unknown words, with D = n1 / (n1 +
2 * n2) from the numbers of words seen once and twice. Both sum to one.

The automaton grows with the corpus and never has to fit one machine: each
block of documents asks for the counts of its own words and pairs (see
``lookups``) and builds just the part of the automaton that its texts visit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.blocks import block_count, hashed_blocks
from adlift.llm.lookups import REQUEST, answered, read_answers, read_requests, requests
from adlift.llm.tokens import join_hashes, slices, split_words

BACKOFF = 200.0
#: Hashes that stand for the end token and for the state before the first word.
END, START = np.uint64(1), np.uint64(2)
SCORES = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Vocabulary:
    """Training tokens, distinct tokens, and how many occur once and twice."""

    tokens: int
    words: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        return self.once / (self.once + 2 * self.twice) if self.once else 0.0


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end token after each text, and text bounds."""
    words = split_words(pa.chunked_array(texts, type=pa.string()).combine_chunks(), lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def train_vocabulary(docs: DataFrame, text: str, training: str) -> Vocabulary:
    """Count the distinct training tokens of the whole corpus."""
    shards = block_count(docs, text)

    def count_tokens(batches):
        for part in slices(batches, text):
            keys, counts = np.unique(_tokens(pa.chunked_array([part.column(text)]))[0], return_counts=True)
            yield from requests(0, keys, shards, counts).to_batches()

    def summarise(table: pa.Table) -> pa.Table:
        keys, counts, _ = read_requests(table)
        _, group = np.unique(keys, return_inverse=True)
        total = np.bincount(group, counts)
        return pa.table({name: pa.array([int(x)], pa.int64()) for name, x in (
            ("tokens", total.sum()), ("words", len(total)), ("once", (total == 1).sum()), ("twice", (total == 2).sum()))})

    found = (docs.where(training).select(text).mapInArrow(count_tokens, REQUEST)
             .groupBy("shard").applyInArrow(summarise, "tokens long, words long, once long, twice long")
             .agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once", "twice"))).first())
    return Vocabulary(*found)


class Automaton:
    """The states and arcs that the texts of one block can visit."""

    def __init__(self, pair_counts: np.ndarray, state_counts: np.ndarray, word_counts: np.ndarray,
                 vocabulary: Vocabulary, backoff: float):
        known = word_counts > 0
        total, discount = max(vocabulary.tokens, 1), vocabulary.discount
        unknown = discount * vocabulary.words / total if vocabulary.once else 0.5 / (total + 1)
        alone = np.where(known, (word_counts - discount) / total, unknown)
        self.root = np.log10(alone)
        self.fail = np.log10(backoff / (state_counts + backoff))
        self.has_arc = pair_counts > 0
        self.arc = np.log10((pair_counts + backoff * alone) / (state_counts + backoff))

    def steps(self) -> np.ndarray:
        """Log-probability of each token, given the state the last one left.

        A token leads to its own state by its arc or, by way of the root, after
        a failure; so the state before each token is known, and all steps of a
        traversal can be taken at once.
        """
        return np.where(self.has_arc, self.arc, self.fail + self.root)


class BlockTokens:
    """Tokens of one block, with the distinct keys whose counts it needs."""

    def __init__(self, table: pa.Table, text: str):
        self.token, self.first = _tokens(table[text])
        self.state = np.concatenate([[START], self.token[:-1]]).astype(np.uint64)
        self.state[self.first[:-1]] = START
        pairs = join_hashes(self.state, self.token)
        starts = np.full(len(self.first) - 1, START)
        self.keys, self.at = np.unique(np.concatenate([self.token, pairs, starts]), return_inverse=True)

    def counts(self, training: np.ndarray) -> np.ndarray:
        """Occurrences of each key in the training texts."""
        per_token = np.repeat(training, np.diff(self.first))
        return np.bincount(self.at, np.concatenate([per_token, per_token, training]), len(self.keys))

    def spread(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each token's pair, of the state before it and of itself."""
        n = len(self.token)
        found = counts.astype(np.float64)[self.at]
        word, pair = found[:n], found[n:2 * n]
        state = np.concatenate([[0.0], word[:-1]])
        state[self.first[:-1]] = found[2 * n:]
        return pair, state, word


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text",
                backoff: float = BACKOFF) -> DataFrame:
    """Learn from the rows where the SQL condition ``training`` holds; score all.

    Returns ``key``, ``training`` (boolean), ``train_tokens`` and, per text:
    ``n_tokens`` (words and one end token), ``n_known`` (tokens seen in
    training), ``base_score`` (independent words, half a count added to each)
    and ``score``, both the log10 probability of the whole text.

    A null text is empty: it has the end token only. Words are compared with
    A-Z in lower case. Repeated rows are scored, and counted, each time. With
    no training rows every token is unknown.
    """
    docs = docs.select(key, text, F.coalesce(F.expr(training), F.lit(False)).alias("_training"))
    vocabulary = train_vocabulary(docs, text, "_training")
    shards = block_count(docs, text)
    grouped = hashed_blocks(docs, key, shards).groupBy("_block")

    def ask(block: tuple, table: pa.Table) -> pa.Table:
        tokens = BlockTokens(table, text)
        counts = tokens.counts(table["_training"].to_numpy().astype(float))
        return requests(block[0].as_py(), tokens.keys, shards, counts)

    def score(_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = BlockTokens(table, text)
        pair, state, word = tokens.spread(read_answers(answers))
        steps = Automaton(pair, state, word, vocabulary, backoff).steps()
        base = np.log10((word + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.words + 1)))
        begin = tokens.first[:-1]
        return pa.table({
            key: table[key], "training": table["_training"],
            "n_tokens": pa.array(np.diff(tokens.first), pa.int64()),
            "n_known": pa.array(np.add.reduceat(word > 0, begin, dtype=np.int64)),
            "base_score": pa.array(np.add.reduceat(base, begin)), "score": pa.array(np.add.reduceat(steps, begin))})

    totals = answered(grouped.applyInArrow(ask, REQUEST), lambda group, counts, _: np.bincount(group, counts)[group])
    kind = docs.schema[key].dataType.simpleString()
    return (grouped.cogroup(totals.groupBy("block"))
            .applyInArrow(score, f"`{key}` {kind}, training boolean, {SCORES}")
            .withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long")))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of four fifths of them: those whose
    CRC-32 of the id, modulo 5, is not 1."""
    scored = score_texts(docs, "crc32(cast(doc_id as string)) % 5 <> 1")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
