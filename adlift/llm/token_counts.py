"""Count the tokens of whole texts without keeping the tokens.

For byte-level BPE vocabularies whose words are letters, digits or other signs
with at most one space in front. Texts are cut where such a word always ends,
so the parts have as many tokens as the whole. Most parts are short and come
again and again: each is encoded once and its length remembered. The encoder
gets them in batches of about ``BATCH_BYTES``, whatever the length of the texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.tokens import slices

PIECE = 1 << 16
#: Characters that the encoder gets at once, and that are split into parts at once.
BATCH_BYTES, TEXT_BYTES = 1 << 18, 1 << 20
#: Lengths remembered in a task, and the longest part that is remembered.
PARTS_KEPT, LONGEST_KEPT = 250_000, 40
#: White space and what follows it up to the next white space. The four separators \x1c to \x1f
#: count as white space in Python but not in the vocabulary's rules.
PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A word ends between a sign that isn't white space and a space or line end, between a digit
#: and a letter, and between a CJK character and CJK punctuation. No special token has such a place.
BOUNDARY = re.compile(r"(?<=[!-~À-ɏ、-鿿])(?=[ \n])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"
                      r"|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[、。！，？])")


def pieces(text: str, limit: int = PIECE) -> Iterator[str]:
    """Cut a text at the first safe place after every ``limit`` characters."""
    start = 0
    while len(text) - start > limit:
        cut = BOUNDARY.search(text, start + limit)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def batches_by_size(texts: Iterable[str], limit: int) -> Iterator[list[tuple[int, str]]]:
    """Pieces of all texts, each with its text's number, in batches of about equal size."""
    batch, size = [], 0
    for number, text in enumerate(texts):
        for piece in pieces(text):
            if batch and size + len(piece) > limit:
                yield batch
                batch, size = [], 0
            batch.append((number, piece))
            size += len(piece)
    if batch:
        yield batch


class Lengths(dict):
    """Number of tokens per part of a text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def of(self, texts: list[str]) -> np.ndarray:
        """Tokens of each whole text."""
        total = np.zeros(len(texts), np.int64)
        for batch in batches_by_size(texts, TEXT_BYTES):
            split = [(number, PART.findall(piece)) for number, piece in batch]
            new = list(set(chain.from_iterable(parts for _, parts in split)).difference(self))
            long = [part for part in new if len(part) > LONGEST_KEPT]
            short = [part for part in new if len(part) <= LONGEST_KEPT] if long else new
            for a in range(0, len(short), BATCH_BYTES // LONGEST_KEPT):
                some = short[a:a + BATCH_BYTES // LONGEST_KEPT]
                self.update(zip(some, self.encoded(some)))
            self.update(dict.fromkeys(long, 0))
            for some in batches_by_size(long, BATCH_BYTES):
                for (number, _), tokens in zip(some, self.encoded([piece for _, piece in some])):
                    self[long[number]] += tokens
            for number, parts in split:
                total[number] += sum(map(self.__getitem__, parts))
            for part in long:
                del self[part]
            if len(self) > PARTS_KEPT:
                self.clear()
        return total

    def encoded(self, batch: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The encoder adds no tokens of its own; a special token written out in a
    text counts as one. A null text counts as empty and has none. Every row
    gives one row, repeated ones too, and other columns are ignored. The
    tokenizer file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(definition)
        for part in slices(batches, "_text"):
            found = lengths.of([text or "" for text in part.column("_text").to_pylist()])
            yield pa.RecordBatch.from_pydict({
                "_key": part.column("_key"), "n_bytes": part.column("_bytes"), "n_tokens": found})

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col(key).alias("_key"), size.alias("_bytes"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(count, f"_key {kind}, n_bytes long, n_tokens long").withColumnRenamed("_key", key)
