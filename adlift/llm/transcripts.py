"""Recover who says what in raw transcripts and write them as chat turns.

A transcript is a text of lines. Some lines open a turn, and some of those name
the speaker ("User:", "### Assistant:"); others leave it open. A hidden Markov
model has two states per role: the first line of a turn and a later line. It
sees each line's speaker marker and its length. The Viterbi path, the likeliest
sequence of states for all lines together, gives the turns.

The probabilities are smoothed shares of what labelled turns show.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "a"),
}
_NAMED = {name: i + 1 for i, role in enumerate(ROLES) for name in MARKERS[role]}
_MARKER = re.compile(r"^\s*[#>*<|\[]*\s*([A-Za-z]{1,12})\s*[|\]>*]*\s*:\s*")
#: A line's marker is none, one of a role's, or an unknown name; its length falls in one of six classes.
MARKER_KINDS, LENGTHS = len(ROLES) + 2, (0, 40, 120, 300, 700)
_STATES = 2 * len(ROLES)


def read_line(line: str) -> tuple[int, int, str]:
    """Marker kind and length class of a line, and the line without a known marker."""
    found = _MARKER.match(line)
    kind = 0 if not found else _NAMED.get(found[1].lower(), MARKER_KINDS - 1)
    rest = line[found.end():] if found and kind < MARKER_KINDS - 1 else line
    return kind, int(np.searchsorted(LENGTHS, len(rest))), rest


@dataclass(frozen=True)
class RoleModel:
    """Log-probabilities: first state, next state, and what a state's line shows.

    State ``2 * role`` is a first line of a turn, ``2 * role + 1`` a later one.
    """

    first: np.ndarray
    following: np.ndarray
    marker: np.ndarray
    length: np.ndarray

    def states(self, seen: list[tuple[int, int]]) -> list[int]:
        """The likeliest states for the marker and length classes of all lines."""
        shown = self.marker[:, [m for m, _ in seen]] + self.length[:, [n for _, n in seen]]
        best, back = self.first + shown[:, 0], np.zeros((len(seen), _STATES), np.int8)
        for i in range(1, len(seen)):
            paths = best[:, None] + self.following
            back[i] = np.argmax(paths, axis=0)
            best = paths.max(axis=0) + shown[:, i]
        path = [int(np.argmax(best))]
        for i in range(len(seen) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]


def learn_roles(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> RoleModel:
    """Fit the model on raw turns with known roles; others are left out.

    Turns become counts of a few classes on the executors; only those counts,
    whose number is fixed, come back.
    """
    # The state that the turn before ended in: its first line if it has no other.
    number = F.array_position(F.array(*map(F.lit, ROLES)), F.col(role)).cast("int") - 1
    ended = 2 * number + F.coalesce(F.contains(F.col(text), F.lit("\n")), F.lit(False)).cast("int")
    before = F.lag(ended).over(Window.partitionBy(conversation).orderBy(turn))
    known = (turns.select(F.col(role).alias("role"), before.alias("before"), F.coalesce(text, F.lit("")).alias("text"))
             .where(F.col("role").isin(*ROLES)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, following = np.zeros(_STATES), np.zeros((_STATES, _STATES))
        marker, length = np.zeros((_STATES, MARKER_KINDS)), np.zeros((_STATES, len(LENGTHS) + 1))
        for batch in batches:
            for now, last, raw in zip(*(batch.column(c).to_pylist() for c in ("role", "before", "text"))):
                state = 2 * ROLES.index(now)
                if last is not None and last >= 0:
                    following[last, state] += 1
                else:
                    first[state] += 1
                for i, line in enumerate(raw.split("\n")):
                    kind, size, _ = read_line(line)
                    marker[state + (i > 0), kind] += 1
                    length[state + (i > 0), size] += 1
                    if i:
                        following[state + (i > 1), state + 1] += 1
        flat = np.concatenate([x.ravel() for x in (first, following, marker, length)])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat)), "count": flat})

    sums = known.mapInArrow(count, "place long, count double").groupBy("place").agg(F.sum("count")).collect()
    shapes = [(_STATES,), (_STATES, _STATES), (_STATES, MARKER_KINDS), (_STATES, len(LENGTHS) + 1)]
    flat = np.zeros(sum(int(np.prod(s)) for s in shapes))
    for place, total in sums:
        flat[place] = total
    parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    return RoleModel(*(np.log((p.reshape(s) + 0.1) / (p.reshape(s) + 0.1).sum(axis=-1, keepdims=True))
                       for p, s in zip(parts, shapes)))


def format_transcripts(transcripts: DataFrame, model: RoleModel, key: str = "conv_id", text: str = "text") -> DataFrame:
    """Turns of each transcript: ``key``, ``roles``, ``texts`` and ``chat``.

    ``roles`` and ``texts`` have one entry per turn, without the speaker marker it begins with;
    ``chat`` writes each turn as ``<|role|>``, its text and ``<|end|>``. A null
    or empty transcript has no turns. Each row is read on its own.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_roles, all_texts = [], []
            for raw in batch.column(text).to_pylist():
                roles, texts = [], []
                lines = [read_line(line) for line in raw.split("\n")] if raw else []
                states = model.states([x[:2] for x in lines]) if lines else []
                for state, (_, _, line), whole in zip(states, lines, (raw or "").split("\n")):
                    if state % 2 == 0 or not roles:
                        roles.append(ROLES[state // 2])
                        texts.append([line])
                    else:
                        texts[-1].append(whole)
                all_roles.append(roles)
                all_texts.append(["\n".join(x) for x in texts])
            chat = ["".join(f"<|{r}|>\n{t}\n<|end|>\n" for r, t in zip(*x)) for x in zip(all_roles, all_texts)]
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key), "roles": pa.array(all_roles, pa.list_(pa.string())),
                "texts": pa.array(all_texts, pa.list_(pa.string())), "chat": pa.array(chat, pa.string())})

    kind = transcripts.schema[key].dataType.simpleString()
    return transcripts.select(key, text).mapInArrow(
        render, f"`{key}` {kind}, roles array<string>, texts array<string>, chat string")
