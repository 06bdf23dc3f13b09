"""Chat transcripts to turns: a hidden Markov model recovers who speaks each line.

Every line of a raw transcript is an observation: its speaker marker, if it
has one, and features of its text. States are the roles, each once for a line
that opens a turn and once for one that continues it. Start, transition and
emission frequencies come from labelled transcripts, the most likely roles of
a new transcript from Viterbi's algorithm. Turns are then rendered in one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["user", "assistant", "system"]
# Speaker markers as transcripts write them, by the group that the model sees.
MARKERS = {
    "user": 1, "human": 1, "question": 1, "q": 1, "customer": 1,
    "assistant": 2, "ai": 2, "bot": 2, "answer": 2, "a": 2, "model": 2,
    "system": 3, "instructions": 3,
}
FEATURES = (5, 2, 4, 2)  # values of: marker group, question mark, length class, after an empty line
_MARKED = re.compile(r"\s*(?:\*\*|<\|?|\[)?\s*([A-Za-z]{1,16})\s*(?:\*\*|\|?>|\])?\s*[:>]\s?")


def marker(line: str) -> tuple[int, str]:
    """Marker group of a line (0 none, 4 another name) and the line without a known marker."""
    found = _MARKED.match(line)
    if not found:
        return 0, line
    group = MARKERS.get(found[1].lower(), 4)
    return group, line if group == 4 else line[found.end():]


def observe(lines: list[str]) -> np.ndarray:
    """One row of feature values per line."""
    rows, blank = np.zeros((len(lines), len(FEATURES)), np.int64), 1
    for i, line in enumerate(lines):
        group, text = marker(line)
        rows[i] = group, "?" in text[-3:], min(3, len(text) // 80), blank
        blank = int(not line.strip())
    return rows


@dataclass
class RoleModel:
    """Log frequencies. State ``2 * role`` opens a turn, ``2 * role + 1`` continues it."""

    start: np.ndarray
    move: np.ndarray
    emit: list[np.ndarray]

    def viterbi(self, seen: np.ndarray) -> np.ndarray:
        """The most likely state of each line."""
        scores = sum(e[:, seen[:, f]].T for f, e in enumerate(self.emit))
        back, best = np.zeros(scores.shape, np.int64), self.start + scores[0]
        for i in range(1, len(seen)):
            step = best[:, None] + self.move
            back[i] = step.argmax(axis=0)
            best = step.max(axis=0) + scores[i]
        path = [int(best.argmax())]
        for i in range(len(seen) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return np.asarray(path[::-1])


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Count starts, transitions and emissions over all labelled transcripts.

    ``labelled`` has ``text`` and ``line_states``, the state of each line. Each
    task counts its own rows; the sums are a few hundred numbers.
    """
    n = 2 * len(ROLES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n + n * n + n * sum(FEATURES))
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen, states = observe((text or "").split("\n")), np.asarray(states or [], np.int64)
                if len(states) != len(seen):
                    continue
                counts[states[0]] += 1
                np.add.at(counts, n + states[:-1] * n + states[1:], 1)
                base = n + n * n
                for f, size in enumerate(FEATURES):
                    np.add.at(counts, base + states * size + seen[:, f], 1)
                    base += n * size
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["at", "n"])

    counts = np.ones(n + n * n + n * sum(FEATURES)) * 0.1
    for at, total in labelled.select("text", "line_states").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
        counts[at] += total
    share = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    base, emit = n + n * n, []
    for size in FEATURES:
        emit.append(share(counts[base:base + n * size].reshape(n, size)))
        base += n * size
    return RoleModel(share(counts[:n]), share(counts[n:n + n * n].reshape(n, n)), emit)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Add ``turns`` (array of ``role, text``) and ``chat``, the canonical rendering, to transcripts.

    A null or blank ``text`` has no turns and an empty rendering. Lines keep
    their order and lose only known speaker markers and outer blank lines.
    All other columns are kept; those named ``turns`` and ``chat`` are replaced.
    """
    transcripts = transcripts.drop("turns", "chat")

    def parse(text: str | None) -> list[dict]:
        if not text or not text.strip():
            return []
        lines, turns = text.split("\n"), []
        for line, state in zip(lines, model.viterbi(observe(lines)).tolist()):
            role = ROLES[state // 2]
            if state % 2 == 0 or not turns or turns[-1][0] != role:
                turns.append((role, []))
            turns[-1][1].append(marker(line)[1] if state % 2 == 0 else line)
        return [{"role": role, "text": "\n".join(own).strip("\n")} for role, own in turns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [parse(t.as_py()) for t in batch.column("text")]
            chats = ["".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in own) for own in turns]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, kind), pa.array(chats, pa.string())],
                                             [*batch.schema.names, "turns", "chat"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in transcripts.schema)
    return transcripts.mapInArrow(run, f"{kinds}, turns array<struct<role: string, text: string>>, chat string")
