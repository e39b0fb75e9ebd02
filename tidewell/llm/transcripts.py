"""Chat transcripts to canonical turns, with a hidden Markov model over lines.

Each line is either the first of a speaker's turn or a later one. What is seen of it is its
speaker marker, if any (``User:``, ``### Human``, ``[assistant]`` and the like), whether a blank
line comes before it, and whether it asks. The chances of each, and of one kind of line following
another, are counted in labelled transcripts. Viterbi's algorithm then finds the likeliest
sequence for a whole transcript, so a turn without a marker is found from its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The model is fitted on at most so many labelled transcripts.
SAMPLE = 2000
#: A marker names a speaker if it begins at least this share of a role's turns.
SPEAKER_SHARE = 0.01
_MARKER = re.compile(
    r"\s*(?:#+\s*(\w{1,12})\s*:?|\[(\w{1,12})\]:?|<\|?(\w{1,12})\|?>|\*\*(\w{1,12}):?\*\*:?|(\w{1,12}):)(?=\s|$)"
)


class Line(NamedTuple):
    """A line with any text, and what the model sees of it."""

    gap: str
    """The blank lines before it, each with its line end."""
    text: str
    unmarked: str
    """The text after the marker."""
    marker: str
    blank: bool
    """Whether it comes first or after a blank line."""
    asks: bool


def read_lines(text: str) -> list[Line]:
    """The lines with any text; only blank lines at the end are in none of them."""
    out, gap = [], ""
    for line in text.split("\n"):
        if line.strip():
            found = _MARKER.match(line)
            marker = next(filter(None, found.groups())).lower() if found else ""
            unmarked = line[found.end() :].lstrip() if found else line
            out.append(Line(gap, line, unmarked, marker, bool(gap) or not out, line.rstrip()[-1] == "?"))
            gap = ""
        else:
            gap += f"{line}\n"
    return out


@dataclass(frozen=True)
class SpeakerModel:
    """Log chances; state ``2 * r`` begins a turn of role ``r`` and ``2 * r + 1`` continues it."""

    roles: tuple[str, ...]
    start: np.ndarray
    follow: np.ndarray
    markers: dict[str, np.ndarray]
    speakers: frozenset[str]
    other_marker: np.ndarray
    flags: np.ndarray

    def states(self, lines: list[Line]) -> list[int]:
        """The likeliest state of each line."""
        back, score = np.zeros((len(lines), len(self.start)), dtype=np.int16), self.start
        for i, (*_, marker, blank, asks) in enumerate(lines):
            if i:
                through = score[:, None] + self.follow
                back[i] = through.argmax(axis=0)
                score = through.max(axis=0)
            score = score + self.markers.get(marker, self.other_marker) + self.flags[2 * blank + asks]
        path = [int(score.argmax())] if lines else []
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """The turns of a transcript as ``(role, text)``; none without any text or role.

        A turn's text is as written, but for its speaker marker and the white space around it.
        """
        turns: list[tuple[str, list[str]]] = []
        lines = read_lines(text or "") if self.roles else []
        for line, state in zip(lines, self.states(lines)):
            begins = state % 2 == 0
            if begins or not turns:
                spoken = begins and line.marker in self.speakers
                turns.append((self.roles[state // 2], [line.unmarked if spoken else line.text]))
            else:
                turns[-1][1].append(line.gap + line.text)
        # The first line with text keeps its indentation.
        return [(role, re.sub(r"\A\s*\n", "", "\n".join(part)).rstrip()) for role, part in turns]


def fit_speakers(labelled: DataFrame, sample: int = SAMPLE) -> SpeakerModel:
    """Count in transcripts with ``turns``, an array of ``(role, text)`` as written in the transcript.

    Uses at most ``sample`` rows, chosen by a hash; turns without role or text are passed over.
    Without any turn the model knows no role and finds no turns.
    """
    rows = labelled.select("turns").orderBy(F.xxhash64("turns")).limit(sample).collect()
    dialogues = [[(t[0], read_lines(t[1])) for t in r["turns"] or () if t[0] and t[1]] for r in rows]
    roles = tuple(sorted({role for d in dialogues for role, _ in d}))
    size = 2 * len(roles)
    start, follow, flags = np.full(size, 0.01), np.full((size, size), 1e-4), np.full((4, size), 0.5)
    seen: Counter[tuple[str, int]] = Counter()
    for dialogue in dialogues:
        before = None
        for role, lines in dialogue:
            for i, (*_, marker, blank, asks) in enumerate(lines):
                state = 2 * roles.index(role) + (i > 0)
                # A turn is read alone here, so its first line's blank is that of its separator.
                flags[2 * blank + asks, state] += 1
                seen[marker, state] += 1
                if before is None:
                    start[state] += 1
                else:
                    follow[before, state] += 1
                before = state
    total = np.array([sum(n for (_, s), n in seen.items() if s == state) + 1 for state in range(size)])
    markers = {
        m: np.log(np.array([seen[m, s] + 1e-3 for s in range(size)]) / total) for m in {m for m, _ in seen} | {""}
    }
    # A word like "Note:" can begin a turn too; speakers do so often, and seldom stand elsewhere.
    speakers = frozenset(
        m for m in markers if m and sum(seen[m, s] for s in range(0, size, 2)) > sum(seen[m, s] for s in range(1, size, 2))
        and any(seen[m, s] >= SPEAKER_SHARE * total[s] for s in range(0, size, 2))
    )
    return SpeakerModel(
        roles, np.log(start / max(start.sum(), 1)), np.log(follow / follow.sum(axis=1, keepdims=True)),
        markers, speakers, np.log(1e-3 / total), np.log(flags / flags.sum(axis=0)),
    )


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between its role and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Recover the turns of every ``text``.

    Returns ``transcript`` (the given columns other than ``text``, as a struct), ``turns`` (array
    of role and text) and ``rendered``. A null text or one of white space has no turns and an
    empty rendering. An empty table gives no rows; repeated rows are parsed each.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    given = transcripts.select(F.struct(*(c for c in transcripts.columns if c != "text")).alias("transcript"), "text")
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.turns(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("transcript"),
                    pa.array([[{"role": r, "text": t} for r, t in x] for x in found], turns),
                    pa.array([render(x) for x in found], pa.string()),
                ],
                ["transcript", "turns", "rendered"],
            )

    schema = given.select(
        "transcript", F.lit(None).cast("array<struct<role:string,text:string>>").alias("turns"),
        F.lit(None).cast("string").alias("rendered"),
    ).schema
    return given.mapInArrow(run, schema)
