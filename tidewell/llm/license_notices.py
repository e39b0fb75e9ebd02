"""License phrases and short notices in whole texts, exact and with a few typing errors.

A notice that stands in a text with at most ``k`` edits holds at least one of its ``k + 1`` pieces
unchanged. One pass over the text finds all pieces of all notices; only the surroundings of a piece
are then matched with bounded errors, which gives the span and its edits.

Texts are compared as words: runs of ASCII letters, digits and characters beyond ASCII, with A-Z as
a-z and one space between words. Case, punctuation and line breaks thus play no part.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import documents

#: Phrases that name a license wherever they stand, word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Customary wordings of short notices, looked for with errors.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12

SPANS = "array<struct<label:string,first_word:long,n_words:long,edits:int,similarity:double,phrase:boolean>>"
_ROWS = 256
_WORDS = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)


class NoticeFinder:
    """Finds phrases exactly and notices with errors."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        self._phrases = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}
        self._notices = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // CHARACTERS_PER_EDIT
            pattern = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")
            self._notices.append((notice, label, edits, pattern))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[start:end], []).append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words, and all spans in the order of their first words."""
        words = (text or "").encode().translate(_WORDS).split()
        joined = b" " + b" ".join(words) + b" "
        spans = []
        for phrase, label in self._phrases.items():
            at = joined.find(phrase)
            while at >= 0:
                spans.append((at + 1, at + len(phrase) - 1, label, 0, 1.0, True))
                at = joined.find(phrase, at + 1)
        spans += self._with_errors(joined.decode("latin-1"))
        found, word, at = [], 0, 1
        for start, end, label, edits, similarity, phrase in sorted(spans):
            word += joined.count(b" ", at, start)
            at = start
            found.append({
                "label": label, "first_word": word, "n_words": joined.count(b" ", start, end) + 1, "edits": edits,
                "similarity": similarity, "phrase": phrase,
            })
        return len(words), found

    def _with_errors(self, joined: str) -> Iterator[tuple[int, int, str, int, float, bool]]:
        """Spans of notices; pieces that point to the same place are followed up once."""
        if not len(self._pieces):
            return
        starts: dict[int, set[int]] = {}
        for last, (length, places) in self._pieces.iter(joined):
            for number, offset in places:
                starts.setdefault(number, set()).add(last - length + 1 - offset)
        for number, found in starts.items():
            notice, label, edits, pattern = self._notices[number]
            done, group = 0, []
            for start in [*sorted(found), len(joined) + len(notice)]:
                if group and start > group[0] + 2 * edits:
                    match = pattern.search(joined, max(done, group[0] - edits), group[-1] + len(notice) + edits)
                    if match:
                        done, n = match.end(), sum(match.fuzzy_counts)
                        yield match.start() + (match[0][0] == " "), done, label, n, 1 - n / len(notice), False
                    group = []
                group.append(start)


def find_notices(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """License phrases and notices of every ``text``: ``doc_id, n_words, spans``.

    A span has a ``label``, its ``first_word`` (from 0), its ``n_words``, the ``edits`` and
    ``similarity`` (1 without edits), and tells whether it is one of the exact phrases. A null or
    empty text has no words and spans. Repeated rows are searched each, an empty table gives no
    rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(tuple(phrases.items()), tuple(notices.items()))
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                found = [finder.find(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([spans for _, spans in found], _SPANS)],
                    ["doc_id", "n_words", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, spans {SPANS}")


_SPANS = pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()),
    ("similarity", pa.float64()), ("phrase", pa.bool_()),
]))


@functools.lru_cache(1)
def _finder(phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> NoticeFinder:
    return NoticeFinder(dict(phrases), dict(notices))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that all documents name, with the places of exact phrases."""
    exact = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    places = F.transform(exact, lambda s: s["first_word"])
    return find_notices(documents(spark, sf_dir)).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"), "spans",
    )
