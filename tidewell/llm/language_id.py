"""Language identification as inference over mixtures of languages.

Each language is a distribution over letter trigrams (of UTF-8 bytes, A-Z as a-z, hashed to a
fixed number of classes). A document is taken as a mixture: expectation-maximisation finds the
proportions of the languages under which its trigrams are most likely. The set of languages is
then chosen by likelihood less a penalty for each further language, so that a text in one
language is not split among similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import documents

CLASSES = 4096
#: The model is fitted on about this many different labelled texts of each language.
SAMPLE = 1500
STEPS = 12
#: Overlapping trigrams repeat each other's evidence, so their log-likelihood counts this much.
EVIDENCE = 1 / 3
UNKNOWN = "und"

_ROWS = 128
_PIECE = 1 << 20
_BYTES = np.full(256, 32, dtype=np.uint32)
_BYTES[128:] = np.arange(128, 256)
_BYTES[ord("a") : ord("z") + 1] = _BYTES[ord("A") : ord("Z") + 1] = np.arange(97, 123)


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of the trigrams around each letter byte: one row of ``CLASSES`` per text."""
    out = np.zeros((len(texts), CLASSES), dtype=np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
        for at in range(0, len(data) - 2, _PIECE):
            codes = _BYTES[data[at : at + _PIECE + 2]]
            grams = (codes[:-2] * 0x9E3779B1 ^ codes[1:-1] * 0x85EBCA6B) + codes[2:] * 0xC2B2AE35
            grams = ((grams ^ (grams >> 15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
            out[row] += np.bincount(grams[codes[1:-1] != 32], minlength=CLASSES)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Trigram distributions, one row per language."""

    languages: tuple[str, ...]
    trigrams: np.ndarray

    def mixture(self, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the allowed languages in each text, and the log-likelihood."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for _ in range(STEPS):
            share = share * ((counts / (share @ self.trigrams)) @ self.trigrams.T) / total
            share = np.maximum(share, 1e-9) * allowed
            share /= share.sum(axis=1, keepdims=True)
        return share, (counts * np.log(share @ self.trigrams)).sum(axis=1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The main language of each text and its share; ``und`` and 0 without letters."""
        counts = trigram_counts(texts)
        n, size = len(texts), len(self.languages)
        if not size:
            return [(UNKNOWN, 0.0)] * n
        alone = counts @ np.log(self.trigrams).T
        share = np.eye(size)[alone.argmax(axis=1)]
        best = EVIDENCE * alone.max(axis=1)
        penalty = np.log(np.maximum(counts.sum(axis=1), 2)) / 2
        full, likelihood = self.mixture(counts, np.ones((n, size)))
        # Only a text that all languages together explain better by one penalty can be mixed.
        mixed = np.flatnonzero(EVIDENCE * likelihood - penalty > best)
        order = np.argsort(-full, axis=1, kind="stable")
        for k in range(2, size + 1) if len(mixed) else ():
            allowed = np.zeros((len(mixed), size))
            np.put_along_axis(allowed, order[mixed, :k], 1, axis=1)
            found, likelihood = self.mixture(counts[mixed], allowed)
            value = EVIDENCE * likelihood - (k - 1) * penalty[mixed]
            better = value > best[mixed]
            best[mixed[better]], share[mixed[better]] = value[better], found[better]
        top = share.argmax(axis=1)
        return [
            (self.languages[top[i]], float(min(1.0, share[i, top[i]])))
            if any(map(str.isalpha, texts[i] or "")) else (UNKNOWN, 0.0)
            for i in range(n)
        ]


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on rows with ``text`` and ``lang``; rows where either is null are passed over.

    About ``sample`` different texts of each language are read, chosen by a hash; copies of a text
    count once, or one with many copies would outweigh its language. What reaches the driver is one
    row per language and trigram class. Without any labelled row the model knows no language and
    predicts ``und``.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    different = F.count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(different).collect()}
    if not sizes:
        return LanguageModel((), np.empty((0, CLASSES)))
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, sample / v)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang"))):
                totals[lang] = totals.get(lang, 0) + trigram_counts([text])[0].astype(np.int64)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                ["lang", "gram", "n"],
            )

    counts = (
        rows.where(draw < share[F.col("lang")]).distinct()
        .mapInArrow(run, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(sizes))
    table = np.full((len(languages), CLASSES), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(table, (counts["lang"].map(place).to_numpy(int), counts["gram"].to_numpy(int)), counts["n"].to_numpy())
    return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share, 0 to 1) to rows with a ``text``.

    A null text or one without letters gives ``und`` and 0. All other columns are kept, except
    earlier columns of these two names, which are replaced. An empty table gives no rows.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                found = shared.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array([lang for lang, _ in found], pa.string()),
                        pa.array([score for _, score in found], pa.float64()),
                    ],
                    [*part.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(run, docs.select("*", *added).schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them is held out from fitting."""
    docs = documents(spark, sf_dir)
    model = fit_languages(docs.where(~_held_out()))
    return predict_languages(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")
