"""Quality rules whose limits follow the data of each language and source.

Every measure of a text is counted in logarithmic buckets per language and source. Such a sketch
gives quantiles to within the width of a bucket, two of them merge by adding their counts, and the
same rows give the same sketch however they are spread over tasks. Each source's sketch is merged
with that of its language at a fixed weight, and the language's with that of all documents, so
small groups lean on wider ones and no group changes its limits at a stroke as it grows.

The limits lie a number of spreads outside the quartiles. The spread is the distance from the
median to the nearer quartile: junk widens one side of a group only. Where many documents hold
tables or prices, the upper quartile and the limit rise with them. The limits, one row per language
and source, are then sent to the measured documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import documents, sized, stored
from tidewell.llm.text_measures import with_repeated_words, with_word_measures
from tidewell.session import job_folder

#: Each adaptive measure and the width of its buckets, in natural logarithms.
WIDTHS = {"symbols": 0.05, "dup_lines": 0.05, "word_length": 0.005}
SPREADS = 5
#: A wider group's sketch weighs as much as this many documents of the narrower one.
WEIGHT = 200
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Up to this many groups (about 30 MB of limits) may be sent to every executor.
SENT_GROUPS = 200_000
_PARTS = 1000  # one document counts as so many, so that weights stay whole numbers


def _buckets() -> dict[str, Column]:
    """The bucket of each measure; one is added to counts that can be 0."""
    words = F.nullif("n_words", F.lit(0))
    rates = {
        "symbols": (F.col("n_symbols") + 1) / words,
        "dup_lines": (F.col("n_dup_lines") + 1) / words,
        "word_length": F.col("word_chars") / words,
    }
    return {name: F.floor(F.ln(rate) / WIDTHS[name]) for name, rate in rates.items()}


def _merged(counts: DataFrame, wider: DataFrame, *by: str) -> DataFrame:
    """``counts`` of the groups ``by``, with the sketch of each one's ``wider`` group added."""
    total = F.sum("n").over(Window.partitionBy(*(c for c in wider.columns if c not in ("bucket", "n"))))
    shares = wider.withColumn("n", F.floor(WEIGHT * _PARTS * F.col("n") / total))
    groups = counts.select(*by, "measure").distinct()
    added = groups.join(shares, [c for c in wider.columns if c in groups.columns])
    return (
        counts.withColumn("n", F.col("n") * _PARTS).unionByName(added)
        .groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))
    )


def adaptive_limits(counts: DataFrame) -> DataFrame:
    """``lang, source, most_NAME`` for each measure, and ``least_word_length``, as buckets.

    Takes ``lang, source, measure, bucket, n`` without nulls. Of the other measures small values are
    no fault.
    """
    everything = counts.groupBy("measure", "bucket").agg(F.sum("n").alias("n"))
    by_lang = counts.groupBy("lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    merged = _merged(counts, _merged(by_lang, everything, "lang"), "lang", "source")
    group = Window.partitionBy("lang", "source", "measure")
    below, total = F.sum("n").over(group.orderBy("bucket")), F.sum("n").over(group)
    quartiles = (
        merged.select("lang", "source", "measure", "bucket", (4 * below / total).alias("quarters"))
        .groupBy("lang", "source", "measure")
        .agg(*(F.min(F.when(F.col("quarters") >= k, F.col("bucket"))).alias(f"q{k}") for k in (1, 2, 3)))
    )
    spread = SPREADS * F.greatest(F.lit(1), F.least(F.expr("q2 - q1"), F.expr("q3 - q2")))

    def of(name: str, limit: Column) -> Column:
        return F.max(F.when(F.col("measure") == name, limit))

    return quartiles.groupBy("lang", "source").agg(
        *(of(name, F.col("q3") + spread).alias(f"most_{name}") for name in WIDTHS),
        of("word_length", F.col("q1") - spread).alias("least_word_length"),
    )


def judge_quality(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Judge every document by its text's measures.

    Takes ``text``, ``lang`` and ``source``; returns ``document`` (the ``carried`` columns as a
    struct, by default all), ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (under 50 words, or more than half of them in repeated three-word windows) and
    ``kept`` (neither failed nor outside the limits of its language and source). A null or empty
    text has no words and fails. Null languages and sources are groups of their own. Repeated rows
    are judged each. An empty table, or one of short texts alone, has no limits and needs none.

    Texts are measured once: the measures are a stored table that the limits are taken from.
    """
    folder = job_folder(docs.sparkSession, "quality")
    # A letter in front tells an empty name from a missing one.
    named = {c: F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("lang", "source")}
    texts = docs.select(
        F.struct(*(carried or docs.columns)).alias("document"), "text",
        *(value.alias(name) for name, value in named.items()),
    )
    measured = stored(
        with_repeated_words(with_word_measures(texts)).select("document", "lang", "source", *COUNTS),
        folder, "measured",
    )
    buckets = F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), bucket.alias("bucket")) for name, bucket in _buckets().items()
    )))
    counts = (
        measured.where(F.col("n_words") >= MIN_WORDS).select("lang", "source", buckets.alias("m"))
        .groupBy("lang", "source", "m.measure", "m.bucket").agg(F.count("*").alias("n"))
    )
    limits = stored(adaptive_limits(stored(counts, folder, "counts")), folder, "limits")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    of = _buckets()
    within = of["word_length"] >= F.col("least_word_length")
    for name, bucket in of.items():
        within &= bucket <= F.col(f"most_{name}")
    return measured.join(sized(limits, SENT_GROUPS), ["lang", "source"], "left").select(
        "document", *COUNTS, failed.alias("base_failed"), F.when(failed, False).otherwise(within).alias("kept")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and quality verdict of all documents."""
    return judge_quality(documents(spark, sf_dir), ["doc_id"]).select("document.doc_id", "*").drop("document")
