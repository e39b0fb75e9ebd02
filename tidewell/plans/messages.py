"""Text topic jobs: the message feed, the archive, word counts and undecodable payloads.

Payload bytes are read as UTF-8 with ``decode_utf8``: NULL stays NULL and invalid
byte sequences become U+FFFD, so a bad producer never stops a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions import decode_utf8, is_utf8, split_on_space, whitespace_words
from tidewell.operators import explode_rows, project_expr, top_rows
from tidewell.session import job_folder
from tidewell.sources import tables
from tidewell.sources.topics import envelope_stream, records_since
from tidewell.streaming import (
    APPEND,
    COMPLETE,
    UPDATE,
    change_log,
    read_appended,
    run_append,
    run_complete,
    snapshots,
    start_stream,
    wait_until_done,
)

UNDECODABLE_DDL = "topic string, partition int, offset bigint, byte_length int"


def message_values(records: DataFrame) -> DataFrame:
    """Each record's payload as text; every other envelope column is dropped."""
    return records.select(decode_utf8("value").alias("value"))


def archive_rows(records: DataFrame) -> DataFrame:
    """Envelope identifiers with key and payload decoded, one row per record."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def word_counts(records: DataFrame) -> DataFrame:
    """Running count of every token split at single spaces (empty tokens included).

    Tab, newline and carriage return stay inside tokens; tokens compare exactly. The
    count is a partial aggregate per task before the shuffle, so a very frequent token
    never piles its occurrences into one task.
    """
    tokens = records.select(split_on_space(decode_utf8("value")).alias("word"))
    words = explode_rows(tokens, "word")
    return words.groupBy("word").agg(F.count(F.col("word")).alias("word_count"))


def normalized_word_counts(records: DataFrame) -> DataFrame:
    """Word counts with case folded and white-space runs as separators.

    NULL payloads and payloads that are not valid UTF-8 are skipped; empty words
    never occur.
    """
    text = records.where(F.col("value").isNotNull() & is_utf8("value")).select(
        F.col("value").cast("string").alias("text")
    )
    words = text.select(F.explode(whitespace_words("text")).alias("word"))
    return words.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("word_count"))


def ranked_words(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: ``rank, word, word_count``.

    Ties go to the smaller word in UTF-8 byte order (Spark's binary string order).
    """
    return top_rows(word_counts(records), k, "word_count", ["word"]).select(
        F.col("rank").cast("int"), "word", "word_count"
    )


def undecodable(records: DataFrame) -> DataFrame:
    """Records whose payload is present but not well-formed UTF-8, with its size."""
    return records.where(F.col("value").isNotNull() & ~is_utf8("value")).select(
        "topic", "partition", "offset", F.octet_length("value").cast("int").alias("byte_length")
    )


# ---------------------------------------------------------------------------
# Jobs over a topic archive folder (Parquet files in the envelope columns)


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The text topic archived under ``folder``, read as a stream from its first record."""
    return envelope_stream(spark, tables.table_pattern(folder, "text_records"))


def start_message_feed(
    records: DataFrame, checkpoint: str | None = None, trigger: str | None = None
) -> StreamingQuery:
    """Show every payload as text on the console, default rows and truncation."""
    return start_stream(message_values(records), APPEND, "console", checkpoint, trigger)


def start_word_count(
    records: DataFrame, checkpoint: str | None = None, trigger: str | None = None
) -> StreamingQuery:
    """Show the whole running word count on the console after every batch, 20 rows."""
    return start_stream(word_counts(records), COMPLETE, "console", checkpoint, trigger, num_rows=20)


def start_word_count_tables(
    records: DataFrame, tables_dir: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Store the whole running word count after every batch, and show 20 of its rows."""
    return start_stream(word_counts(records), COMPLETE, snapshots(tables_dir, show=20), checkpoint, trigger)


def start_top_words(
    records: DataFrame, k: int = 100, checkpoint: str | None = None, trigger: str | None = None
) -> StreamingQuery:
    """Show the ``k`` most frequent tokens on the console after every batch.

    Complete mode allows a sort and a limit after the running count; each batch the
    reading tasks' partial counts are merged into the state and only the top ``k`` rows
    are printed.
    """
    top = word_counts(records).orderBy(F.col("word_count").desc(), F.col("word").asc()).limit(int(k))
    return start_stream(top, COMPLETE, "console", checkpoint, trigger, num_rows=int(k), truncate=False)


def start_message_archive(
    records: DataFrame, path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Land every record with its envelope ids and decoded key and payload in a table.

    The checkpointed Parquet sink commits each micro-batch once, so after any number of
    restarts the table holds each (topic, partition, offset) exactly once.
    """
    return start_stream(archive_rows(records), APPEND, "parquet", checkpoint, trigger, path=path)


def start_word_count_changes(
    records: DataFrame, changes_dir: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep the running word count, writing only the counts each batch changed.

    For a vocabulary too large to rewrite after every batch. The current table is
    ``tidewell.streaming.read_changes(spark, changes_dir, ["word"])``.
    """
    return start_stream(word_counts(records), UPDATE, change_log(changes_dir, ["word"]), checkpoint, trigger)


def message_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text topic archived under ``folder`` from its first record."""
    values = project_expr(text_stream(spark, folder), "value")
    return run_append(message_values(values), job_folder(spark, "message_feed"))


def message_feed_new(
    spark: SparkSession, folder: str, start: str | dt.datetime = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Stream the text topic archived under ``folder`` from ``start`` on: ``partition, offset, value``."""
    new = records_since(text_stream(spark, folder), tables.text_records(spark, folder), start)
    values = new.select("partition", "offset", decode_utf8("value").alias("value"))
    return run_append(values, job_folder(spark, "message_feed_new"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count over the text topic archived under ``folder``."""
    return run_complete(word_counts(text_stream(spark, folder)), job_folder(spark, "word_count"))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens of the text topic under ``folder``."""
    return ranked_words(tables.text_records(spark, folder), k)


def word_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Case-folded, white-space-separated word counts of the text topic under ``folder``."""
    return normalized_word_counts(tables.text_records(spark, folder))


def start_undecodable_quarantine(
    records: DataFrame, quarantine_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append every record with an undecodable payload to a quarantine table."""
    return start_stream(undecodable(records), APPEND, "parquet", checkpoint, trigger, path=quarantine_path)


def undecodable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records of both topics under ``folder`` whose payload is not valid UTF-8.

    Both topic streams are read as one (a union of streams); returns the quarantine table.
    """
    both = text_stream(spark, folder).unionByName(envelope_stream(spark, tables.table_pattern(folder, "person_records")))
    work = job_folder(spark, "undecodable_records")
    query = start_undecodable_quarantine(both, f"{work}/quarantine", f"{work}/checkpoint", "available_now")
    wait_until_done(query)
    return read_appended(spark, f"{work}/quarantine", UNDECODABLE_DDL)


# Reference SQL (DuckDB dialect): records of both topics whose payload is present but is
# not well-formed UTF-8 (DuckDB's decode validates strictly, so TRY gives NULL for them).
UNDECODABLE_RECORDS_SQL = """
SELECT topic, partition, "offset", CAST(octet_length(value) AS INTEGER) AS byte_length
FROM (SELECT * FROM text_records UNION ALL SELECT * FROM person_records)
WHERE value IS NOT NULL AND TRY(decode(value)) IS NULL
"""

# Reference SQL (DuckDB dialect): records from the first one of their partition at or after an instant.
MESSAGE_FEED_NEW_SQL = """
SELECT partition, "offset" FROM text_records JOIN (
  SELECT partition, min("offset") AS first FROM text_records
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY partition
) USING (partition) WHERE "offset" >= first
"""
