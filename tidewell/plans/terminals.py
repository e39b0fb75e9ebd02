"""Sessions of activity of each terminal that writes to the text topic.

A session ends where the next record is more than a gap later. Records less than a gap apart can't be
in different sessions, so each terminal's records are first summed up in slots as long as the gap; only
slots are then compared with their neighbours. A busy terminal costs a row per slot, not per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions import decode_utf8, is_utf8, whitespace_words
from tidewell.sources import tables

GAP_SECONDS = 600


def sessions(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``terminal, session_start, session_end, messages, words`` of every session.

    Records count by their own time, however late they arrive, and re-sent copies count once. Records
    without a key belong to no terminal. Words are runs between white space in valid UTF-8 payloads.
    """
    gap = int(gap_seconds) * 1_000_000
    words = F.when(is_utf8("value"), F.size(whitespace_words(F.col("value").cast("string")))).otherwise(0)
    # A digest stands for the payload, so copies are found without sending payloads around.
    once = records.where("key is not null").select(
        "partition", "key", "timestamp", F.sha2("value", 256).alias("payload"), words.alias("words")).distinct()
    time = F.unix_micros("timestamp")
    slots = once.groupBy(decode_utf8("key").alias("terminal"), F.floor(time / gap).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("messages"), F.sum("words").alias("words"))
    in_order = Window.partitionBy("terminal").orderBy("slot")
    begins = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > gap
    numbered = slots.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("terminal", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("messages").alias("messages"), F.sum("words").cast("bigint").alias("words"),
    ).drop("session")


def terminal_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the text topic archived under ``folder``."""
    return sessions(tables.text_records(spark, folder))
