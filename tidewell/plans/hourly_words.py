"""Word counts of every hour of message time, published once when the hour has closed.

Message time runs on in each topic partition. An hour closes when every partition has reached a time
that lies the delay after its end: whatever arrives for it from then on is late and is left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions import is_utf8, whitespace_words
from tidewell.operators import with_high_mark
from tidewell.operators.order import lateness
from tidewell.streaming import APPEND, read_written, start_stream

HOURLY_DDL = "hour_start timestamp, word string, word_count bigint, messages bigint"
DELAY_SECONDS = 86_400
_HOUR = 3600
_MARKS = "partition int, mark timestamp"
_MESSAGE = ("partition", "key", "value", "timestamp")
_WAITING = "partition int, key binary, value binary, timestamp timestamp, hour bigint, batch_id bigint, day bigint"


def words_by_hour(messages: DataFrame) -> DataFrame:
    """Occurrences of each word, and messages that hold it, for every hour of ``timestamp``.

    Words are runs between white space in valid UTF-8 payloads, in lower case. Equal messages count once.
    """
    words = F.transform(whitespace_words(F.col("value").cast("string")), F.lower)
    said = messages.select(*_MESSAGE).distinct().where(F.col("value").isNotNull() & is_utf8("value")).select(
        F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / _HOUR) * _HOUR).alias("hour_start"), words.alias("words"))
    # A word occurs once for every place in the message, and holds the message once.
    places = F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("place"), F.lit(0).alias("message")))
    held = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("place"), F.lit(1).alias("message")))
    return said.select("hour_start", F.inline(F.concat(places, held))).groupBy("hour_start", "word").agg(
        F.sum("place").alias("word_count"), F.sum("message").alias("messages"))


class HourlyWordsBatch:
    """Takes in one micro-batch and appends the hours that it closes to ``table``.

    ``work_dir/marks`` holds the time that each partition has reached after every batch, and
    ``work_dir/waiting`` the messages that are on time, by day and in order of their hour. Only messages of
    hours that close are read again; copies are found among them. Each batch writes to folders of its own, so a batch that is
    run again after a failure replaces what it had written and repeats nothing. Folders of days
    that have closed are never read again and may be removed.
    """

    def __init__(self, table: str, work_dir: str, partitions: int, delay_seconds: int):
        self.table, self.work_dir = table, work_dir
        self.partitions, self.delay = int(partitions), int(delay_seconds)

    def _marks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The greatest time of each partition after a batch; none before the first one."""
        if batch_id < 0:
            return spark.createDataFrame([], _MARKS)
        return spark.read.schema(_MARKS).parquet(f"{self.work_dir}/marks/batch_id={batch_id}")

    def _open_from(self, marks: DataFrame) -> int | None:
        """The first hour (counted from 1970) that is still open; None while a partition has sent nothing."""
        reached = marks.agg(F.count("*").alias("n"), F.unix_micros(F.min("mark")).alias("least")).first()
        if not reached.n or reached.n < self.partitions:
            return None
        return (reached.least - self.delay * 1_000_000) // (_HOUR * 1_000_000)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._marks(spark, batch_id - 1)
        records = with_high_mark(batch.select("offset", *_MESSAGE)).join(F.broadcast(before), "partition", "left")
        on_time = records.withColumn("high_mark", F.greatest("high_mark", "mark")).where(~lateness(delay_seconds=self.delay))
        hour = F.floor(F.unix_seconds("timestamp") / _HOUR)
        (
            on_time.select(*_MESSAGE, hour.alias("hour"), F.floor(hour / 24).alias("day"))
            .hint("rebalance", "day")  # few files a day, and a busy day in several tasks
            .sortWithinPartitions("day", "hour").write.mode("overwrite").partitionBy("day").parquet(f"{self.work_dir}/waiting/batch_id={batch_id}")
        )
        times = before.unionByName(batch.select("partition", F.col("timestamp").alias("mark")))
        times.groupBy("partition").agg(F.max("mark").alias("mark")).write.mode("overwrite").parquet(
            f"{self.work_dir}/marks/batch_id={batch_id}")

        closed, still_open = self._open_from(before), self._open_from(self._marks(spark, batch_id))
        waiting = spark.read.schema(_WAITING).parquet(f"{self.work_dir}/waiting")
        closing = F.lit(False) if still_open is None else (F.col("hour") < still_open) & (F.col("day") <= still_open // 24)
        if closed is not None:
            closing &= (F.col("hour") >= closed) & (F.col("day") >= closed // 24)
        words_by_hour(waiting.where(closing)).write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")


def start_hourly_words(
    records: DataFrame, table: str, work_dir: str, checkpoint: str, partitions: int,
    trigger: str | None = None, delay: dt.timedelta = dt.timedelta(seconds=DELAY_SECONDS),
) -> StreamingQuery:
    """Append the word counts of each closed hour of a topic with so many ``partitions`` to ``table``.

    A record is late if its time is more than ``delay`` (whole seconds) before that of an earlier record
    of its partition. Hours that are still open are not in the table.
    """
    step = HourlyWordsBatch(table, work_dir, partitions, int(delay.total_seconds()))
    return start_stream(records, APPEND, step, checkpoint, trigger)


def read_hourly_words(spark: SparkSession, table: str) -> DataFrame:
    """The hours published so far."""
    written = read_written(spark, table, None)
    return spark.createDataFrame([], HOURLY_DDL) if written is None else written.drop("batch_id")
