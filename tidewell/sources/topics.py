"""Topic sources: records in the Kafka envelope.

``kafka_stream`` subscribes to a live topic. ``envelope_stream`` and ``envelope_table``
read the same columns from Parquet files, which is how a topic is replayed from an
archive (and how jobs are exercised where no broker is reachable). Both give the
envelope columns ``key, value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.schemas import ENVELOPE_SCHEMA


#: Where to begin: with the first retained record, with new ones alone, or at an instant.
EARLIEST, LATEST = "earliest", "latest"


def _start_options(start: str | dt.datetime) -> dict[str, str]:
    """Kafka options for a start. An instant is looked up in each partition by the broker; partitions
    without a record since then begin with new ones."""
    if isinstance(start, str):
        return {"startingOffsets": start}
    if start.tzinfo is None:
        raise ValueError("the start needs a time zone")
    millis = math.ceil((start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(milliseconds=1))
    return {"startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}


def records_since(records: DataFrame, archive: DataFrame, start: str | dt.datetime) -> DataFrame:
    """The records from ``start`` on, of a table or stream that replays a topic from its ``archive``.

    In each partition the first one is that with the lowest offset among those at or after an instant.
    All later offsets follow, also records whose own time is earlier. ``LATEST`` passes over everything
    that the archive holds now.
    """
    if start == EARLIEST:
        return records
    if start == LATEST:
        ends = archive.groupBy("partition").agg(F.max("offset").alias("_tw_last"))
        return records.join(F.broadcast(ends), "partition", "left").where(
            F.col("_tw_last").isNull() | (F.col("offset") > F.col("_tw_last"))).select(records.columns)
    # One row for each topic partition, so this may be sent everywhere.
    firsts = archive.where(F.col("timestamp") >= F.lit(start)).groupBy("partition").agg(F.min("offset").alias("_tw_first"))
    return records.join(F.broadcast(firsts), "partition").where(F.col("offset") >= F.col("_tw_first")).select(records.columns)


def kafka_stream(
    spark: SparkSession,
    servers: str | list[str],
    topic: str,
    starting_offsets: str | dt.datetime = EARLIEST,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to one topic on a broker list (``host:port,host:port``).

    The stream starts from the earliest retained record unless ``starting_offsets`` says
    otherwise (``LATEST`` or an instant); a restarted query resumes from its checkpoint instead.
    ``max_offsets_per_trigger`` bounds a micro-batch and ``min_partitions`` splits
    large topic partitions over more read tasks. Needs the
    ``spark-sql-kafka-0-10`` package that matches the cluster's Spark and Scala.
    """
    if isinstance(servers, (list, tuple)):
        servers = ",".join(servers)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions is not None:
        reader = reader.option("minPartitions", int(min_partitions))
    for name, value in (_start_options(starting_offsets) | options).items():
        reader = reader.option(name, value)
    return reader.load()


def envelope_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files of envelope records under ``path`` as a stream.

    ``file_glob`` narrows the files taken from the folder (for example one table
    file among others).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def envelope_table(spark: SparkSession, path: str) -> DataFrame:
    """Envelope records at ``path`` read once as a static table."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
