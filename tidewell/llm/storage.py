"""Tables that operators write between steps, and joins against short id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A list of at most so many ids (about 32 MB) may be sent to every executor.
BROADCAST_IDS = 2_000_000


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table under ``folder`` and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """Mark a stored table for broadcast when it has few rows; Spark joins a longer one."""
    return F.broadcast(table) if table.count() <= most else table
