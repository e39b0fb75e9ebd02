"""Landed raw tables.

Ingestion can land a drop directory as two tables instead of files: ``drop_files``
(``file_id, file_name, modified_at``) and ``crime_lines`` (``file_id, line_no, line``),
one row per text line. Unlike the CSV stream, this form keeps each line's position,
which quarantine and de-duplication need. Topics land as Parquet in the envelope
columns (``tidewell.sources.topics.envelope_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """Pattern by which a file stream reads the Parquet table ``name`` under ``folder``.

    It takes the table as one file or as a folder of files. A stream can't read the plain path of
    a single file, which Spark takes for the folder that its partitions lie in.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed file list: ``file_id, file_name, modified_at``."""
    return spark.read.parquet(table_path(folder, "drop_files"))


def crime_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines: ``file_id, line_no, line``."""
    return spark.read.parquet(table_path(folder, "crime_lines"))


def named_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with their file's name: ``file_id, file_name, modified_at, line_no, line``.

    The join strategy is left to the optimizer: adaptive execution turns it into a
    broadcast at run time when the measured file list is small enough, and keeps a
    shuffle join on ``file_id`` otherwise; no size bound is assumed. Jobs that need only
    line content (quarantine filters, clean totals) filter or aggregate before joining,
    or match by ``file_id`` and skip the join.
    """
    return lines.join(
        files.select("file_id", "file_name", "modified_at"), on="file_id", how="inner"
    ).select("file_id", "file_name", "modified_at", "line_no", "line")


def text_records(spark: SparkSession, folder: str) -> DataFrame:
    """The text topic archive (envelope columns)."""
    return spark.read.parquet(table_path(folder, "text_records"))


def person_records(spark: SparkSession, folder: str) -> DataFrame:
    """The person topic archive (envelope columns)."""
    return spark.read.parquet(table_path(folder, "person_records"))


def non_empty(lines: DataFrame) -> DataFrame:
    """Lines that yield a record: all but blank ones (nothing beyond characters up to U+0020)."""
    return lines.where(F.col("line").rlike(r"[^\x00-\x20]"))
