"""Typed conviction rows: the accepted lines of dropped files, ready for analysis.

Re-sent files and unusable lines are left out. Text fields lose white space at their ends, and keep
their case and inner spaces. ``year`` and ``month`` are NULL unless they are written in digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import to_double
from tidewell.plans.crime import clean_records
from tidewell.sources import tables

CONVICTIONS_DDL = (
    "file_name string, line_no int, city_code string, city string, major_category string, "
    "minor_category string, convictions double, year int, month int"
)

# Characters up to U+0020 count as white space.
_BLANKS = "".join(map(chr, range(33)))


def _trimmed(column: str) -> Column:
    return F.btrim(column, F.lit(_BLANKS))


def _whole_number(column: str) -> Column:
    return F.when(_trimmed(column).rlike("^[0-9]+$"), _trimmed(column).try_cast("int"))


def typed_records(records: DataFrame) -> DataFrame:
    """Accepted crime records (``file_name, line_no`` and the seven string fields) with their types."""
    texts = ("city_code", "city", "major_category", "minor_category")
    return records.select(
        "file_name", "line_no", *(F.nullif(_trimmed(c), F.lit("")).alias(c) for c in texts),
        to_double("value").alias("convictions"), _whole_number("year").alias("year"), _whole_number("month").alias("month"),
    )


def conviction_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The conviction table of landed ``files`` and ``lines``, as one batch job."""
    named = clean_records(files, lines).join(files.select("file_id", "file_name"), "file_id")
    return typed_records(named)


def convictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conviction table of the drop directory landed under ``tables_dir``."""
    return conviction_rows(tables.drop_files(spark, tables_dir), tables.crime_lines(spark, tables_dir))
