"""Comparing each record of a key with the one before or after it, however many the key has.

A window over a whole key would sort all its records in one task. Keys with many records are
therefore cut into parts by time, which are sorted each for itself; what lies just before or after a
part comes from one row per part. Other keys are one part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_tw_part"
DEFAULT_PART_ROWS = 1 << 16


def in_time_parts(df: DataFrame, key: str, time: str, part_rows: int = DEFAULT_PART_ROWS) -> DataFrame:
    """Add the part of each record: NULL for keys of up to ``part_rows`` records, else from 0 in order of ``time``."""
    micros = F.unix_micros(time)
    large = (
        df.groupBy(key).agg(F.count("*").alias("n"), F.min(micros).alias("first"), F.max(micros).alias("last"))
        .where(F.col("n") > int(part_rows))
        .select(key, "first", ((F.col("last") - F.col("first") + 1) / F.ceil(F.col("n") / int(part_rows))).alias("width"))
    )
    return df.join(large, key, "left").withColumn(PART, F.floor((micros - F.col("first")) / F.col("width"))).drop("first", "width")


def with_neighbour(
    df: DataFrame, key: str, order: Sequence[str], value: Column, alias: str, following: bool = False
) -> DataFrame:
    """Add ``value`` of the record just before (or after) in ``order``, as a struct with one field ``value``.

    The struct is NULL where the key has no such record. Takes rows of ``in_time_parts``; ``order`` must
    be unique within a key and begin with its time.
    """
    sides = [F.col(c).desc() if following else F.col(c).asc() for c in order]
    held = F.struct(value.alias("value"))
    nearest = F.min_by if following else F.max_by
    edges = df.where(F.col(PART).isNotNull()).groupBy(key, PART).agg(nearest(held, F.struct(*order)).alias("edge"))
    by_part = Window.partitionBy(key).orderBy(F.col(PART).desc() if following else F.col(PART).asc())
    outside = edges.select(key, PART, F.lag("edge").over(by_part).alias("_tw_outside"))
    inside = F.lag(held).over(Window.partitionBy(key, PART).orderBy(*sides))
    return (
        df.withColumn("_tw_inside", inside).join(outside, [key, PART], "left")
        .withColumn(alias, F.coalesce("_tw_inside", "_tw_outside")).drop("_tw_inside", "_tw_outside")
        .select(*df.columns, alias)
    )


def with_number(df: DataFrame, key: str, order: Sequence[str], counted: Column, alias: str) -> DataFrame:
    """Add how many records of the key up to this one in ``order`` are ``counted``; takes rows of ``in_time_parts``."""
    one = F.when(counted, 1).otherwise(0)
    parts = df.where(F.col(PART).isNotNull()).groupBy(key, PART).agg(F.sum(one).alias("n"))
    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(key, PART, F.sum("n").over(before).alias("_tw_earlier"))
    within = Window.partitionBy(key, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn(alias, F.sum(one).over(within)).join(earlier, [key, PART], "left")
        .withColumn(alias, F.col(alias) + F.coalesce("_tw_earlier", F.lit(0))).select(*df.columns, alias)
    )
