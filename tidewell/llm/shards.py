"""Shards of equal size by a k-d tree over document metadata.

A cell of the tree is split along its widest dimension, measured against the whole table, where
the weight on both sides is right for the shards they hold (the median, for an even number). The
place of the split is found with histograms: each pass sums the weights in equal steps between
two bounds, for all cells at once, and narrows the bounds to the step that holds the split. Rows
with the same coordinate are ordered by their tie column and then by a hash of their key, so one
value can hold most of the rows. Only one row per cell and pass comes to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import documents, stored
from tidewell.session import job_folder

STEPS = 1024
#: A split may miss its weight by this share of the cell, so that equal texts stay together.
TOLERANCE = 0.0005
#: Rows that are numbered in one sort.
BLOCK_ROWS = 50_000
TOP = 2**62 - 1


def text_code(column: str) -> Column:
    """A string as a number that keeps the order of its first six bytes; a null is 0."""
    prefix = F.rpad(F.hex(F.substring(F.coalesce(F.col(column), F.lit("")), 1, 6)), 12, "0")
    return F.conv(F.substring(prefix, 1, 12), 16, 10).cast("long")


def hash_code(*columns: str) -> Column:
    """A hash between 0 and ``TOP``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


@dataclass
class _Cell:
    """A part of the tree: shards ``first`` to ``first + leaves - 1``."""

    first: int
    leaves: int
    widest: int = 0
    weight: int = 0
    lower: int = 0
    upper: int = TOP
    before: int = 0
    fixed: list[int] = field(default_factory=list)
    split: tuple[int, ...] = ()

    @property
    def left(self) -> int:
        return self.leaves // 2

    @property
    def step(self) -> int:
        return (self.upper - self.lower) // STEPS + 1

    def narrow(self, place: int, before: int, inside: int) -> None:
        """Take the step that holds the split, or settle for one of its edges."""
        start = self.lower + place * self.step
        end = min(self.upper, start + self.step - 1)
        wanted = self.weight * self.left / self.leaves - before
        if inside <= TOLERANCE * self.weight or (start == end and len(self.fixed) == 2):
            edge = end if wanted > inside / 2 else start - 1
            self.split = (*self.fixed, edge, *[TOP] * (2 - len(self.fixed)))
        elif start == end:
            self.fixed.append(start)
            self.lower, self.upper, self.before = 0, TOP, before
        else:
            self.lower, self.upper, self.before = start, end, before


def _values(spark: SparkSession, names: list[str], rows: list[tuple[int, ...]]) -> DataFrame:
    """A few rows of numbers, one for each cell, to be joined everywhere."""
    text = ", ".join("(" + ", ".join(f"{x}L" for x in row) + ")" for row in rows)
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {text} AS t({', '.join(names)})"))


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int, folder: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) so that the shards' sums of ``size`` are near equal.

    ``rows`` has whole numbers in ``size`` and the dimensions, and ``tie`` and ``key`` from 0 to
    ``TOP``; rows with the same dimensions and tie are kept together where the balance allows.
    With fewer rows than shards some shards stay empty; an empty table gives no rows.
    """
    spark, cells, width = rows.sparkSession, [_Cell(0, shards)], None
    rows = stored(rows.withColumn("shard", F.lit(0).cast("long")), folder, "level-0")
    level = 0
    while cells := [c for c in cells if c.leaves > 1]:
        spans = [x for d in dimensions for x in (F.min(d).alias(f"low_{d}"), F.max(d).alias(f"high_{d}"))]
        found = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("size"), *spans).collect()}
        cells = [c for c in cells if c.first in found]
        if not cells:
            break
        for cell in cells:
            row = found[cell.first]
            spread = [row[f"high_{d}"] - row[f"low_{d}"] for d in dimensions]
            width = width or [max(1, s) for s in spread]
            cell.widest = max(range(len(spread)), key=lambda i: spread[i] / width[i])
            cell.weight = row["size"]
            cell.lower, cell.upper = (row[f"{x}_{dimensions[cell.widest]}"] for x in ("low", "high"))
        along = F.element_at(F.array(*dimensions), F.col("widest").cast("int") + 1).alias("along")
        placed = rows.join(_values(spark, ["shard", "widest"], [(c.first, c.widest) for c in cells]), "shard")
        placed = placed.select("shard", "size", along, "tie", "key")
        while unsplit := [c for c in cells if not c.split]:
            _refine(placed, unsplit)
        splits = _values(spark, ["shard", "widest", "a", "b", "c", "move"], [(c.first, c.widest, *c.split, c.left) for c in cells])
        right = F.struct(along, "tie", "key") > F.struct("a", "b", "c")
        moved = F.col("shard") + F.when(right, F.col("move")).otherwise(0)
        level += 1
        rows = stored(
            rows.join(splits, "shard", "left").withColumn("shard", moved.cast("long")).select(rows.columns),
            folder, f"level-{level}",
        )
        cells = [x for c in cells for x in (_Cell(c.first, c.left), _Cell(c.first + c.left, c.leaves - c.left))]
    return rows


def _refine(placed: DataFrame, cells: list[_Cell]) -> None:
    """One histogram pass for every cell that has no split yet."""
    names = ["shard", "depth", "a", "b", "lower", "upper", "step", "earlier", "wanted"]
    bounds = _values(placed.sparkSession, names, [
        (c.first, len(c.fixed), *(c.fixed + [0, 0])[:2], c.lower, c.upper, c.step, c.before,
         max(1, c.weight * c.left // c.leaves))
        for c in cells
    ])
    depth = F.col("depth")
    at = F.when(depth == 0, F.col("along")).when(depth == 1, F.col("tie")).otherwise(F.col("key"))
    inside = (
        ((depth < 1) | (F.col("along") == F.col("a"))) & ((depth < 2) | (F.col("tie") == F.col("b")))
        & at.between(F.col("lower"), F.col("upper"))
    )
    steps = placed.join(bounds, "shard").where(inside).groupBy(
        "shard", F.expr("(CASE depth WHEN 0 THEN along WHEN 1 THEN tie ELSE key END - lower) div step").alias("place")
    ).agg(F.sum("size").alias("inside"), F.first("earlier").alias("earlier"), F.first("wanted").alias("wanted"))
    upto = F.col("earlier") + F.sum("inside").over(Window.partitionBy("shard").orderBy("place"))
    hits = steps.withColumn("upto", upto).where("upto >= wanted AND upto - inside < wanted").collect()
    by_shard = {c.first: c for c in cells}
    for hit in hits:
        by_shard[hit["shard"]].narrow(hit["place"], hit["upto"] - hit["inside"], hit["inside"])


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as ``slot``.

    Rows are dealt to blocks by ``key``; blocks are numbered side by side and then shifted by the
    rows of the blocks before them.
    """
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    dealt = rows.withColumn("block", F.col("key") % blocks)
    counts = dealt.groupBy("shard", "block").count()
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key"))
    return (
        dealt.withColumn("number", number).join(starts, ["shard", "block"])
        .withColumn("slot", (F.col("start") + F.col("number") - 1).cast("long"))
        .drop("block", "number", "start")
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Put all documents into shards of near equal bytes, along language and length.

    The source is no dimension: copies of a text differ in it, and would be torn apart.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), text_code("lang").alias("language"),
        F.octet_length(text).cast("long").alias("length"), hash_code("text").alias("tie"),
        hash_code("doc_id").alias("key"),
    )
    sharded = kd_shards(rows, ["language", "length"], shards, job_folder(spark, "shards"))
    return with_slots(sharded).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
