"""The peers of each small area: the areas whose convictions are most alike in number and kind.

Two areas differ by the sum, over all offences, of how far their counts lie apart. Comparing every area
with every other is avoided in two ways, and the result stays exact:

* Areas with the same counts are one profile, compared once, however many they are.
* Two profiles differ at least by how far their totals lie apart. Profiles are stored in blocks by total.
  Neighbours in its own block tell a profile how far its peers can lie at most, and so which blocks it
  has to meet at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import top_per_group
from tidewell.plans.conviction_analysis import CONVICTION_TABLE_SQL
from tidewell.plans.conviction_rows import convictions
from tidewell.session import job_folder

#: Profiles in a block. Two blocks meet in one task.
BLOCK_PROFILES = 1024
_OFFENCE = ("major_category", "minor_category")
_NEAR = "profile string, difference double, peer string"


def area_profiles(rows: DataFrame) -> DataFrame:
    """``city_code, profile, total, counts``: each area's counts that are not 0, by offence, and a digest of them."""
    known = rows.where("city_code is not null")
    sums = known.groupBy("city_code", *_OFFENCE).agg(F.sum("convictions").alias("n"))
    count = F.struct(F.to_json(F.struct(*_OFFENCE)).alias("offence"), "n")
    areas = sums.groupBy("city_code").agg(
        F.sort_array(F.collect_list(F.when(F.col("n") != 0, count))).alias("counts"), F.sum(F.abs("n")).alias("total"))
    return areas.select("city_code", F.sha2(F.to_json("counts"), 256).alias("profile"), "total", "counts")


def _matrix(frame: pd.DataFrame, offences: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(frame), len(offences)))
    for row, counts in enumerate(frame["counts"]):
        for count in counts:
            out[row, offences[count["offence"]]] = count["n"]
    return out


def _differences(left: pd.DataFrame, right: pd.DataFrame):
    """For each profile of ``left`` in turn, its difference from every one of ``right``."""
    names = {count["offence"] for frame in (left, right) for counts in frame["counts"] for count in counts}
    offences = {name: place for place, name in enumerate(sorted(names))}
    others = _matrix(right, offences)
    for counts in _matrix(left, offences):
        yield np.abs(others - counts).sum(axis=1)


def _reach(wanted: int):
    """How far the ``wanted`` nearest areas of a profile can lie at most, from its own block."""

    def reach(block: pd.DataFrame) -> pd.DataFrame:
        sizes, out = block["areas"].map(len).to_numpy(), []
        for differences in _differences(block, block):
            order = np.argsort(differences, kind="stable")
            enough = np.searchsorted(np.cumsum(sizes[order]), wanted)
            out.append(differences[order[enough]] if enough < len(order) else np.inf)
        return block[["block", "profile", "total"]].assign(reach=out)

    return reach


def _nearest(wanted: int):
    """The ``wanted`` nearest areas of each profile on the left among those of one block on the right."""

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            sizes = right["areas"].map(len).to_numpy()
            peers = np.array([area for areas in right["areas"] for area in areas], dtype=object)
            # Python orders text by code point, as UTF-8 bytes do.
            by_name = np.argsort(peers, kind="stable")
            for profile, differences in zip(left["profile"], _differences(left, right)):
                each = np.repeat(differences, sizes)[by_name]
                best = np.argsort(each, kind="stable")[:wanted]
                out.extend(zip([profile] * len(best), each[best], peers[by_name[best]]))
        return pd.DataFrame(out, columns=["profile", "difference", "peer"])

    return nearest


def peers(areas: DataFrame, work_dir: str, k: int = 10, block_profiles: int = BLOCK_PROFILES) -> DataFrame:
    """``city_code, rank, peer, difference``: the ``k`` areas nearest to each one of ``area_profiles``.

    Ties go to the smaller code. Steps are stored under ``work_dir``.
    """
    spark, wanted = areas.sparkSession, int(k) + 1  # an area is among the nearest to its own profile

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    areas = stored(areas, "areas")
    # No area has more peers of one profile than the first few by code.
    first = top_per_group(areas.select("profile", "city_code", F.lit(0).alias("same")), ["profile"], wanted, "same", ["city_code"])
    profiles = areas.groupBy("profile").agg(F.any_value("total").alias("total"), F.any_value("counts").alias("counts")).join(
        first.groupBy("profile").agg(F.sort_array(F.collect_list("city_code")).alias("areas")), "profile")
    profiles = stored(profiles, "profiles")
    blocks = max(1, -(-profiles.count() // int(block_profiles)))
    blocked = stored(profiles.repartitionByRange(blocks, "total", "profile").withColumn("block", F.spark_partition_id()), "blocks")

    reach = blocked.groupBy("block").applyInPandas(_reach(wanted), "block int, profile string, total double, reach double")
    reach = stored(reach, "reach")
    # One entry for each block, that is for about a thousand profiles.
    bounds = blocked.groupBy("block").agg(F.min("total").alias("least"), F.max("total").alias("most")).agg(
        F.collect_list(F.struct("block", "least", "most"))).scalar()
    met = F.filter("bounds", lambda b: (b["most"] >= F.col("total") - F.col("reach")) & (b["least"] <= F.col("total") + F.col("reach")))
    meetings = reach.select("*", bounds.alias("bounds")).select("block", "profile", F.explode(met).alias("met"))
    meetings = stored(meetings.select("block", "profile", F.col("met.block").alias("other")), "meetings")

    left = meetings.join(blocked.select("profile", "counts"), "profile")
    right = meetings.select("block", "other").distinct().join(
        blocked.select(F.col("block").alias("other"), "counts", "areas"), "other").toDF("met", "by", "counts", "areas")
    near = left.groupBy("other", "block").cogroup(right.groupBy("met", "by")).applyInPandas(_nearest(wanted), _NEAR)
    nearest = near.groupBy("profile").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("difference", "peer"))), 1, wanted).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["peer"] != F.col("city_code")), 1, int(k))
    return areas.select("city_code", "profile").join(nearest, "profile").select("city_code", F.posexplode(others).alias("place", "n")).select(
        "city_code", (F.col("place") + 1).alias("rank"), "n.peer", "n.difference")


def similar_areas(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` peers of each area in the drop directory landed under ``tables_dir``."""
    return peers(area_profiles(convictions(spark, tables_dir)), job_folder(spark, "similar_areas"), k)


# Reference SQL (DuckDB dialect) over the landed tables: every area against every other.
SIMILAR_AREAS_SQL = f"""
WITH counts AS (
  SELECT city_code, coalesce(major_category, '') || '|' || coalesce(minor_category, '') AS offence, sum(convictions) AS n
  FROM ({CONVICTION_TABLE_SQL}) WHERE city_code IS NOT NULL GROUP BY ALL
), totals AS (SELECT city_code, sum(n) AS total FROM counts GROUP BY ALL),
shared AS (
  SELECT a.city_code, b.city_code AS peer, sum(a.n + b.n - abs(a.n - b.n)) AS shared
  FROM counts a JOIN counts b USING (offence) WHERE a.n > 0 AND b.n > 0 GROUP BY ALL
)
SELECT a.city_code, CAST(row_number() OVER (PARTITION BY a.city_code ORDER BY a.total + b.total - coalesce(shared, 0), b.city_code) AS INTEGER) AS rank,
       b.city_code AS peer, a.total + b.total - coalesce(shared, 0) AS difference
FROM totals a JOIN totals b ON a.city_code <> b.city_code
LEFT JOIN shared s ON s.city_code = a.city_code AND s.peer = b.city_code
QUALIFY rank <= 10
"""
