"""Every version of each person's profile, with the time it held.

A key's records are taken by their own time, so a late record falls where it belongs. A version begins
with a record that differs from the one before it, or that follows a deletion (a NULL payload). It ends
with the next change or deletion. Records without a full typed row are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import decode_utf8
from tidewell.operators.neighbours import DEFAULT_PART_ROWS, in_time_parts, with_neighbour, with_number
from tidewell.plans.people import PERSON_COLUMNS, PERSON_ROWS_SQL, person_rows
from tidewell.session import job_folder
from tidewell.sources import tables

_ORDER = ("timestamp", "partition", "offset")


def profile_states(records: DataFrame) -> DataFrame:
    """What each record makes of its key's profile: ``profile`` is NULL for a deletion."""
    keyed = records.where("key is not null").withColumn("deleted", F.col("value").isNull())
    rows = person_rows(keyed, "key", *_ORDER, "deleted")
    whole = F.expr(" and ".join(f"{c} is not null" for c in PERSON_COLUMNS))
    return rows.select("key", *_ORDER, "deleted", F.when(whole, F.struct(*PERSON_COLUMNS)).alias("profile")).where(
        "deleted or profile is not null").drop("deleted")


def profile_versions(states: DataFrame, part_rows: int = DEFAULT_PART_ROWS) -> DataFrame:
    """``key, version``, the person fields, ``valid_from`` and ``valid_to`` from stored ``profile_states``."""
    compared = with_neighbour(in_time_parts(states, "key", "timestamp", part_rows), "key", _ORDER, F.col("profile"), "before")
    changes = compared.where(~F.col("profile").eqNullSafe(F.col("before.value"))).drop("before")
    ended = with_neighbour(changes, "key", _ORDER, F.col("timestamp"), "next", following=True)
    numbered = with_number(ended, "key", _ORDER, F.col("profile").isNotNull(), "version")
    return numbered.where("profile is not null").select(
        decode_utf8("key").alias("key"), F.col("version").cast("int").alias("version"), "profile.*",
        F.col("timestamp").alias("valid_from"), F.col("next.value").alias("valid_to"),
    )


def write_profile_history(records: DataFrame, table: str, work_dir: str) -> None:
    """Write the versions of all ``records`` of the person topic to a new table."""
    # Records are compared several times, so their payloads are parsed into a table first.
    states = profile_states(records)
    states.write.parquet(f"{work_dir}/states")
    profile_versions(records.sparkSession.read.schema(states.schema).parquet(f"{work_dir}/states")).write.parquet(table)


def person_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """The profile history of the person topic archived under ``folder``, written to a table."""
    work = job_folder(spark, "person_profile_history")
    write_profile_history(tables.person_records(spark, folder), f"{work}/versions", work)
    return spark.read.parquet(f"{work}/versions")


# Reference SQL (DuckDB dialect) over the person topic.
PERSON_PROFILE_HISTORY_SQL = f"""
WITH states AS (
  SELECT key, "timestamp", partition, "offset",
         CASE WHEN value IS NOT NULL THEN struct_pack(f := firstName, l := lastName, b := birthDate) END AS profile
  FROM ({PERSON_ROWS_SQL})
  WHERE key IS NOT NULL AND (value IS NULL OR is_object AND firstName IS NOT NULL AND lastName IS NOT NULL AND birthDate IS NOT NULL)
), changes AS (
  SELECT * FROM states
  QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY key ORDER BY "timestamp", partition, "offset")
), versions AS (
  SELECT *, lead("timestamp") OVER w AS valid_to, count(profile) OVER w AS version
  FROM changes WINDOW w AS (PARTITION BY key ORDER BY "timestamp", partition, "offset")
)
SELECT decode(key) AS key, CAST(version AS INTEGER) AS version, profile.f, profile.l, profile.b, "timestamp" AS valid_from, valid_to
FROM versions WHERE profile IS NOT NULL
"""
