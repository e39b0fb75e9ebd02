"""Person topic jobs: typed person rows, lateness, re-sent copies, quarantine and the
current profile per key.

A payload is one JSON object with string fields ``firstName``, ``lastName`` and
``birthDate``; ``birthDate`` becomes an instant when written as
``yyyy-MM-dd'T'HH:mm:ss.SSS`` plus a ``+hhmm`` offset. Invalid bytes are read as U+FFFD.
Anything that is not one well-formed JSON object gives three NULLs, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions import decode_utf8, is_utf8, parse_person
from tidewell.operators import (
    first_delivery,
    late_records,
    latest_by_key,
    on_time_records,
    watermark,
    where_present,
)
from tidewell.session import job_folder
from tidewell.sources import tables
from tidewell.sources.topics import envelope_stream
from tidewell.streaming import (
    APPEND,
    UPDATE,
    change_log,
    last_batch_id,
    read_appended,
    read_changes,
    run_append,
    start_stream,
    wait_until_done,
)

PERSON_COLUMNS = ("firstName", "lastName", "birthDate")
LATE_SECONDS = 86_400
REJECTED_DDL = "partition int, offset bigint, reason string"


def person_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Typed person rows, one per record, with the envelope columns ``keep`` in front."""
    parsed = records.select(*keep, parse_person("value").alias("_tw_person"))
    return parsed.select(*keep, *[F.col("_tw_person")[c].alias(c) for c in PERSON_COLUMNS])


def person_feed_rows(records: DataFrame, *keep: str) -> DataFrame:
    """The feed: event time tracked on the record timestamp with a one-day delay.

    No stateful operator follows the watermark, so late records are still emitted.
    """
    return person_rows(watermark(records, "timestamp", f"{LATE_SECONDS} seconds"), *keep)


def on_time_rows(records: DataFrame) -> DataFrame:
    """Person rows of records that are not more than a day behind their partition."""
    kept = on_time_records(records.select("partition", "offset", "timestamp", "value"), LATE_SECONDS)
    return person_rows(kept, "partition", "offset")


def late_rows(records: DataFrame) -> DataFrame:
    """Records more than a day behind the high mark of their partition."""
    late = late_records(records.select("partition", "offset", "timestamp"), LATE_SECONDS)
    return late.select("partition", "offset", "timestamp", "high_mark")


def deduplicated_rows(records: DataFrame) -> DataFrame:
    """Person rows with re-sent copies removed, keeping each first delivery."""
    firsts = first_delivery(records.select("partition", "key", "value", "timestamp", "offset"))
    return person_rows(firsts, "partition", "offset")


def rejected_rows(records: DataFrame) -> DataFrame:
    """Records whose feed row has a NULL field, with the first reason that applies.

    ``no_payload`` (value NULL or empty), ``not_object`` (not UTF-8 text of one JSON
    object), ``missing_name`` (first or last name NULL), ``bad_birth_date``. Invalid bytes
    alone reject nothing.
    """
    # Parse once in its own projection; the reason rules then read its fields.
    parsed = records.select("partition", "offset", "value", parse_person("value").alias("_tw_person"))
    p = F.col("_tw_person")
    incomplete = p["firstName"].isNull() | p["lastName"].isNull() | p["birthDate"].isNull()
    reason = (
        F.when(F.col("value").isNull() | (F.octet_length("value") == 0), F.lit("no_payload"))
        .when(~p["is_object"] | (incomplete & ~is_utf8("value")), F.lit("not_object"))
        .when(p["firstName"].isNull() | p["lastName"].isNull(), F.lit("missing_name"))
        .when(p["birthDate"].isNull(), F.lit("bad_birth_date"))
    )
    return where_present(parsed, reason, "reason", "partition", "offset")


def latest_changes(records: DataFrame) -> DataFrame:
    """Latest record per key as a running aggregate: ``key, partition, offset, value``.

    The greater topic partition decides first, then the greater offset. On a stream
    in update mode each batch emits only the keys it changed.
    """
    return latest_by_key(records.select("key", "partition", "offset", "value"))


def profiles_from_changes(changes: DataFrame) -> DataFrame:
    """Current profiles from latest-record rows: deleted keys (NULL value) drop out.

    Taking the maximum again makes this exact over any number of change batches,
    replayed ones included.
    """
    latest = latest_by_key(changes)
    live = latest.where(F.col("value").isNotNull())
    return person_rows(
        live.withColumn("key", decode_utf8("key")), "key", "partition", "offset"
    )


# ---------------------------------------------------------------------------
# Jobs over a topic archive folder (Parquet files in the envelope columns)


def person_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The person topic archived under ``folder``, read as a stream from its first record."""
    return envelope_stream(spark, tables.table_pattern(folder, "person_records"))


def start_person_feed(
    records: DataFrame, checkpoint: str | None = None, trigger: str | None = None
) -> StreamingQuery:
    """Show each batch of person rows on the console: 30 rows, untruncated."""
    return start_stream(
        person_feed_rows(records), APPEND, "console", checkpoint, trigger, num_rows=30, truncate=False
    )


def start_profile_merge(
    records: DataFrame, changes_dir: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Merge each batch's changed keys into the profile change log under ``changes_dir``."""
    return start_stream(latest_changes(records), UPDATE, change_log(changes_dir, ["key"]), checkpoint, trigger)


def read_profiles(spark: SparkSession, changes_dir: str, last_batch_id: int | None = None) -> DataFrame:
    """The current profiles from the change log written by ``start_profile_merge``."""
    return profiles_from_changes(read_changes(spark, changes_dir, ["key"], last_batch_id))


def person_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the person topic archived under ``folder`` into typed rows."""
    return run_append(person_feed_rows(person_stream(spark, folder)), job_folder(spark, "person_feed"))


def person_feed_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows of the topic under ``folder`` without records more than a day late."""
    return on_time_rows(tables.person_records(spark, folder))


def late_person_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the person topic under ``folder`` more than a day behind their partition."""
    return late_rows(tables.person_records(spark, folder))


def person_feed_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows of the topic under ``folder``, each set of re-sent copies kept once."""
    return deduplicated_rows(tables.person_records(spark, folder))


def start_reject_quarantine(
    records: DataFrame, quarantine_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append every person record that gives an incomplete row, with the reason, to a
    quarantine table."""
    return start_stream(rejected_rows(records), APPEND, "parquet", checkpoint, trigger, path=quarantine_path)


def person_records_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the person topic archived under ``folder``; returns the quarantine table."""
    work = job_folder(spark, "person_records_rejected")
    query = start_reject_quarantine(
        person_stream(spark, folder), f"{work}/quarantine", f"{work}/checkpoint", "available_now"
    )
    wait_until_done(query)
    return read_appended(spark, f"{work}/quarantine", REJECTED_DDL)


def latest_person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per person key, merged batch by batch from the person topic."""
    work = job_folder(spark, "latest_person_profiles")
    query = start_profile_merge(
        person_stream(spark, folder), f"{work}/changes", f"{work}/checkpoint", "available_now"
    )
    wait_until_done(query)
    return read_profiles(spark, f"{work}/changes", last_batch_id(query))


# Reference SQL (DuckDB dialect): records more than a day behind their partition's
# high mark, the greatest timestamp at a lower offset.
LATE_PERSON_RECORDS_SQL = """
SELECT partition, "offset", "timestamp", high_mark FROM (
  SELECT partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM person_records
) WHERE "timestamp" < high_mark - INTERVAL 1 DAY
"""

# Reference SQL (DuckDB dialect) for reading bytes as text. Bytes print as characters or as
# \xHH, so valid sequences and the longest invalid ones can be told apart by a pattern; the
# invalid ones become U+FFFD.
_NEXT = r"\\x[89AB][0-9A-F]"
_INVALID = "|".join((
    rf"\\xE0\\x[AB][0-9A-F]", rf"\\xE[1-9A-CEF]{_NEXT}", rf"\\xED\\x[89][0-9A-F]",
    rf"\\xF0\\x[9AB][0-9A-F](?:{_NEXT})?", rf"\\xF[1-3]{_NEXT}(?:{_NEXT})?",
    rf"\\xF4\\x8[0-9A-F](?:{_NEXT})?", r"\\x[89A-F][0-9A-F]",
))
_VALID = "|".join((
    r"[^\\]+", r"\\x[0-7][0-9A-F]", rf"\\x(?:C[2-9A-F]|D[0-9A-F]){_NEXT}",
    rf"\\xE0\\x[AB][0-9A-F]{_NEXT}", rf"\\xE[1-9A-CEF]{_NEXT}{_NEXT}", rf"\\xED\\x[89][0-9A-F]{_NEXT}",
    rf"\\xF0\\x[9AB][0-9A-F]{_NEXT}{_NEXT}", rf"\\xF[1-3]{_NEXT}{_NEXT}{_NEXT}",
    rf"\\xF4\\x8[0-9A-F]{_NEXT}{_NEXT}",
))
SUBSTITUTED_TEXT_SQL = f"""decode(array_to_string(list_transform(
    regexp_extract_all(value::VARCHAR, '{_VALID}|{_INVALID}'),
    lambda x: CASE WHEN regexp_full_match(x, '{_VALID}') THEN x ELSE '\\xEF\\xBF\\xBD' END), '')::BLOB)"""

# Reference SQL (DuckDB dialect) for the person rows: one JSON object,
# string fields as text and other values as compact JSON text, and the birth instant only
# for the exact form yyyy-MM-ddTHH:mm:ss.SSS plus a +hhmm offset.
_PERSON_FIELD_SQL = """CASE WHEN is_object THEN
  CASE json_type(j, '$.{f}')
    WHEN 'VARCHAR' THEN json_extract_string(j, '$.{f}')
    WHEN 'NULL' THEN NULL
    ELSE json_extract(j, '$.{f}')::VARCHAR END END"""

PERSON_ROWS_SQL = f"""
WITH decoded AS (
  SELECT r.*, TRY(decode(value)) IS NOT NULL AS is_utf8,
         coalesce(TRY(decode(value)), {SUBSTITUTED_TEXT_SQL}) AS text
  FROM person_records r
), parsed AS (
  SELECT *, TRY(text::JSON) AS j FROM decoded
), objects AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
), fields AS (
  SELECT *, {_PERSON_FIELD_SQL.format(f='firstName')} AS firstName,
         {_PERSON_FIELD_SQL.format(f='lastName')} AS lastName,
         {_PERSON_FIELD_SQL.format(f='birthDate')} AS birth_text
  FROM objects
)
SELECT *, CASE WHEN regexp_full_match(birth_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}[+-]\\d{{4}}')
               THEN TRY(strptime(birth_text, '%Y-%m-%dT%H:%M:%S.%g%z')) END AS birthDate
FROM fields
"""

PERSON_FEED_SQL = f"SELECT firstName, lastName, birthDate FROM ({PERSON_ROWS_SQL})"

PERSON_FEED_ON_TIME_SQL = f"""
SELECT partition, "offset", firstName, lastName, birthDate FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM ({PERSON_ROWS_SQL})
) WHERE high_mark IS NULL OR NOT ("timestamp" < high_mark - INTERVAL 1 DAY)
"""

PERSON_FEED_DEDUPLICATED_SQL = f"""
SELECT partition, "offset", firstName, lastName, birthDate FROM ({PERSON_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY partition, key, value, "timestamp" ORDER BY "offset") = 1
"""

PERSON_RECORDS_REJECTED_SQL = f"""
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset",
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
              WHEN NOT is_object OR NOT is_utf8 AND (firstName IS NULL OR lastName IS NULL OR birthDate IS NULL)
                THEN 'not_object'
              WHEN firstName IS NULL OR lastName IS NULL THEN 'missing_name'
              WHEN birthDate IS NULL THEN 'bad_birth_date' END AS reason
  FROM ({PERSON_ROWS_SQL})
) WHERE reason IS NOT NULL
"""

LATEST_PERSON_PROFILES_SQL = f"""
SELECT decode(key) AS key, partition, "offset", firstName, lastName, birthDate FROM (
  SELECT * FROM ({PERSON_ROWS_SQL}) WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1
) WHERE value IS NOT NULL
"""
