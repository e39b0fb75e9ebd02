"""Ingest health reports: one row per dropped file and one row per topic partition.

They answer the questions an on-call engineer asks before trusting the totals and
feeds: which files were re-sent or carry rejected lines, and which topic partitions
have offset gaps, late records, re-sent copies or empty payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import is_utf8
from tidewell.operators import first_delivery, late_records
from tidewell.plans.crime import resent_files, with_reject_reason
from tidewell.sources import tables

REJECT_REASONS = ("blank", "short", "long", "bad_value")


def file_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per dropped file: lines, records, rejected lines by reason, and the earlier file
    it repeats (``first_file_name``, NULL when the content is new)."""
    reasons = with_reject_reason(lines.select("file_id", "line_no", "line"))
    counts = reasons.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line") != F.lit(""), 1)).alias("records"),
        *[F.count(F.when(F.col("reason") == F.lit(r), 1)).alias(r) for r in REJECT_REASONS],
    )
    zero = F.lit(0).cast("bigint")
    report = files.select("file_id", "file_name", "modified_at").join(counts, on="file_id", how="left")
    resent = resent_files(files, lines).select("file_id", "first_file_name")
    return report.join(resent, on="file_id", how="left").select(
        "file_name",
        "modified_at",
        *[F.coalesce(c, zero).alias(c) for c in ("lines", "records", *REJECT_REASONS)],
        "first_file_name",
    )


def drop_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File report over the landed drop-directory tables under ``tables_dir``."""
    return file_report(tables.drop_files(spark, tables_dir), tables.crime_lines(spark, tables_dir))


def partition_report(records: DataFrame, delay_seconds: int = 86_400) -> DataFrame:
    """Per topic partition: record count, offset range and gaps, late records (more
    than ``delay_seconds`` behind the partition's high mark), re-sent copies, NULL keys, NULL or
    empty payloads and payloads that are not valid UTF-8."""
    keys = ["topic", "partition"]
    base = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull() | (F.octet_length("value") == 0), 1)).alias("empty_values"),
        F.count(F.when(F.col("value").isNotNull() & ~is_utf8("value"), 1)).alias("undecodable_values"),
    )
    late = (
        late_records(records.select(*keys, "offset", "timestamp"), delay_seconds, group=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("late_records"))
    )
    firsts = (
        first_delivery(records, identity=(*keys, "key", "value", "timestamp"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_tw_firsts"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        base.join(late, on=keys, how="left")
        .join(firsts, on=keys, how="left")
        .select(
            *keys,
            "records",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("offset_gaps"),
            F.coalesce("late_records", zero).alias("late_records"),
            (F.col("records") - F.col("_tw_firsts")).alias("resent_copies"),
            "null_keys",
            "empty_values",
            "undecodable_values",
        )
    )


def topic_partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Partition report over both topic archives under ``folder``."""
    both = tables.text_records(spark, folder).unionByName(tables.person_records(spark, folder))
    return partition_report(both)


# Reference SQL (DuckDB dialect) for the two reports.
DROP_FILE_REPORT_SQL = """
WITH fields AS (
  SELECT l.file_id, l.line,
         len(regexp_extract_all(l.line || ',', '("[^"]*"|[^,"]*),', 1)) AS n_fields,
         list_transform(regexp_extract_all(l.line || ',', '("[^"]*"|[^,"]*),', 1),
           lambda x: NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                 THEN x[2:-2] ELSE x END, ''))[5] AS value
  FROM crime_lines l
), reasons AS (
  SELECT file_id, line,
         CASE WHEN line = '' THEN 'blank'
              WHEN n_fields < 7 THEN 'short'
              WHEN n_fields > 7 THEN 'long'
              WHEN value IS NULL
                OR NOT regexp_matches(value, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$') THEN 'bad_value'
         END AS reason
  FROM fields
), counts AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE line <> '') AS records,
         count(*) FILTER (WHERE reason = 'blank') AS blank, count(*) FILTER (WHERE reason = 'short') AS short,
         count(*) FILTER (WHERE reason = 'long') AS long, count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
  FROM reasons GROUP BY file_id
), content AS (
  SELECT f.file_id, f.file_name, f.modified_at, count(l.line_no) AS n_lines,
         coalesce(string_agg(l.line, chr(10) ORDER BY l.line_no), '') AS body
  FROM drop_files f LEFT JOIN crime_lines l ON l.file_id = f.file_id
  GROUP BY f.file_id, f.file_name, f.modified_at
), firsts AS (
  SELECT file_id, first_value(file_name) OVER (PARTITION BY n_lines, body ORDER BY modified_at, file_name) AS first_name
  FROM content
)
SELECT f.file_name, f.modified_at,
       coalesce(c.lines, 0) AS lines, coalesce(c.records, 0) AS records,
       coalesce(c.blank, 0) AS blank, coalesce(c.short, 0) AS short,
       coalesce(c.long, 0) AS long, coalesce(c.bad_value, 0) AS bad_value,
       CASE WHEN x.first_name <> f.file_name THEN x.first_name END AS first_file_name
FROM drop_files f LEFT JOIN counts c ON c.file_id = f.file_id JOIN firsts x ON x.file_id = f.file_id
"""

TOPIC_PARTITION_REPORT_SQL = """
WITH records AS (
  SELECT * FROM text_records UNION ALL SELECT * FROM person_records
), marks AS (
  SELECT topic, partition, "timestamp",
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM records
), late AS (
  SELECT topic, partition, count(*) FILTER (WHERE "timestamp" < high_mark - INTERVAL 1 DAY) AS late_records
  FROM marks GROUP BY topic, partition
), firsts AS (
  SELECT topic, partition, count(*) AS n FROM (
    SELECT DISTINCT topic, partition, key, value, "timestamp" FROM records) GROUP BY topic, partition
)
SELECT r.topic, r.partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       any_value(l.late_records) AS late_records,
       count(*) - any_value(f.n) AS resent_copies,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND TRY(decode(value)) IS NULL) AS undecodable_values
FROM records r JOIN late l USING (topic, partition) JOIN firsts f USING (topic, partition)
GROUP BY r.topic, r.partition
"""
