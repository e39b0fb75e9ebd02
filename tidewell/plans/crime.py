"""Crime extract jobs: records, feeds, running conviction totals, quarantine and re-sends.

Input arrives in one of two forms:

* a drop directory of headerless CSV extracts, read as a stream with
  ``tidewell.sources.files.csv_stream`` (rows carry ``file_name``);
* the same files landed as raw tables (``drop_files``, ``crime_lines``), which also
  keep each line's number, as quarantine and re-send detection need.

Every total reads the ``value`` field as a number with ``to_double``: decimal or
exponent notation, NaN or Infinity, surrounding white space allowed; anything else
adds nothing, and a group with no number sums to NULL. Grouping fields are compared
exactly as written (case, spaces, NULL as its own group). Totals count every record,
repeated lines and re-sent files included, except in ``clean_category_totals``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions import csv_field_count, is_decimal_number, parse_crime_line, to_double
from tidewell.operators import (
    content_fingerprints,
    order_columns,
    running_sum,
    sort_result,
    sql_over_stream,
    where_present,
)
from tidewell.schemas import CRIME_FIELDS
from tidewell.session import job_folder
from tidewell.sources import tables
from tidewell.sources.files import csv_stream, decoded_name
from tidewell.streaming import (
    APPEND,
    COMPLETE,
    UPDATE,
    change_log,
    last_batch_id,
    read_snapshot,
    read_written,
    shown,
    snapshots,
    start_stream,
    wait_until_done,
)

DEFAULT_YEAR = "2016"

# Value columns of the running totals; every other column of a totals table is a key.
TOTAL_COLUMNS = ("convictions", "records")

# Shuffle (and state) partitions for running tables over a small key domain (the
# categories or districts of one year, the files of one micro-batch). The reading tasks
# have already reduced each batch to a row per key, so one partition holds few rows, and
# a micro-batch pays for one state commit.
SMALL_TABLE_PARTITIONS = 1

# ---------------------------------------------------------------------------
# Records


def records_from_lines(named_lines: DataFrame) -> DataFrame:
    """Crime records from landed lines: one per line that is not blank.

    Columns: ``file_name, line_no`` and the seven declared string fields.
    """
    parsed = tables.non_empty(named_lines).select(
        "file_name", "line_no", parse_crime_line("line").alias("_tw_record")
    )
    return parsed.select(
        "file_name", "line_no", *[F.col("_tw_record")[f].alias(f) for f in CRIME_FIELDS]
    )


def land_records(records: DataFrame, path: str) -> None:
    """Write crime records to a new Parquet table at ``path`` (an existing one is an error)."""
    records.write.mode("errorifexists").parquet(path)


def crime_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every dropped file parsed into the seven declared fields.

    Reads the landed ``drop_files`` and ``crime_lines`` tables under ``tables_dir``,
    lands the records in a Parquet table under the checkpoint folder and returns it.
    """
    lines = tables.named_lines(tables.drop_files(spark, tables_dir), tables.crime_lines(spark, tables_dir))
    path = f"{job_folder(spark, 'crime_records')}/records"
    land_records(records_from_lines(lines), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Stateless feed


def conviction_feed(records: DataFrame) -> DataFrame:
    """City, year, month and the conviction count, unchanged text; one row per record."""
    return records.select("city", "year", "month", F.col("value").alias("convictions"))


# ---------------------------------------------------------------------------
# Running totals


def conviction_totals(
    records: DataFrame,
    keys: Sequence[str],
    year: str | None = None,
    with_records: bool = False,
) -> DataFrame:
    """Sum of convictions per key, optionally for one year and with a record count.

    ``year`` is compared exactly as text: ``' 2016'`` and NULL do not match ``'2016'``.
    """
    if year is not None:
        records = records.where(F.col("year") == F.lit(year))
    aggs = [F.sum(to_double("value")).alias("convictions")]
    if with_records:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return records.groupBy(*keys).agg(*aggs)


def category_totals(records: DataFrame, year: str = DEFAULT_YEAR, ranked: bool = True) -> DataFrame:
    """Running convictions per major category for one year, largest first.

    The year filter is SQL over the named stream, with the year bound as a parameter;
    the sum and the ranking follow as DataFrame calls. A sorted streaming aggregate
    re-sorts the whole table every batch (a range shuffle and its sampling job), which
    a display needs; a job that stores the table passes ``ranked=False`` and orders
    when reading (``category_order``).
    """
    view = f"crime_records_{uuid.uuid4().hex[:10]}"
    of_year = sql_over_stream(
        records,
        view,
        f"SELECT major_category, value FROM {view} WHERE year = :year",
        {"year": year},
        keep_view=False,
    )
    totals = running_sum(of_year, "major_category", to_double("value"), "convictions")
    return sort_result(totals, "convictions", tie_break=["major_category"]) if ranked else totals


def category_order() -> list:
    """Largest total first, NULL totals last, ties by category ascending."""
    return order_columns("convictions", True, ["major_category"])


def rank_per_batch(stored: DataFrame, order: Sequence, rank: str = "rank") -> DataFrame:
    """Number the rows of each stored batch table by ``order``, 1-based.

    The window is partitioned by ``batch_id``, so batches are ranked in parallel; each
    batch's table is the aggregated category table of one year, whose size is the
    number of distinct categories, not the number of records.
    """
    return stored.withColumn(rank, F.row_number().over(Window.partitionBy("batch_id").orderBy(*order)))


def city_order() -> list:
    """Largest total first, NULL totals last, ties by district ascending."""
    return order_columns("convictions", True, ["city"])


def minor_category_order() -> list:
    """Largest total first, NULL totals last, ties by major then minor category."""
    return order_columns("convictions", True, ["major_category", "minor_category"])


def city_totals(records: DataFrame, year: str = DEFAULT_YEAR, ranked: bool = True) -> DataFrame:
    """Running convictions per district for one year, largest first."""
    totals = conviction_totals(records, ["city"], year)
    return totals.orderBy(*city_order()) if ranked else totals


def minor_category_totals(records: DataFrame, year: str = DEFAULT_YEAR, ranked: bool = True) -> DataFrame:
    """Running convictions per major and minor category for one year, largest first."""
    totals = conviction_totals(records, ["major_category", "minor_category"], year)
    return totals.orderBy(*minor_category_order()) if ranked else totals


def category_year_totals(records: DataFrame) -> DataFrame:
    """Running convictions per year and major category, every year at once."""
    return conviction_totals(records, ["year", "major_category"])


def month_totals(records: DataFrame) -> DataFrame:
    """Running convictions and record counts per year and month as written."""
    return conviction_totals(records, ["year", "month"], with_records=True)


def area_totals(records: DataFrame) -> DataFrame:
    """Running convictions and record counts per small-area code (high cardinality)."""
    return conviction_totals(records, ["city_code"], with_records=True)


def city_category_year(records: DataFrame) -> DataFrame:
    """Running convictions per district, major category and year."""
    return conviction_totals(records, ["city", "major_category", "year"])


# ---------------------------------------------------------------------------
# Quarantine and re-sent files


def with_reject_reason(named_lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a line fails, or NULL for an accepted line.

    ``blank`` (empty line), ``short`` (fewer than seven fields), ``long`` (more than
    seven, even if the extra ones are empty), ``bad_value`` (value NULL or not a
    decimal or exponent number). Fields are counted outside double quotes.
    """
    columns = named_lines.columns
    return _measured(named_lines).select(*columns, _reason().alias("reason"))


def _measured(lines: DataFrame) -> DataFrame:
    # Count and parse once in their own projection; the rules then read the results.
    return lines.select(
        *lines.columns,
        csv_field_count("line").alias("_tw_fields"),
        parse_crime_line("line")["value"].alias("_tw_value"),
    )


def _reason():
    fields = F.col("_tw_fields")
    return (
        F.when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(fields < 7, F.lit("short"))
        .when(fields > 7, F.lit("long"))
        .when(~is_decimal_number(F.col("_tw_value")), F.lit("bad_value"))
    )


def rejected_lines(named_lines: DataFrame) -> DataFrame:
    """Lines (already carrying ``file_name``) that do not make a usable record, with the reason."""
    return where_present(_measured(named_lines), _reason(), "reason", "file_name", "line_no", "line")


def rejected_lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``rejected_lines`` for landed lines: the rules run on the lines first, and only the
    rejected ones are joined to the file list for their names."""
    rejected = where_present(
        _measured(lines.select("file_id", "line_no", "line")), _reason(), "reason", "file_id", "line_no", "line"
    )
    return rejected.join(files.select("file_id", "file_name"), on="file_id").select(
        "file_name", "line_no", "line", "reason"
    )


LINES_DDL = "file_id bigint, line_no int, line string"


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed ``crime_lines`` table under ``folder``, one file or many, as a stream."""
    reader = spark.readStream.schema(LINES_DDL)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(tables.table_pattern(folder, "crime_lines"))


def start_line_quarantine(
    lines: DataFrame, files: DataFrame, quarantine_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append every rejected line, with its file name and reason, to a quarantine table.

    ``lines`` is a stream of landed lines; ``files`` the (static) file list it joins to.
    The checkpointed Parquet sink writes each line once across restarts.
    """
    return start_stream(rejected_lines_of(files, lines), APPEND, "parquet", checkpoint, trigger, path=quarantine_path)


def crime_lines_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the landed lines under ``tables_dir``; returns the quarantine table."""
    work = job_folder(spark, "crime_lines_rejected")
    query = start_line_quarantine(
        line_stream(spark, tables_dir),
        tables.drop_files(spark, tables_dir),
        f"{work}/quarantine",
        f"{work}/checkpoint",
        "available_now",
    )
    wait_until_done(query)
    return spark.read.parquet(f"{work}/quarantine").select("file_name", "line_no", "line", "reason")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows to a quarantine table."""
    rejected.write.mode("append").parquet(path)


def resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose content (lines in order) repeats a file that landed earlier.

    Columns ``file_id, file_name, first_file_id, first_file_name``: the first file is
    the earliest-landed file with the same content (by ``modified_at``, then
    ``file_name``). Candidates come from an order-aware fingerprint and are then
    confirmed line by line with a join on (first file, line number), so no file's
    lines are ever gathered in one place.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    prints = files.select("file_id", "file_name", "modified_at").join(
        content_fingerprints(lines), on="file_id", how="left"
    ).select(
        "file_id",
        "file_name",
        "modified_at",
        F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
        F.coalesce("n_bytes", F.lit(0).cast("bigint")).alias("n_bytes"),
        F.coalesce("fp1", zero).alias("fp1"),
        F.coalesce("fp2", zero).alias("fp2"),
    )
    content = ["n_lines", "n_bytes", "fp1", "fp2"]
    firsts = prints.groupBy(*content).agg(
        F.min(F.struct("modified_at", "file_name", "file_id")).alias("_tw_first")
    )
    candidates = (
        prints.join(firsts, on=content)
        .where(F.col("file_id") != F.col("_tw_first.file_id"))
        .select(
            "file_id",
            "file_name",
            "n_lines",
            F.col("_tw_first.file_id").alias("first_file_id"),
            F.col("_tw_first.file_name").alias("first_file_name"),
        )
    )
    line_cols = lines.select("file_id", "line_no", "line")
    # Only lines of candidate files and of their first files take part in the check.
    first_lines = line_cols.join(
        candidates.select(F.col("first_file_id").alias("file_id")).distinct(), on="file_id", how="left_semi"
    ).select(F.col("file_id").alias("first_file_id"), "line_no", F.col("line").alias("first_line"))
    same_lines = (
        line_cols.join(candidates.select("file_id", "first_file_id"), on="file_id")
        .join(first_lines, on=["first_file_id", "line_no"])
        .where(F.col("line") == F.col("first_line"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    confirmed = candidates.join(same_lines, on="file_id", how="left").where(
        F.coalesce(F.col("same"), F.lit(0)) == F.col("n_lines")
    )
    return confirmed.select("file_id", "file_name", "first_file_id", "first_file_name")


def repeated_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_name, first_file_name`` of every re-sent file (see ``resent_files``)."""
    return resent_files(files, lines).select("file_name", "first_file_name")


def repeated_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent files among the landed tables under ``tables_dir``."""
    return repeated_files(tables.drop_files(spark, tables_dir), tables.crime_lines(spark, tables_dir))


def clean_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Crime records (without file names) of accepted lines of files that are not re-sent.

    Lines are matched to re-sent files by ``file_id``, so no line is joined to the
    file list just to carry its name.
    """
    resent = resent_files(files, lines).select("file_id")
    accepted = with_reject_reason(lines.select("file_id", "line_no", "line")).where(F.col("reason").isNull())
    kept = accepted.join(resent, on="file_id", how="left_anti")
    parsed = kept.select("file_id", "line_no", parse_crime_line("line").alias("_tw_record"))
    return parsed.select("file_id", "line_no", *[F.col("_tw_record")[f].alias(f) for f in CRIME_FIELDS])


def clean_category_totals(
    spark: SparkSession,
    tables_dir: str,
    year: str = DEFAULT_YEAR,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Category totals for one year with re-sent files and rejected lines left out.

    The rejected lines are also appended to a quarantine table at ``quarantine_path``
    (by default a new folder under the checkpoint folder).
    """
    files, lines = tables.drop_files(spark, tables_dir), tables.crime_lines(spark, tables_dir)
    quarantine = quarantine_path or f"{job_folder(spark, 'clean_category_totals')}/quarantine"
    write_quarantine(rejected_lines_of(files, lines), quarantine)
    totals = conviction_totals(clean_records(files, lines), ["major_category"], year)
    return sort_result(totals, "convictions", tie_break=["major_category"])


# ---------------------------------------------------------------------------
# Streaming runs over a drop directory


def start_feed(
    spark: SparkSession,
    drop_dir: str,
    out_path: str | None,
    checkpoint: str | None,
    max_files_per_trigger: int | None = 2,
    trigger: str | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Start the conviction feed: append each record once, to Parquet or the console.

    The console form shows 10 rows of each batch, untruncated.
    """
    feed = conviction_feed(csv_stream(spark, drop_dir, max_files_per_trigger=max_files_per_trigger))
    if console:
        return start_stream(feed, APPEND, "console", checkpoint, trigger, num_rows=10, truncate=False)
    return start_stream(feed, APPEND, "parquet", checkpoint, trigger, path=out_path)


def start_feed_tables(
    spark: SparkSession,
    drop_dir: str,
    tables_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 2,
    trigger: str | None = None,
) -> StreamingQuery:
    """Store the conviction feed batch by batch, and show 10 rows of each batch, untruncated."""
    feed = conviction_feed(csv_stream(spark, drop_dir, max_files_per_trigger=max_files_per_trigger))
    return start_stream(feed, APPEND, shown(snapshots(tables_dir), 10), checkpoint, trigger)


def start_totals(
    spark: SparkSession,
    drop_dir: str,
    totals: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
    checkpoint: str | None,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
    console_rows: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = COMPLETE,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start a running-total job over a drop directory.

    In complete mode (the default) the whole table is written to
    ``out_dir/batch_id=<n>`` after every batch (or shown on the console with
    ``console_rows`` rows, untruncated). With ``mode="update"`` each batch writes only
    the keys it changed to a change log under ``out_dir``, and
    ``tidewell.streaming.read_changes`` rebuilds the table; that keeps the per-batch cost
    of a large key set proportional to its changes.
    """
    table = totals(csv_stream(spark, drop_dir, max_files_per_trigger=max_files_per_trigger))
    if console_rows is not None:
        return start_stream(
            table, mode, "console", checkpoint, trigger, num_rows=console_rows, truncate=False,
            shuffle_partitions=shuffle_partitions,
        )
    if mode == UPDATE:
        keys = [c for c in table.columns if c not in TOTAL_COLUMNS]
        sink = change_log(out_dir, keys)
    else:
        sink = snapshots(out_dir, transform)
    return start_stream(table, mode, sink, checkpoint, trigger, shuffle_partitions=shuffle_partitions)


def run_totals(
    spark: SparkSession,
    drop_dir: str,
    totals: Callable[[DataFrame], DataFrame],
    work_dir: str,
    max_files_per_trigger: int | None = None,
    order: Sequence | None = None,
    shuffle_partitions: int | None = None,
) -> DataFrame:
    """Run a running-total job over everything in ``drop_dir`` and return its last table.

    With ``order`` every stored table is ranked, and so is the one returned. A table kept
    in ``SMALL_TABLE_PARTITIONS`` is ranked where it is: ranking it over several partitions
    first samples it, which computes the batch's totals a second time.
    """

    def ranked(table: DataFrame) -> DataFrame:
        small = shuffle_partitions == SMALL_TABLE_PARTITIONS
        return (table.coalesce(1) if small else table).orderBy(*order)

    query = start_totals(
        spark,
        drop_dir,
        totals,
        f"{work_dir}/tables",
        f"{work_dir}/checkpoint",
        max_files_per_trigger,
        trigger="available_now",
        transform=ranked if order else None,
        shuffle_partitions=shuffle_partitions,
    )
    wait_until_done(query)
    schema = totals(csv_stream(spark, drop_dir)).schema
    table = read_snapshot(spark, f"{work_dir}/tables", last_batch_id(query), schema).drop("batch_id")
    return table.orderBy(*order) if order else table


RANKED_BATCHES_DDL = "batch_id bigint, major_category string, convictions double, rank int"
FILE_BATCHES_DDL = "file_name string, batch_id bigint, records bigint"


def run_ranked_batches(
    spark: SparkSession,
    drop_dir: str,
    work_dir: str,
    year: str = DEFAULT_YEAR,
    max_files_per_trigger: int = 2,
) -> DataFrame:
    """The ranked category table after every micro-batch, tagged with ``batch_id``."""
    query = start_totals(
        spark,
        drop_dir,
        lambda records: conviction_totals(records, ["major_category"], year),
        f"{work_dir}/tables",
        f"{work_dir}/checkpoint",
        max_files_per_trigger,
        trigger="available_now",
        shuffle_partitions=SMALL_TABLE_PARTITIONS,
    )
    wait_until_done(query)
    stored = read_written(spark, f"{work_dir}/tables", None)
    if stored is None:
        return spark.createDataFrame([], RANKED_BATCHES_DDL)
    ranked = rank_per_batch(stored, category_order())
    return ranked.select(
        F.col("batch_id").cast("bigint"), "major_category", "convictions", F.col("rank").cast("int")
    )


def admitted_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``file_name, batch_id`` of every file that a one-source file stream has admitted.

    Read from the file source's own log in the query's checkpoint, which also lists files
    that gave no row. Compacted log files repeat earlier entries; each is returned once.
    """
    entries = spark.read.text(f"{checkpoint}/sources/0").select(
        F.from_json("value", "path string, batchId bigint").alias("entry")
    )
    name = decoded_name(F.element_at(F.split("entry.path", "/"), -1))
    return (
        entries.where("entry.path is not null")
        .select(name.alias("file_name"), F.col("entry.batchId").alias("batch_id"))
        .distinct()
    )


def run_file_batches(
    spark: SparkSession, drop_dir: str, work_dir: str, max_files_per_trigger: int = 2
) -> DataFrame:
    """Which micro-batch admitted each file, and how many records the file gave.

    Files without a record, empty ones among them, are listed with 0 records. A batch stores the file
    name of each of its records, which Parquet keeps in a few bytes a file. The records of all batches
    are then counted together, as a count in each batch would add a shuffle to every one, and names are
    decoded once a file.
    """
    records = csv_stream(spark, drop_dir, max_files_per_trigger=max_files_per_trigger)
    query = start_stream(
        records.select(F.col("_metadata.file_name").alias("encoded_name")),
        APPEND,
        snapshots(f"{work_dir}/batches"),
        f"{work_dir}/checkpoint",
        "available_now",
    )
    wait_until_done(query)
    stored = read_written(spark, f"{work_dir}/batches", None)
    if stored is None:
        return spark.createDataFrame([], FILE_BATCHES_DDL)
    per_file = stored.groupBy("encoded_name", "batch_id").agg(F.count(F.lit(1)).alias("records"))
    counts = per_file.select(
        decoded_name(F.col("encoded_name")).alias("file_name"), F.col("batch_id").cast("bigint"), "records"
    )
    return admitted_files(spark, f"{work_dir}/checkpoint").join(counts, ["file_name", "batch_id"], "left").select(
        "file_name", "batch_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


FEED_DDL = "city string, year string, month string, convictions string"


def read_feed(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows committed by the feed's Parquet sink (empty before any file is read)."""
    try:
        return spark.read.schema(FEED_DDL).parquet(out_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FEED_DDL)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs.
# Fields are split at commas outside double quotes; quotes around a field are removed
# and an empty field is NULL.

CRIME_LINE_FIELDS_SQL = """
SELECT f.file_name, f.modified_at, l.file_id, l.line_no, l.line,
       list_transform(
         regexp_extract_all(l.line || ',', '("[^"]*"|[^,"]*),', 1),
         lambda x: NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                               THEN x[2:-2] ELSE x END, '')) AS fields
FROM crime_lines l JOIN drop_files f ON l.file_id = f.file_id
"""

CRIME_RECORDS_SQL = f"""
SELECT file_name, line_no,
       fields[1] AS city_code, fields[2] AS city, fields[3] AS major_category,
       fields[4] AS minor_category, fields[5] AS value, fields[6] AS year, fields[7] AS month
FROM ({CRIME_LINE_FIELDS_SQL}) WHERE regexp_matches(line, '[^\\x00-\\x20]')
"""

DECIMAL_NUMBER_SQL = r"regexp_matches({v}, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')"
VALUE_AS_DOUBLE_SQL = (
    "CASE WHEN " + DECIMAL_NUMBER_SQL.format(v="value")
    + r" OR regexp_matches(value, '^\s*(NaN|[+-]?Infinity)\s*$')"
    + r" THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
)

CRIME_LINES_REJECTED_SQL = f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN 'blank'
              WHEN len(fields) < 7 THEN 'short'
              WHEN len(fields) > 7 THEN 'long'
              WHEN fields[5] IS NULL OR NOT {DECIMAL_NUMBER_SQL.format(v="fields[5]")} THEN 'bad_value'
         END AS reason
  FROM ({CRIME_LINE_FIELDS_SQL})
) WHERE reason IS NOT NULL
"""

REPEATED_DROP_FILES_SQL = """
WITH content AS (
  SELECT f.file_id, f.file_name, f.modified_at,
         count(l.line_no) AS n_lines,
         coalesce(string_agg(l.line, chr(10) ORDER BY l.line_no), '') AS body
  FROM drop_files f LEFT JOIN crime_lines l ON l.file_id = f.file_id
  GROUP BY f.file_id, f.file_name, f.modified_at
), ranked AS (
  SELECT *, first_value(file_name) OVER (
           PARTITION BY n_lines, body ORDER BY modified_at, file_name) AS first_file_name
  FROM content
)
SELECT file_name, first_file_name FROM ranked WHERE file_name <> first_file_name
"""

CLEAN_CATEGORY_TOTALS_SQL = f"""
WITH resent AS ({REPEATED_DROP_FILES_SQL}),
rejected AS ({CRIME_LINES_REJECTED_SQL}),
records AS (
  SELECT r.* FROM ({CRIME_RECORDS_SQL}) r
  WHERE r.file_name NOT IN (SELECT file_name FROM resent)
    AND NOT EXISTS (SELECT 1 FROM rejected q WHERE q.file_name = r.file_name AND q.line_no = r.line_no)
)
SELECT major_category, sum({VALUE_AS_DOUBLE_SQL}) AS convictions
FROM records WHERE year = '2016'
GROUP BY major_category
ORDER BY convictions DESC NULLS LAST, major_category ASC NULLS FIRST
"""
