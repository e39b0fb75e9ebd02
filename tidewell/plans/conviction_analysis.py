"""Analyses of the typed conviction table: hotspots, corrected months, trends, forecasts and
counts kept current by restatements.

All of them take the rows of ``conviction_rows``. Districts are compared without regard to case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.operators import top_per_group
from tidewell.plans.conviction_rows import conviction_rows, convictions
from tidewell.plans.crime import CRIME_LINES_REJECTED_SQL, CRIME_RECORDS_SQL, REPEATED_DROP_FILES_SQL, VALUE_AS_DOUBLE_SQL
from tidewell.session import job_folder
from tidewell.sources import tables

CELL = ("city_code", "major_category", "minor_category", "year", "month")

def _district() -> Column:
    return F.lower("city").alias("district")


# ---------------------------------------------------------------------------
# Hotspots


def hotspots(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` small areas with the most convictions of each district and year.

    ``share`` is the area's part of the district's total over all areas, NULL if that is 0.
    """
    known = rows.where("city is not null and city_code is not null and year is not null")
    areas = known.groupBy(_district(), "year", "city_code").agg(F.sum("convictions").alias("convictions"))
    totals = areas.groupBy("district", "year").agg(F.sum("convictions").alias("total"))
    best = top_per_group(areas, ["district", "year"], k, "convictions", ["city_code"])
    return best.join(totals, ["district", "year"]).select(
        "district", "year", "rank", "city_code", "convictions",
        (F.col("convictions") / F.nullif("total", F.lit(0.0))).alias("share"),
    )


# ---------------------------------------------------------------------------
# How a month's total changes as files correct it


def total_revisions(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The running total of every month after each file that holds some of it, in landing order.

    Files are summed first. Their running totals are taken within a day of landing, and the days'
    totals in turn, so a month that every file touches is never sorted as a whole.
    """
    month, day = ["year", "month"], F.to_date("modified_at").alias("day")
    added = (
        rows.groupBy(*month, "file_name").agg(F.sum("convictions").alias("added"))
        .join(files.select("file_name", F.col("modified_at").cast("timestamp").alias("modified_at")), "file_name")
        .select("*", day)
    )
    in_day = Window.partitionBy(*month, "day").orderBy("modified_at", "file_name")
    running = added.select(
        "*", F.row_number().over(in_day).alias("place"),
        F.sum("added").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("total_of_day"),
    )
    earlier = Window.partitionBy(*month).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = added.groupBy(*month, "day").agg(F.count("*").alias("n"), F.sum("added").alias("sum")).select(
        F.struct(*month, "day").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("files_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("total_before"),
    )
    return running.join(days, F.struct(*month, "day") == F.col("of")).select(
        *month, (F.col("place") + F.col("files_before")).cast("int").alias("revision"), "file_name", "modified_at",
        "added", (F.col("total_of_day") + F.col("total_before")).alias("total"),
    )


# ---------------------------------------------------------------------------
# Trends and forecasts


def _stored_sums(sums: DataFrame) -> DataFrame:
    """Write monthly sums to a table and read it back. They are few, are used several times, and each
    use would otherwise read and check all lines again."""
    path = f"{job_folder(sums.sparkSession, 'monthly_sums')}/sums"
    sums.write.parquet(path)
    return sums.sparkSession.read.schema(sums.schema).parquet(path)


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def trends(rows: DataFrame) -> DataFrame:
    """Convictions of each district and category for every month, and how unusual they are.

    ``usual`` is the mean of the twelve months before and ``score`` the distance from it in standard
    deviations of those months. A pair has a row for each month of the calendar, which runs from the
    first to the last month of any pair.
    """
    known = rows.where("city is not null and major_category is not null and year between 1900 and 2100 and month between 1 and 12")
    number = _month_number(F.col("year"), F.col("month")).alias("number")
    sums = _stored_sums(known.groupBy(_district(), "major_category", number).agg(F.sum("convictions").alias("convictions")))
    calendar = sums.select(F.sequence(F.min("number"), F.max("number"))).scalar()
    pair = ["district", "major_category"]
    months = sums.select(*pair).distinct().select(*pair, F.explode(calendar).alias("number"))
    first = F.min("number").over(Window.partitionBy(*pair))
    year_before = Window.partitionBy(*pair).orderBy("number").rowsBetween(-12, -1)
    past = F.when(F.col("number") >= first + 12, F.struct(
        F.avg("convictions").over(year_before).alias("mean"), F.stddev_pop("convictions").over(year_before).alias("spread"),
        (F.min("convictions").over(year_before) < F.max("convictions").over(year_before)).alias("varied"),
    )).alias("past")
    filled = months.join(sums, [*pair, "number"], "left").na.fill(0.0, ["convictions"])
    return filled.select(*pair, "number", "convictions", past).select(
        *pair, F.make_date(F.expr("number div 12"), F.expr("number % 12 + 1"), F.lit(1)).alias("month_start"), "convictions",
        F.col("past.mean").alias("usual"),
        F.when(F.col("past.varied"), (F.col("convictions") - F.col("past.mean")) / F.col("past.spread")).alias("score"),
    )


def forecast(rows: DataFrame, year: int = 2016) -> DataFrame:
    """Expected convictions of each district and category in every month of ``year``.

    A pair's mean month over all earlier years, times how much its category departs from its mean in
    that month of the year over all districts. Only rows of earlier years are used.
    """
    known = rows.where("city is not null and major_category is not null and month between 1 and 12").where(F.col("year") < year)
    sums = _stored_sums(known.groupBy(_district(), "major_category", "year", "month").agg(F.sum("convictions").alias("n")))
    pairs = sums.groupBy("district", "major_category").agg(F.sum("n").alias("total"))
    years = sums.select(F.lit(year) - F.min("year")).scalar()
    by_month = sums.groupBy("major_category", "month").agg(F.sum("n").alias("of_month"))
    whole = Window.partitionBy("major_category")  # twelve rows
    season = by_month.select("major_category", "month", (12 * F.col("of_month") / F.nullif(F.sum("of_month").over(whole), F.lit(0.0))).alias("season"))
    months = pairs.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    expected = F.col("total") / (12 * years) * F.coalesce("season", F.lit(0.0))
    return months.join(season, ["major_category", "month"], "left").select(
        "district", "major_category", "month", F.greatest(F.lit(0.0), expected).alias("forecast"))


# ---------------------------------------------------------------------------
# Restatements


def restated_counts(rows: DataFrame, restated: DataFrame, restated_files: DataFrame) -> DataFrame:
    """The current count of every cell: its last restatement, or else the sum of its extract rows.

    A cell is an area, an offence and a month; NULL equals NULL. The last restatement is that of the
    file that landed last (then by name), at its last line. Both kinds of row meet in one aggregate, so
    a cell with very many rows is reduced in every task.
    """
    landed = restated_files.select("file_name", F.col("modified_at").cast("timestamp").alias("modified_at"))
    last = F.struct("modified_at", "file_name", "line_no", "convictions")
    base = rows.select(*CELL, "convictions", F.lit(None).cast("struct<modified_at:timestamp,file_name:string,line_no:int,convictions:double>").alias("last"))
    new = restated.join(landed, "file_name").select(*CELL, F.lit(None).cast("double").alias("convictions"), last.alias("last"))
    cells = base.unionByName(new).groupBy(*CELL).agg(F.sum("convictions").alias("extracted"), F.max("last").alias("last"))
    return cells.select(
        *CELL, F.when(F.col("last").isNotNull(), F.col("last.convictions")).otherwise(F.col("extracted")).alias("convictions"),
        F.col("last.file_name").alias("restated_by"),
    )


# ---------------------------------------------------------------------------
# Jobs over landed tables


def hotspot_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspots of the drop directory landed under ``tables_dir``."""
    return hotspots(convictions(spark, tables_dir))


def month_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's total changed as the files under ``tables_dir`` landed."""
    return total_revisions(convictions(spark, tables_dir), tables.drop_files(spark, tables_dir))


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trends of the drop directory landed under ``tables_dir``."""
    return trends(convictions(spark, tables_dir))


def conviction_forecast(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """The forecast of ``year`` from the drop directory landed under ``tables_dir``."""
    return forecast(convictions(spark, tables_dir), year)


def current_convictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the drop directory under ``tables_dir``, with its restatement files applied."""
    files, lines = (spark.read.parquet(tables.table_path(tables_dir, t)) for t in ("restated_files", "restated_lines"))
    return restated_counts(convictions(spark, tables_dir), conviction_rows(files, lines), files)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs.


def _trimmed_sql(field: str) -> str:
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _whole_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({_trimmed_sql(field)}, '[0-9]+') THEN TRY_CAST({_trimmed_sql(field)} AS INTEGER) END"


CONVICTION_TABLE_SQL = f"""
WITH resent AS ({REPEATED_DROP_FILES_SQL}), rejected AS ({CRIME_LINES_REJECTED_SQL})
SELECT file_name, line_no,
       {", ".join(f"NULLIF({_trimmed_sql(f)}, '') AS {f}" for f in ("city_code", "city", "major_category", "minor_category"))},
       {VALUE_AS_DOUBLE_SQL} AS convictions, {_whole_sql("year")} AS year, {_whole_sql("month")} AS month
FROM ({CRIME_RECORDS_SQL}) r
WHERE file_name NOT IN (SELECT file_name FROM resent)
  AND NOT EXISTS (SELECT 1 FROM rejected q WHERE q.file_name = r.file_name AND q.line_no = r.line_no)
"""

HOTSPOT_AREAS_SQL = f"""
WITH areas AS (
  SELECT lower(city) AS district, year, city_code, sum(convictions) AS convictions FROM ({CONVICTION_TABLE_SQL})
  WHERE city IS NOT NULL AND city_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT district, year, CAST(row_number() OVER (PARTITION BY district, year ORDER BY convictions DESC, city_code) AS INTEGER) AS rank,
       city_code, convictions, convictions / NULLIF(sum(convictions) OVER (PARTITION BY district, year), 0) AS share
FROM areas QUALIFY rank <= 10
"""

MONTH_TOTAL_REVISIONS_SQL = f"""
WITH added AS (
  SELECT year, month, file_name, sum(convictions) AS added FROM ({CONVICTION_TABLE_SQL}) GROUP BY ALL
)
SELECT year, month, CAST(row_number() OVER landed AS INTEGER) AS revision, file_name, modified_at, added,
       sum(added) OVER landed AS total
FROM added JOIN drop_files USING (file_name)
WINDOW landed AS (PARTITION BY year, month ORDER BY modified_at, file_name)
"""

MONTHLY_TRENDS_SQL = f"""
WITH sums AS (
  SELECT lower(city) AS district, major_category, make_date(year, month, 1) AS month_start, sum(convictions) AS n
  FROM ({CONVICTION_TABLE_SQL})
  WHERE city IS NOT NULL AND major_category IS NOT NULL AND year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12 GROUP BY ALL
), calendar AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM sums
), filled AS (
  SELECT p.*, c.month_start, coalesce(n, 0) AS convictions
  FROM (SELECT DISTINCT district, major_category FROM sums) p CROSS JOIN calendar c
  LEFT JOIN sums USING (district, major_category, month_start)
)
SELECT district, major_category, month_start, convictions,
       CASE WHEN count(*) OVER past = 12 THEN avg(convictions) OVER past END AS usual,
       CASE WHEN count(*) OVER past = 12 AND min(convictions) OVER past < max(convictions) OVER past
            THEN (convictions - avg(convictions) OVER past) / stddev_pop(convictions) OVER past END AS score
FROM filled
WINDOW past AS (PARTITION BY district, major_category ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
"""

CURRENT_CONVICTIONS_SQL = f"""
WITH base AS ({CONVICTION_TABLE_SQL}),
restated AS ({CONVICTION_TABLE_SQL.replace("drop_files", "restated_files").replace("crime_lines", "restated_lines")}),
lasts AS (
  SELECT r.* FROM restated r JOIN restated_files USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY {", ".join(CELL)} ORDER BY modified_at DESC, file_name DESC, line_no DESC) = 1
), sums AS (SELECT {", ".join(CELL)}, sum(convictions) AS convictions FROM base GROUP BY ALL)
SELECT {", ".join(CELL)}, convictions, file_name AS restated_by FROM lasts
UNION ALL
SELECT *, NULL FROM sums s
WHERE NOT EXISTS (SELECT 1 FROM lasts l WHERE {" AND ".join(f"l.{c} IS NOT DISTINCT FROM s.{c}" for c in CELL)})
"""
