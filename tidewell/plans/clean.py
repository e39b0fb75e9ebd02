"""Streams over dropped files that skip re-sent files and quarantine rejected lines: category
totals, ranked after every micro-batch, and the typed conviction table.

Input is landed line files: Parquet files of ``file_id, file_name, modified_at,
line_no, line`` in which every drop file's lines sit in one landed file, so a
micro-batch always holds whole drop files. Each batch, run through ``foreachBatch``:

1. fingerprints its files (``content_fingerprints``) and compares them with the
   fingerprint registry of all earlier batches (a cumulative snapshot written every
   ``compact_every`` batches plus the per-batch registries since); a file whose content
   first landed elsewhere (earlier ``modified_at``, then smaller ``file_name``) is a
   candidate copy;
2. confirms candidates line by line against the first file's lines, read again from
   the landed folder;
3. writes its rejected lines to the quarantine table;
4. hands its accepted lines of new files on: to the conviction table as typed rows, or to
   the category totals, which are added to the previous batch's table.

Every output is written under ``batch_id=<n>`` and reads only earlier batches, so a
batch replayed after a failure rewrites exactly what it wrote before. Files must land
in drop order (a file's landed file no older than those of files dropped before it), as
a drop directory does: a copy is recognised when its original landed in the same or an
earlier micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions import parse_crime_line
from tidewell.operators import content_fingerprints
from tidewell.plans.crime import DEFAULT_YEAR, category_order, conviction_totals, with_reject_reason
from tidewell.plans.conviction_rows import CONVICTIONS_DDL, typed_records
from tidewell.schemas import CRIME_FIELDS
from tidewell.streaming import APPEND, read_written, start_stream, wait_until_done

LANDED_LINES_DDL = "file_id bigint, file_name string, modified_at timestamp, line_no int, line string"
REGISTRY_DDL = (
    "file_id bigint, file_name string, modified_at timestamp, n_lines bigint, "
    "n_bytes bigint, fp1 decimal(38,0), fp2 decimal(38,0)"
)

TOTALS_DDL = "major_category string, convictions double"
CONTENT = ["n_lines", "n_bytes", "fp1", "fp2"]

# Batches between cumulative registry snapshots: a batch reads one snapshot and fewer
# than this many per-batch registries.
DEFAULT_COMPACT_EVERY = 50


def landed_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed line files under ``folder`` as a stream, oldest file first."""
    reader = spark.readStream.schema(LANDED_LINES_DDL)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _add_totals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Running sums: NULL plus a number is the number; NULL keys match NULL keys."""
    a, b = previous.alias("a"), batch.alias("b")
    joined = a.join(b, F.col("a.major_category").eqNullSafe(F.col("b.major_category")), "full")
    x, y = F.col("a.convictions"), F.col("b.convictions")
    return joined.select(
        F.coalesce(F.col("a.major_category"), F.col("b.major_category")).alias("major_category"),
        F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y).alias("convictions"),
    )


class CleanLinesBatch:
    """A ``foreachBatch`` step that works on accepted lines alone (see the module notes).

    Subclasses say in ``keep`` what becomes of them.
    """

    def __init__(self, landed_dir: str, work_dir: str, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.landed_dir = landed_dir
        self.registry = f"{work_dir}/registry"
        self.registry_base = f"{work_dir}/registry_base"
        self.quarantine = f"{work_dir}/quarantine"
        self.compact_every = max(1, int(compact_every))

    def keep(self, records: DataFrame, batch_id: int) -> None:
        """Store the batch's accepted records: ``file_name, line_no`` and the seven string fields."""
        raise NotImplementedError

    def _deltas(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        paths = [f"{self.registry}/batch_id={i}" for i in range(first, last + 1)]
        if not paths:
            return spark.createDataFrame([], REGISTRY_DDL)
        return spark.read.schema(REGISTRY_DDL).parquet(*paths)

    def _base_before(self, batch_id: int) -> int | None:
        """The last batch id below ``batch_id`` after which a cumulative registry was written."""
        if batch_id < self.compact_every:
            return None
        return (batch_id // self.compact_every) * self.compact_every - 1

    def _known(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Fingerprints of every file of earlier batches: the last cumulative registry plus
        the few per-batch registries written since, each read by its own path."""
        base = self._base_before(batch_id)
        if base is None:
            return self._deltas(spark, 0, batch_id - 1)
        stored = spark.read.schema(REGISTRY_DDL).parquet(f"{self.registry_base}/upto={base}")
        return stored.unionByName(self._deltas(spark, base + 1, batch_id - 1))

    def _compact(self, spark: SparkSession, prints: DataFrame, batch_id: int) -> None:
        """After every ``compact_every`` batches, write the cumulative registry through this one."""
        if (batch_id + 1) % self.compact_every:
            return
        cumulative = self._known(spark, batch_id).unionByName(prints)
        cumulative.write.mode("overwrite").parquet(f"{self.registry_base}/upto={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The file fingerprints are used several times below and are few; the batch's lines
        # are read again from the landed files instead of being kept.
        lines = with_reject_reason(batch.select("file_id", "file_name", "modified_at", "line_no", "line"))
        prints = content_fingerprints(lines).join(
            lines.groupBy("file_id").agg(
                F.max("file_name").alias("file_name"),
                F.max("modified_at").alias("modified_at"),
            ),
            on="file_id",
        ).select("file_id", "file_name", "modified_at", *CONTENT).persist()
        try:
            self._process(lines, prints, batch_id)
        finally:
            prints.unpersist()

    def _process(self, lines: DataFrame, prints: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        known = self._known(spark, batch_id).unionByName(prints)
        firsts = known.groupBy(*CONTENT).agg(
            F.min(F.struct("modified_at", "file_name", "file_id")).alias("first")
        )
        candidates = (
            prints.join(firsts, on=CONTENT)
            .where(F.col("file_id") != F.col("first.file_id"))
            .select(
                "file_id",
                "n_lines",
                F.col("first.file_id").alias("first_file_id"),
            )
            .persist()
        )
        # Copies are confirmed line by line against the landed lines of their first files.
        landed = spark.read.schema(LANDED_LINES_DDL).parquet(self.landed_dir)
        first_lines = landed.join(
            candidates.select(F.col("first_file_id").alias("file_id")).distinct(), on="file_id", how="left_semi"
        ).select(F.col("file_id").alias("first_file_id"), "line_no", F.col("line").alias("first_line"))
        same = (
            lines.join(candidates.select("file_id", "first_file_id"), on="file_id")
            .join(first_lines, on=["first_file_id", "line_no"])
            .where(F.col("line") == F.col("first_line"))
            .groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("same"))
        )
        resent = (
            candidates.join(same, on="file_id", how="left")
            .where(F.coalesce("same", F.lit(0)) == F.col("n_lines"))
            .select("file_id")
        )

        lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{self.quarantine}/batch_id={batch_id}")

        accepted = lines.where(F.col("reason").isNull()).join(resent, on="file_id", how="left_anti")
        parsed = accepted.select("file_name", "line_no", parse_crime_line("line").alias("r"))
        self.keep(parsed.select("file_name", "line_no", *[F.col("r")[f].alias(f) for f in CRIME_FIELDS]), batch_id)
        prints.write.mode("overwrite").parquet(f"{self.registry}/batch_id={batch_id}")
        self._compact(spark, prints, batch_id)
        candidates.unpersist()


class CleanTotalsBatch(CleanLinesBatch):
    """Adds each batch's totals to the table of the batch before."""

    def __init__(
        self, landed_dir: str, work_dir: str, year: str = DEFAULT_YEAR, compact_every: int = DEFAULT_COMPACT_EVERY
    ):
        super().__init__(landed_dir, work_dir, compact_every)
        self.tables, self.year = f"{work_dir}/tables", year

    def keep(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        added = conviction_totals(records, ["major_category"], self.year)
        previous = (
            spark.createDataFrame([], TOTALS_DDL)
            if batch_id == 0
            else spark.read.schema(TOTALS_DDL).parquet(f"{self.tables}/batch_id={batch_id - 1}")
        )
        _add_totals(previous, added).write.mode("overwrite").parquet(f"{self.tables}/batch_id={batch_id}")


class ConvictionTableBatch(CleanLinesBatch):
    """Writes each batch's typed rows to a folder of its own in the conviction table.

    A batch that fails between its writes is run again and replaces whatever it left behind, in the
    table as in the quarantine, so neither loses or repeats a row.
    """

    def __init__(self, landed_dir: str, table: str, work_dir: str, compact_every: int = DEFAULT_COMPACT_EVERY):
        super().__init__(landed_dir, work_dir, compact_every)
        self.table = table

    def keep(self, records: DataFrame, batch_id: int) -> None:
        typed_records(records).write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")


def start_conviction_table(
    lines: DataFrame,
    landed_dir: str,
    table: str,
    work_dir: str,
    checkpoint: str,
    trigger: str | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Land the records of ``lines`` (a ``landed_line_stream`` of ``landed_dir``) in ``table``.

    Rejected lines go to ``work_dir/quarantine`` with their reason.
    """
    step = ConvictionTableBatch(landed_dir, table, work_dir, compact_every)
    return start_stream(lines, APPEND, step, checkpoint, trigger)


def read_conviction_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the conviction table; none before anything has landed."""
    written = read_written(spark, table, None)
    return spark.createDataFrame([], CONVICTIONS_DDL) if written is None else written.drop("batch_id")


def start_clean_totals(
    lines: DataFrame,
    landed_dir: str,
    work_dir: str,
    checkpoint: str,
    year: str = DEFAULT_YEAR,
    trigger: str | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start the clean totals stream over ``lines`` (a ``landed_line_stream`` of
    ``landed_dir``); tables, quarantine and registry live under ``work_dir``."""
    step = CleanTotalsBatch(landed_dir, work_dir, year, compact_every)
    return start_stream(lines, APPEND, step, checkpoint, trigger)


def read_clean_totals(spark: SparkSession, work_dir: str, batch_id: int | None = None) -> DataFrame:
    """The ranked clean totals after ``batch_id`` (default: the last batch)."""
    stored = read_written(spark, f"{work_dir}/tables", None)
    if stored is None:
        return spark.createDataFrame([], TOTALS_DDL)
    if batch_id is None:
        batch_id = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == batch_id).drop("batch_id").orderBy(*category_order())


def run_clean_totals(
    spark: SparkSession, landed_dir: str, work_dir: str, year: str = DEFAULT_YEAR, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the clean totals stream over everything landed and return the last table."""
    query = start_clean_totals(
        landed_line_stream(spark, landed_dir, max_files_per_trigger),
        landed_dir,
        work_dir,
        f"{work_dir}/checkpoint",
        year,
        "available_now",
    )
    wait_until_done(query)
    return read_clean_totals(spark, work_dir)
