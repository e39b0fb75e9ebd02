"""Starting streams and writing their output.

Sinks:

* ``console`` prints each batch (the whole batch travels to the Spark driver, so it
  is for inspection only);
* ``parquet`` appends rows to a folder; with a checkpoint, Spark's file sink commits
  each batch exactly once, across restarts;
* ``snapshots`` writes what each batch emits to ``<folder>/batch_id=<n>``: the whole
  result table of a complete-mode aggregate, or the batch's own rows in append mode.
  A replayed batch rewrites its own folder, so the output stays exact after a restart;
* any callable ``(DataFrame, batch_id)`` is used as a ``foreachBatch`` function.

A complete-mode table is rewritten whole after every batch, so its cost per batch
grows with the number of keys. For large key sets run the aggregate in update mode
with a ``change_log``: each batch writes only the keys it changed, a compacted base is
written every so many batches, and ``read_changes`` rebuilds the current table (the
newest row of every key) from one base and the few change folders since.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

APPEND = "append"
COMPLETE = "complete"
UPDATE = "update"

BatchFunction = Callable[[DataFrame, int], None]


def console_sink(
    df: DataFrame, mode: str = APPEND, num_rows: int = 20, truncate: bool = True
) -> DataStreamWriter:
    """A writer that prints each batch: ``num_rows`` rows, cells cut at 20 characters
    unless ``truncate`` is false."""
    return (
        df.writeStream.outputMode(mode)
        .format("console")
        .option("numRows", int(num_rows))
        .option("truncate", bool(truncate))
    )


def snapshots(
    folder: str, transform: Callable[[DataFrame], DataFrame] | None = None, show: int | None = None
) -> BatchFunction:
    """``foreachBatch`` function writing each batch's output to ``folder/batch_id=<n>``.

    ``transform`` (optional) reshapes the batch first, for example to rank a table, and
    ``show`` prints that many rows of it, untruncated, under the batch's number. A
    batch replayed after a failure replaces only the ``batch_id=<n>`` folder that the
    same query wrote for that batch (including any uncommitted leftovers of the failed
    attempt), so the stored output stays exact; nothing else under ``folder`` is touched.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = transform(batch) if transform else batch
        path = f"{folder}/batch_id={batch_id}"
        table.write.mode("overwrite").parquet(path)
        if show is not None:
            print(f"Batch: {batch_id}")
            batch.sparkSession.read.schema(table.schema).parquet(path).show(show, truncate=False)

    return write


def shown(write: BatchFunction, rows: int) -> BatchFunction:
    """``foreachBatch`` function that runs ``write`` and meanwhile prints ``rows`` rows of the batch,
    untruncated, under the batch's number.

    For streams without state: the rows are read from the input once more, which stops after the first
    few. What a stateful query emits is better printed from where it is stored (``snapshots``).
    """
    printer = ThreadPoolExecutor(1)  # one thread for the whole stream

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    def run(batch: DataFrame, batch_id: int) -> None:
        printed = printer.submit(show, batch, batch_id)
        try:
            write(batch, batch_id)
        finally:
            printed.result()

    return run


FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
STATE_CHECKSUMS = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def _log_settings(spark: SparkSession, checkpoint: str | None) -> dict[str, str]:
    """How a query writes its logs and state when its checkpoint is on a local or mounted disk.

    Spark writes at least four small files in every micro-batch and renames each into place. On such a
    disk its default way starts several processes for each file, which takes up to a third of a small
    batch; the plain file system call renames just as atomically there. Such a disk's files already have
    checksums, written and checked by Hadoop, so state files get no second ones. Other storage and
    settings that the session makes itself are left alone.
    """
    version = tuple(int(n) for n in spark.version.split(".")[:2])
    local = checkpoint is not None and checkpoint.startswith("file:")
    if checkpoint is not None and checkpoint.startswith("/"):  # on the cluster's default storage
        local = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").startswith("file:")
    if not local or version < (4, 1) or spark.conf.get(FILE_MANAGER, None):
        return {}
    settings = {FILE_MANAGER: "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"}
    if spark.conf.get(STATE_CHECKSUMS, None) is None:
        settings[STATE_CHECKSUMS] = "false"
    return settings


def start_stream(
    df: DataFrame,
    mode: str = APPEND,
    sink: str | BatchFunction = "console",
    checkpoint: str | None = None,
    trigger: str | None = None,
    path: str | None = None,
    query_name: str | None = None,
    num_rows: int = 20,
    truncate: bool = True,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` as a streaming query and return it (the caller waits or stops it).

    ``trigger``: ``None`` starts a micro-batch as soon as data is there,
    ``"available_now"`` processes what is present and stops, any other string is a
    processing-time interval such as ``"10 seconds"``. ``checkpoint`` makes progress
    and state durable; a query restarted on the same checkpoint continues its batch
    ids and reads only input it has not committed.

    ``shuffle_partitions`` sets the shuffle partitions of this query alone (by default
    ``spark.sql.shuffle.partitions``): the partitions a stateful query's state is split
    into, and those of shuffles inside its ``foreachBatch`` function. A small key
    domain (categories, districts) needs few: the partial aggregate in the reading
    tasks already reduces every batch to one row per key and task. A stateful query
    keeps the value in its checkpoint from the first start. The query runs on its own
    copy of the session, so the session setting is only changed while it starts.
    """
    if sink == "console":
        writer = console_sink(df, mode, num_rows, truncate)
    else:
        writer = df.writeStream.outputMode(mode)
        if callable(sink):
            writer = writer.foreachBatch(sink)
        elif sink == "parquet":
            if path is None:
                raise ValueError("the parquet sink needs a path")
            writer = writer.format("parquet").option("path", path)
        elif sink == "memory":
            if query_name is None:
                raise ValueError("the memory sink needs a query name")
            writer = writer.format("memory")
        else:
            raise ValueError(f"unknown sink {sink!r}")
    if query_name:
        writer = writer.queryName(query_name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    settings = _log_settings(df.sparkSession, checkpoint)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    conf = df.sparkSession.conf
    previous = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        query = writer.start()
        # Sources open their logs in the query's own thread, with the session's settings of that moment.
        while FILE_MANAGER in settings and query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query
    finally:
        for name, value in previous.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def wait_until_done(query: StreamingQuery) -> StreamingQuery:
    """Block until a finite (``available_now``) query stops; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def last_batch_id(query: StreamingQuery) -> int | None:
    """Id of the last micro-batch the query ran in this start, or ``None``.

    Only reports of batches that ran count: a restart that finds no new input reports
    the next batch id without running it.
    """
    for progress in reversed(query.recentProgress):
        if "addBatch" in progress.get("durationMs", {}):
            return int(progress["batchId"])
    return None


def read_written(spark: SparkSession, path: str, schema: StructType | str | None) -> DataFrame | None:
    """Parquet data under ``path``, or ``None`` when nothing was ever written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows that an append-mode stream has committed under ``path``: none before its first batch."""
    written = read_written(spark, path, schema)
    return written if written is not None else spark.createDataFrame([], schema)


def read_snapshot(
    spark: SparkSession, folder: str, batch_id: int | None = None, schema: StructType | None = None
) -> DataFrame:
    """The table written by ``snapshots`` after ``batch_id`` (default: the last batch).

    A batch that wrote nothing (a run with no new input) falls back to the last stored
    table; when no batch has written at all, returns an empty table of ``schema``.
    """
    if batch_id is not None:
        table = read_written(spark, f"{folder}/batch_id={int(batch_id)}", None)
        if table is not None:
            return table
    written = read_written(spark, folder, None)
    last = None if written is None else written.agg(F.max("batch_id")).first()[0]
    if last is None:
        if schema is None:
            raise ValueError(f"no snapshot under {folder}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/batch_id={int(last)}")


def run_append(df: DataFrame, work_dir: str) -> DataFrame:
    """Run an append-mode stream over everything available and return the rows it wrote.

    Rows go to ``work_dir/rows`` through the checkpointed Parquet sink, which commits
    each batch exactly once; reading the folder back sees only committed batches.
    """
    query = start_stream(
        df, APPEND, "parquet", f"{work_dir}/checkpoint", "available_now", path=f"{work_dir}/rows"
    )
    wait_until_done(query)
    return read_appended(df.sparkSession, f"{work_dir}/rows", df.schema)


def run_complete(df: DataFrame, work_dir: str) -> DataFrame:
    """Run a complete-mode aggregate over everything available; return its last table."""
    query = start_stream(
        df, COMPLETE, snapshots(f"{work_dir}/tables"), f"{work_dir}/checkpoint", "available_now"
    )
    wait_until_done(query)
    table = read_snapshot(df.sparkSession, f"{work_dir}/tables", last_batch_id(query), df.schema)
    return table.drop("batch_id")


def progress_summary(query: StreamingQuery) -> dict:
    """What a finished run did, from its recent progress reports.

    Micro-batches run, input rows (as the source reports them: after any filter pushed
    into the scan), total trigger time, input rows per second over that time, and the
    state rows held after the last batch.
    """
    reports = list(query.recentProgress)
    rows = sum(int(p.get("numInputRows", 0)) for p in reports)
    millis = sum(int(p["durationMs"].get("triggerExecution", 0)) for p in reports)
    last = query.lastProgress or {}
    state_rows = sum(int(op.get("numRowsTotal", 0)) for op in last.get("stateOperators", []))
    return {
        "batches": len({int(p["batchId"]) for p in reports}),
        "input_rows": rows,
        "trigger_ms": millis,
        "rows_per_sec": round(rows * 1000.0 / millis, 1) if millis else None,
        "state_rows": state_rows,
    }


DEFAULT_COMPACT_EVERY = 50
_BATCH = "_tw_batch"


def _base_at_or_before(batch_id: int, every: int) -> int | None:
    """The last batch id <= ``batch_id`` after which a cumulative table is written."""
    base = ((batch_id + 1) // every) * every - 1
    return base if base >= 0 else None


def _latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != _BATCH]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values, _BATCH), F.col(_BATCH)).alias("_tw_row")
    )
    return latest.select(*keys, *[F.col("_tw_row")[c].alias(c) for c in [*values, _BATCH]])


def _through(spark: SparkSession, folder: str, keys: list[str], base: int | None, batch_id: int,
             schema: StructType) -> DataFrame:
    """Newest row of every key over batches 0..``batch_id`` (with its batch in ``_tw_batch``),
    from the cumulative table written after batch ``base`` and the changes since."""
    parts = []
    if base is not None:
        parts.append(spark.read.schema(schema).parquet(f"{folder}/base/upto={base}"))
    first = 0 if base is None else base + 1
    paths = [f"{folder}/changes/batch_id={i}" for i in range(first, batch_id + 1)]
    if paths:
        parts.append(spark.read.schema(schema).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return _latest_rows(rows, keys)


def change_log(folder: str, keys: list[str], compact_every: int = DEFAULT_COMPACT_EVERY) -> BatchFunction:
    """``foreachBatch`` function for update-mode aggregates: a change log with compaction.

    Each batch's changed rows go to ``folder/changes/batch_id=<n>`` tagged with their
    batch; after every ``compact_every`` batches the newest row of every key is written
    to ``folder/base/upto=<n>``. ``read_changes`` then reads one base and fewer than
    ``compact_every`` change folders, however long the stream has run. Replayed batches
    rewrite their own folders.
    """
    every = max(1, int(compact_every))

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(_BATCH, F.lit(int(batch_id)).cast("bigint"))
        tagged.write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")
        if (batch_id + 1) % every == 0:
            base = _base_at_or_before(batch_id - 1, every) if batch_id > 0 else None
            current = _through(batch.sparkSession, folder, list(keys), base, batch_id, tagged.schema)
            current.write.mode("overwrite").parquet(f"{folder}/base/upto={batch_id}")

    return write


def read_changes(
    spark: SparkSession,
    folder: str,
    keys: list[str],
    last_batch_id: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> DataFrame:
    """The current table from a ``change_log``: the newest row of every key.

    With the query's ``last_batch_id`` only the last base and the changes since are
    read, by path; without it (or if that batch wrote nothing) the change folders are
    listed to find the last batch.
    """
    last = None if last_batch_id is None else read_written(
        spark, f"{folder}/changes/batch_id={int(last_batch_id)}", None
    )
    if last is None:
        listed = read_written(spark, f"{folder}/changes", None)
        if listed is None:
            raise ValueError(f"no changes under {folder}")
        last_batch_id = listed.agg(F.max(_BATCH)).first()[0]
        schema = listed.drop("batch_id").schema
    else:
        schema = last.schema
    last = int(last_batch_id)
    base = _base_at_or_before(last, max(1, int(compact_every)))
    return _through(spark, folder, list(keys), base, last, schema).drop(_BATCH)
