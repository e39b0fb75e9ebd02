"""Event-time order within a topic partition: high marks and late records.

A record is late when its event time lies more than a delay behind the greatest
event time of any earlier record (lower offset) of the same topic partition. That
greatest earlier time, the partition's *high mark* before the record, is a running
maximum in offset order.

One topic partition can hold a large share of all records, so the running maximum is
never computed over a whole partition in one task. Offsets are cut into fixed-width
chunks; because (partition, offset) is unique, a chunk holds at most ``chunk_size``
records. The maximum of every earlier chunk comes from small per-chunk and per-block
summaries, and only the within-chunk running maximum needs the records themselves, in
bounded groups spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SIZE = 1 << 16
DEFAULT_BLOCK_SIZE = 1 << 10


def with_high_mark(
    df: DataFrame,
    group: str | Sequence[str] = "partition",
    order: str = "offset",
    time: str = "timestamp",
    alias: str = "high_mark",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``alias``: the greatest ``time`` of rows of the same ``group`` with a lower ``order``.

    NULL for the first row of a group. ``order`` must be unique within ``group``, which
    is one column or several (for example topic and partition).

    Three levels keep every window group small: records within a chunk of
    ``chunk_size`` offsets, chunk maxima within a block of ``block_size`` chunks, and
    block maxima within a group (one row per ``chunk_size * block_size`` offsets).
    """
    groups = [group] if isinstance(group, str) else list(group)
    chunk, block = "_tw_chunk", "_tw_block"
    keyed = df.withColumn(chunk, F.floor(F.col(order) / F.lit(int(chunk_size))))

    per_chunk = (
        keyed.groupBy(*groups, chunk)
        .agg(F.max(time).alias("_tw_chunk_max"))
        .withColumn(block, F.floor(F.col(chunk) / F.lit(int(block_size))))
    )
    per_block = per_chunk.groupBy(*groups, block).agg(F.max("_tw_chunk_max").alias("_tw_block_max"))
    earlier_blocks = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select(
        *groups, block, F.max("_tw_block_max").over(earlier_blocks).alias("_tw_before_block")
    )
    earlier_chunks = Window.partitionBy(*groups, block).orderBy(chunk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before_chunk = per_chunk.join(before_block, on=[*groups, block], how="left").select(
        *groups,
        chunk,
        F.greatest(
            F.col("_tw_before_block"), F.max("_tw_chunk_max").over(earlier_chunks)
        ).alias("_tw_before_chunk"),
    )

    within = Window.partitionBy(*groups, chunk).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        keyed.join(before_chunk, on=[*groups, chunk], how="left")
        .withColumn(
            alias,
            F.greatest(F.col("_tw_before_chunk"), F.max(time).over(within)),
        )
        .drop(chunk, "_tw_before_chunk")
    )


def lateness(high_mark: str = "high_mark", time: str = "timestamp", delay_seconds: int = 86_400):
    """True when ``time`` is more than the delay earlier than ``high_mark``.

    The difference is taken between instants, so a clock change in the session's time
    zone makes no day longer or shorter.
    """
    behind = F.unix_micros(F.col(high_mark)) - F.unix_micros(F.col(time))
    return F.coalesce(behind > delay_seconds * 1_000_000, F.lit(False))


def late_records(df: DataFrame, delay_seconds: int = 86_400, **kwargs) -> DataFrame:
    """Rows that arrive more than the delay behind their partition's high mark."""
    return with_high_mark(df, **kwargs).where(lateness(delay_seconds=delay_seconds))


def on_time_records(df: DataFrame, delay_seconds: int = 86_400, **kwargs) -> DataFrame:
    """Rows that are not late; the first row of a partition is always kept."""
    return with_high_mark(df, **kwargs).where(~lateness(delay_seconds=delay_seconds)).drop("high_mark")


def _on_time_in_batch(order: str, time_us: str, delay_us: int):
    import numpy as np
    import pandas as pd

    def keep_on_time(key, frames, state):
        batch = pd.concat(list(frames), ignore_index=True)
        if batch.empty:
            return
        batch = batch.sort_values(order, kind="stable")
        times = batch[time_us].to_numpy(dtype="int64")
        running = np.maximum.accumulate(times)
        before = np.empty_like(running)
        before[1:] = running[:-1]
        has_before = np.ones(len(times), dtype=bool)
        has_before[0] = False
        high = int(running[-1])
        if state.exists:
            carried = int(state.get[0])
            before[0] = carried
            has_before[0] = True
            before = np.maximum(before, carried)
            high = max(high, carried)
        late = has_before & (times < before - delay_us)
        state.update((high,))
        yield batch.loc[~late]

    return keep_on_time


def drop_late_in_stream(
    records: DataFrame,
    group: str = "partition",
    order: str = "offset",
    time: str = "timestamp",
    delay_seconds: int = 86_400,
) -> DataFrame:
    """Streaming form of ``on_time_records``: drop records that arrive more than the
    delay behind their partition's high mark, carried from batch to batch in state.

    Each topic partition's records of one micro-batch are handled together in offset
    order, so the stream must have bounded micro-batches (``maxOffsetsPerTrigger`` on
    Kafka, ``maxFilesPerTrigger`` on files); a topic's partitions deliver in offset
    order across batches, which makes the result equal to ``on_time_records``.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    time_us = "_tw_time_us"
    keyed = records.withColumn(time_us, F.unix_micros(F.col(time)))
    schema = keyed.schema
    kept = keyed.groupBy(group).applyInPandasWithState(
        _on_time_in_batch(order, time_us, int(delay_seconds) * 1_000_000),
        outputStructType=schema,
        stateStructType="high_mark_us long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return kept.drop(time_us)
