"""Keyed record operators: first delivery of re-sent copies, latest record per key,
and content fingerprints of whole files.

All of them are aggregates with a partial (map-side) step, so a key, copy set or file
that holds a large share of the rows is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(
    df: DataFrame,
    identity: Sequence[str] = ("partition", "key", "value", "timestamp"),
    order: str = "offset",
) -> DataFrame:
    """Keep one record of each set of copies: the one with the lowest ``order``.

    Copies are records equal in every ``identity`` column; NULL equals NULL and bytes
    compare exactly.
    """
    ident = list(identity)
    return df.groupBy(*ident).agg(F.min(order).alias(order))


def latest_by_key(
    df: DataFrame,
    key: str = "key",
    order: Sequence[str] = ("partition", "offset"),
    carry: Sequence[str] = ("value",),
) -> DataFrame:
    """One row per non-NULL key: the record that is greatest in ``order``.

    ``order`` compares lexicographically, so with the default the greater topic
    partition decides first and the greater offset second.
    """
    fields = [*order, *carry]
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in fields])).alias("_tw_latest")
    )
    return latest.select(key, *[F.col("_tw_latest")[c].alias(c) for c in fields])


def content_fingerprints(
    lines: DataFrame, file: str = "file_id", position: str = "line_no", text: str = "line"
) -> DataFrame:
    """An order-aware fingerprint of each file's lines, computed without gathering them.

    Each line hashes together with its position, two independent 64-bit hashes are
    summed exactly (as decimals) over the file, and the line and byte counts are kept.
    Equal content gives equal fingerprints; callers confirm matches line by line.
    """
    pos, txt = F.col(position), F.col(text)
    h1 = F.xxhash64(pos, txt).cast("decimal(38,0)")
    h2 = F.xxhash64(txt, F.lit("tidewell"), pos).cast("decimal(38,0)")
    return lines.groupBy(file).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length(txt)).alias("n_bytes"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )
