"""A Merkle manifest of a table: a hash tree over its rows, and for every row a witness.

Rows are leaves. Up to eight neighbours have one parent, the hash of their digests in order. A
witness holds, for each level, the digests to the left and right of the path to the root; with it
anybody can work out the root from one row, and a changed row gives another root.

Witnesses grow as the tree does. A node is appended to an open run of siblings; when the run is
complete, the witnesses of everything below its nodes are extended by the siblings, and the parent is
appended one level up. Large trees are cut into aligned blocks of ``BLOCK`` leaves, each appended by
one task. The roots of the blocks are then appended in the same way, and what their witnesses gain is
passed down to the blocks.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import documents, sized, stored
from tidewell.session import job_folder

RUN = 8
_HEIGHT = 3
BLOCK = RUN**_HEIGHT
#: Up to this many parts of trees (about 30 MB) may be sent to every executor.
SENT_PARTS = 500_000

WITNESS = "array<struct<left:string,right:string>>"
_WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_hash(*columns: Column) -> Column:
    """The SHA-256 of a row: of each value its length in bytes, a colon and the value; ``-`` for null."""
    fields = []
    for column in columns:
        text = column.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness give."""
    return F.aggregate(witness, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


class OpenTree:
    """Takes nodes in order and extends the witnesses of those that it has."""

    def __init__(self) -> None:
        self._open: list[list[tuple[str, list[list[dict]]]]] = [[]]

    def append(self, digest: str) -> list[dict]:
        """Add a leaf. Its witness is returned empty and grows until the tree is closed."""
        witness: list[dict] = []
        self._add(0, digest, [witness])
        return witness

    def _add(self, level: int, digest: str, below: list[list[dict]]) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, below))
        if len(self._open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = {"left": "".join(digests[:i]), "right": "".join(digests[i + 1 :])}
            for witness in below:
                witness.append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, parent, [witness for _, below in run for witness in below])

    def close(self, height: int = 0) -> str:
        """Complete what is open, up to one node at ``height`` or above, and return that node."""
        level = 0
        while level < height or len(self._open) > level + 1 or len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0][0]


def _grow(nodes: pa.Table) -> tuple[str, list[list[dict]]]:
    """The root of one block of nodes, given in order, and their witnesses."""
    tree = OpenTree()
    witnesses = [tree.append(digest) for digest in nodes["digest"].to_pylist()]
    alone = nodes["size"][0].as_py() <= BLOCK
    return tree.close(0 if alone else _HEIGHT), witnesses


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    return pa.table({
        "tree": nodes["tree"][:1], "size": pa.array([-(-nodes["size"][0].as_py() // BLOCK)]),
        "place": nodes["block"][:1], "digest": [_grow(nodes)[0]],
    })


def _block_witnesses(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    rest = above["witness"][0].as_py()
    witnesses = [witness + rest for witness in _grow(nodes)[1]]
    return nodes.drop_columns("block").append_column("witness", pa.array(witnesses, _WITNESS))


def tree_witnesses(nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build one tree for each ``tree`` of ``nodes (tree, size, place, digest, ...)``.

    ``size`` is the number of nodes of the tree, and ``place`` numbers them from 0. Returns the roots
    (``tree, digest``), and the nodes with their witnesses. Whatever the size of a tree, a task never
    holds more than ``BLOCK`` of its nodes at once.
    """
    block = F.expr(f"place div {BLOCK}").alias("block")
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        below = levels[-1].select("tree", "size", "place", "digest", block)
        roots = below.groupBy("tree", "block").applyInArrow(_block_root, "tree string, size long, place long, digest string")
        levels.append(stored(roots, folder, f"level{len(levels)}"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            break
    roots = levels.pop()
    above = roots.select("tree", "place", F.array().cast(WITNESS).alias("witness"))
    for number, level in reversed(list(enumerate(levels))):
        below = level.select("*", block)
        upper = above.select("tree", F.col("place").alias("block"), "witness")
        schema = level.select("*", F.array().cast(WITNESS).alias("witness")).schema
        above = below.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(_block_witnesses, schema)
        if number:
            above = stored(above, folder, f"witnesses{number}")
    return roots.select("tree", "digest"), above


def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``size`` and ``place`` to rows, by ``tree`` and then ``at``, without a task for a whole tree.

    Ranges of rows are sorted each for itself and keep their order in the stored table; the places
    before a range come from one row per tree and range.
    """
    order = ["tree", "at", "digest"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("id", F.monotonically_increasing_id()), folder, "ordered")
    ranges = ranges.withColumn("range", F.shiftright("id", 33))
    parts = ranges.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = stored(parts.select("tree", "range", "first", before.alias("before"), F.sum("n").over(tree).alias("size")), folder, "parts")
    return ranges.join(sized(parts, SENT_PARTS), ["tree", "range"]).select(
        *rows.columns, "size", (F.col("id") - F.col("first") + F.col("before")).alias("place")
    )


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot, root`` and ``witness`` to rows that have a ``leaf`` digest.

    Each ``group`` (a string column; null is a group of its own) has a tree over its rows in ascending
    ``order``, and the groups' roots, null first and then by their bytes, have a tree of their own.
    A witness leads from the leaf by its group's root to the root of all. Rows equal in ``order`` are
    taken by their digests. All other columns are kept in the struct ``row``. An empty table gives no
    rows. ``order`` must be a whole number; null comes first.
    """
    folder = job_folder(rows.sparkSession, "manifest")
    # A letter in front tells an empty name from a missing one, and keeps the order of the names.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(order).alias("at"), F.col(leaf).alias("digest"), F.struct("*").alias("row")
    )
    subroots, witnesses = tree_witnesses(_numbered(stored(leaves, folder, "leaves"), folder), folder)
    everything = Window.orderBy("tree")  # one row for each group
    tops = subroots.select(
        F.lit("").alias("tree"), F.count("*").over(Window.partitionBy()).alias("size"),
        (F.row_number().over(everything) - 1).cast("long").alias("place"), "digest", F.col("tree").alias("of"),
    )
    root, top_witnesses = tree_witnesses(stored(tops, folder, "subroots"), f"{folder}/top")
    above = stored(
        top_witnesses.join(root.select("tree", F.col("digest").alias("root")), "tree")
        .select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("witness").alias("rest")),
        folder, "tops",
    )
    return witnesses.join(sized(above, SENT_PARTS // 50), "tree").select(
        "row", "subroot", "root", F.concat("witness", "rest").alias("witness")
    )


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of it: a third of the texts is put in lower case.

    ``folded_root`` is worked out from the changed row and the witness of the original one, and
    ``verified`` tells whether it is still the root.
    """
    docs = documents(spark, sf_dir)
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_hash(*others, lowered))
    leaves = docs.select("doc_id", "lang", leaf_hash(*others, F.col("text")).alias("leaf"), changed.alias("changed"))
    siblings = F.array_join(F.transform("witness", lambda s: F.concat(s["left"], s["right"])), "")
    return build_manifest(leaves, "lang", "doc_id", "leaf").select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("row.changed", "row.leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
