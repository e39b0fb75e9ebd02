"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles (see ``tidewell.llm.shingles``). The range of hash
values is cut into buckets, and each bucket's smallest hash is kept as a short register: its
leading-zero count and the mantissa bits after the leading one. An empty bucket borrows the
register of another bucket, in an order that is the same for all documents. Registers are packed
five to a 64-bit word, and each of the first words is a band: documents that share one are
candidates. The share of equal registers, corrected for chance collisions, estimates the similarity and
discards far pairs; what is left is confirmed on the full shingle sets.

Documents with equal sets are one class and are compared once. A band's documents are first
compared with the band's smallest document only, which links most of a large group in as many
pairs as it has members. Then only documents still outside that document's component are
compared with the rest of the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.components import components
from tidewell.llm.shingles import WordHasher, mix, shingle_set, words_of
from tidewell.llm.storage import documents, sized, stored
from tidewell.session import job_folder

WORDS, BANDS, PER_WORD, REGISTER_BITS, MANTISSA_BITS = 100, 32, 5, 12, 6
REGISTERS = WORDS * PER_WORD
#: Chance that two unrelated registers agree: equal leading zeros (about 1/3), equal mantissas.
COLLISION = 1 / 3 / 2**MANTISSA_BITS
#: An estimate may fall this far below the threshold (over four standard deviations) and count.
SLACK = 0.07

_EDGES = np.array([i * 2**64 // REGISTERS for i in range(REGISTERS)], dtype=np.uint64)
_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, registers array<long>"


def _borrow(values: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Fill empty buckets from full ones, each bucket in its own fixed random order."""
    order, out, todo, full = np.random.default_rng(11), values.copy(), empty.copy(), ~empty
    rows = np.flatnonzero(todo.any(axis=1))
    while len(rows):
        pick = order.integers(0, REGISTERS, REGISTERS)
        hit = todo[rows] & full[rows][:, pick]
        out[rows] = np.where(hit, values[rows][:, pick], out[rows])
        todo[rows] &= ~hit
        rows = rows[todo[rows].any(axis=1)]
    return out


def pack_registers(sets: list[np.ndarray]) -> np.ndarray:
    """The packed registers of non-empty sorted shingle sets, one row per set."""
    values = np.zeros((len(sets), REGISTERS), dtype=np.uint64)
    empty = np.zeros((len(sets), REGISTERS), dtype=bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, _EDGES)
        empty[i] = at == np.append(at[1:], len(s))
        values[i] = s[np.minimum(at, len(s) - 1)] - _EDGES
    values = _borrow(values, empty)
    # The exponent of a float is the place of the leading one; its mantissa follows.
    bits = np.maximum(values, 1).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 63) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(2**MANTISSA_BITS - 1)
    registers = (np.minimum(zeros, 63) << np.uint64(MANTISSA_BITS)) | mantissa
    packed = np.zeros((len(sets), WORDS), dtype=np.uint64)
    for i in range(PER_WORD):
        packed = (packed << np.uint64(REGISTER_BITS)) | registers[:, i::PER_WORD]
    return packed.view(np.int64)


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(x, dtype=np.uint64).view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate([np.empty(0, np.uint64), *parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _long(flat))


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document its set size, a 128-bit mark of the set, and its registers (none if empty)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, marks, packed, some = [], [], [], []

            def flush() -> None:
                if some:
                    packed.extend(pack_registers(some))
                    some.clear()

            for _, words in words_of(batch.column("text"), hasher):
                s = shingle_set(words, shingle)
                sizes.append(len(s))
                marks.append((np.add.reduce(mix(s)), np.bitwise_xor.reduce(mix(s + np.uint64(1)))))
                if len(s):
                    some.append(s)
                if sum(sizes[-len(some) :]) > 1 << 20 or len(some) > 500:
                    flush()
            flush()
            registers = iter(packed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()),
                    _long([a for a, _ in marks]), _long([b for _, b in marks]),
                    pa.array([next(registers) if n else [] for n in sizes], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"],
            )

    return docs.select("doc_id", "text").mapInArrow(read, _SIGNATURE)


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document its full shingle set as 64-bit hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(w, shingle) for _, w in words_of(part.column("text"), hasher)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(sets)], ["doc_id", "shingles"]
                )

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, shingles array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from the equal registers of two columns, corrected for chance collisions."""
    top = sum(1 << (REGISTER_BITS * (i + 1) - 1) for i in range(PER_WORD))
    rest = (1 << REGISTER_BITS * PER_WORD) - 1 - top
    # Adding all ones but the top one to a register carries into its top bit unless it is zero.
    differ = f"bit_count((((p ^ q) & {rest}L) + {rest}L | (p ^ q)) & {top}L)"
    count = F.expr(f"aggregate(zip_with({a}, {b}, (p, q) -> {differ}), 0, (n, x) -> n + x)")
    return (1 - count / REGISTERS - COLLISION) / (1 - COLLISION)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b"))
    both = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("set_of_a") + F.size("set_of_b")).alias("n"))
        .where(F.col("both") * 100 >= (F.col("n") - F.col("both")) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Documents are linked if
    their shingle sets' intersection is at least ``percent`` hundredths of their union. Returns
    ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks that document. A text with fewer words than a shingle is one
    shingle; a null text or one without words has no shingles and is linked with nothing. An
    empty table gives no rows.
    """
    folder = job_folder(docs.sparkSession, "near-duplicates")
    marks = stored(signatures(docs, shingle), folder, "signatures")
    some, mark = marks.where("n_shingles > 0"), ["set_a", "set_b", "n_shingles"]
    classes = stored(
        some.groupBy(*mark).agg(F.min(F.struct("doc_id", "registers")).alias("first"))
        .select(*mark, F.col("first.doc_id").alias("class_id"), "first.registers"),
        folder, "classes",
    )

    # Every band that at least two classes share, with its smallest document.
    bands = classes.select(
        F.col("class_id").alias("b"), F.posexplode(F.slice("registers", 1, BANDS)).alias("place", "band")
    ).select("b", "place", F.xxhash64("place", "band").alias("band"))
    centres = bands.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last"))
    shared = stored(
        bands.join(centres.where("a < last").select("band", "a"), "band"), folder, "shared"
    )
    involved = stored(
        shared.select(F.col("b").alias("doc_id")).distinct(), folder, "involved"
    )
    sets = stored(
        shingle_sets(docs.select("doc_id", "text").join(sized(involved), "doc_id"), shingle),
        folder, "sets",
    )
    registers = classes.select("class_id", "registers").join(
        involved.withColumnRenamed("doc_id", "class_id"), "class_id"
    )
    near = estimated_similarity("of_a", "of_b") >= percent / 100 - SLACK
    of_a = registers.select(F.col("class_id").alias("a"), F.col("registers").alias("of_a"))
    of_b = registers.select(F.col("class_id").alias("b"), F.col("registers").alias("of_b"))

    stars = shared.where("a < b").select("a", "b").distinct()
    links = stored(
        _confirmed(stars.join(of_a, "a").join(of_b, "b").where(near).select("a", "b"), sets, percent),
        folder, "links",
    )
    groups = components(links, folder)

    # Documents outside the component of their band's smallest document meet the rest of the band.
    group_of = lambda c: F.coalesce(F.col("component"), F.col(c)).alias(f"group_of_{c}")
    members = (
        shared.join(groups.withColumnRenamed("node", "b"), "b", "left")
        .select("band", "place", "a", "b", group_of("b"))
        .join(groups.withColumnRenamed("node", "a"), "a", "left")
        .select("band", "place", "a", "b", "group_of_b", group_of("a"))
    )
    outside = members.where("group_of_a <> group_of_b")
    open_bands = outside.select("band").distinct()
    inside = members.join(open_bands, "band", "left_semi").join(of_b, "b").select(
        "band", F.col("b").alias("b"), "of_b", F.col("group_of_b"),
        (F.col("group_of_a") != F.col("group_of_b")).alias("also_outside"),
    )
    outside = outside.join(of_a.withColumnRenamed("a", "b"), "b").select(
        "band", "place", F.col("a").alias("centre"), F.col("b").alias("a"), "of_a", "group_of_b"
    ).withColumnRenamed("group_of_b", "group_of_a")
    # A pair that shares several bands is met in the first of them.
    first_shared = F.expr(f"""array_position(zip_with(
        slice(of_a, 1, {BANDS}), slice(of_b, 1, {BANDS}), (p, q) -> p = q), true) = place + 1""")
    rest = outside.join(
        inside,
        (outside.band == inside.band)
        & (outside.group_of_a != inside.group_of_b)
        & (inside.b != outside.centre)
        & (~inside.also_outside | (outside.a < inside.b))
        & first_shared
        & near,
    ).select("a", "b")
    more = stored(_confirmed(rest, sets, percent), folder, "more-links")
    if not more.isEmpty():
        groups = components(links.union(more), folder, "all-components")

    component = F.coalesce("component", "class_id", "doc_id")
    return (
        marks.select("doc_id", *mark)
        .join(classes.select(*mark, "class_id"), mark, "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "doc_id", "n_shingles", component.alias("component_id"),
            (F.col("doc_id") == component).alias("kept"),
        )
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(documents(spark, sf_dir), shingle=3, percent=85)
