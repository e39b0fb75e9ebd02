"""Documents that hold benchmark passages.

A passage is looked for in windows as long as itself. Windows are laid where a document shares a
five-word shingle with a passage, at the place that lines the two up, and are compared with that
passage only. Each window gets a SimHash of its words. The 64 bits are cut into one block more than the
allowed number of differing bits, so two fingerprints within that distance agree in at least one
block, which is how they are joined. The similarity of the weighted shingles then decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import documents

SHINGLE = 5
SIMILARITY = 0.8
#: Passages changed to the least similarity differ in up to 18 bits where they are short.
BLOCKS = 21
RADIUS = BLOCKS - 1
#: The first bit of each block, and the end.
_CUTS = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
#: Passages are taken in groups of about this many shingles (about 50 MB), sent to every executor.
GROUP_SHINGLES = 500_000


def _plain_words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: str, at: str) -> Column:
    return F.expr(f"xxhash64({', '.join(f'get({words}, {at} + {i})' for i in range(SHINGLE))})")


def _places(words: str) -> Column:
    """Where the shingles of a list of words begin; a filter instead would split texts twice."""
    return F.expr(f"if(size({words}) < {SHINGLE}, array(), sequence(0, size({words}) - {SHINGLE}))")


def _simhash(words: str) -> Column:
    """64 bits, each the majority among the hashes of the words, counted as often as they occur."""
    bits = F.expr(f"""aggregate(transform(array({words}), w -> transform(w, x -> xxhash64(x))), 0L, (f, hashes) ->
        aggregate(sequence(0, 63), 0L, (bits, i) -> bits | if(
            2 * aggregate(hashes, 0, (n, h) -> n + getbit(h, i)) > size(hashes), shiftleft(1L, i), 0L)))""")
    return F.coalesce(bits, F.lit(0))  # never null, or Spark would test it before removing copies


def _shingles(words: str) -> Column:
    windows = ", ".join(f"get({words}, i + {k})" for k in range(SHINGLE))
    return F.expr(f"transform(sequence(0, greatest(size({words}) - {SHINGLE}, 0)), i -> xxhash64({windows}))")


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared weight over total weight of two lists of shingles; a shingle weighs its count.

    The lists are bound as a lambda argument, so that they are made once for each pair even when
    Spark moves a filter on the result below their projection.
    """
    def similarity(t: Column) -> Column:
        count = lambda side, s: F.size(F.filter(t[side], lambda x: x == s))
        shared = F.aggregate(
            F.array_distinct(t["a"]), F.lit(0), lambda n, s: n + F.least(count("a", s), count("b", s))
        )
        return F.transform(F.array(shared), lambda n: n / (F.size(t["a"]) + F.size(t["b"]) - n))[0]

    return F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), similarity)[0]


def find_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Find ``passages (item_id, text)`` in the ``text`` of documents.

    Returns ``doc_id, item_id, start`` (words before the passage) and ``similarity``, one row per
    document and passage found, at the best place. Case and punctuation don't count. Passages of
    fewer than five words are too short to be told from chance and match nothing, like null
    texts. Empty tables give no rows; repeated passages are found once; other columns are ignored.
    """
    items = passages.select("item_id", _plain_words("text").alias("item_words")).distinct()
    items = items.where(F.size("item_words") >= SHINGLE).select(
        "*", F.size("item_words").alias("n_words"), F.xxhash64("item_id", "item_words").alias("item"))  # an id may be null
    total = items.agg(F.sum("n_words")).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_SHINGLES))
    found = None
    for group in range(groups):
        some = _find(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group))
        found = some if found is None else found.union(some)
    return found


def _find(docs: DataFrame, items: DataFrame) -> DataFrame:
    anchors = (
        items.select("item", "item_words", "n_words", F.explode(F.expr(f"sequence(0, n_words - {SHINGLE})")).alias("place"))
        .select("item", "n_words", "place", _shingle("item_words", "place").alias("shingle"),
                F.when(F.col("place") > 0, _shingle("item_words", "place - 1")).alias("shingle_before"))
        .distinct()
    )
    places = (
        docs.select("doc_id", _plain_words("text").alias("words"))
        .select("doc_id", "words", F.explode(_places("words")).alias("at"))
        .select("doc_id", "words", "at", _shingle("words", "at").alias("shingle"))
    )
    # A run of shared shingles lays one window, at its first shingle.
    first = F.col("shingle_before").isNull() | (F.col("at") == 0) | (
        _shingle("words", "at - 1") != F.col("shingle_before")
    )
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("words") - F.col("n_words")))
    windows = (
        places.join(F.broadcast(anchors), "shingle").where(first)
        .select("doc_id", "item", "n_words", start.alias("start"), "words")
        .select("doc_id", "item", "start", F.slice("words", F.col("start") + 1, F.col("n_words")).alias("window"))
        .distinct()
        .withColumn("bits", _simhash("window"))
    )
    blocks = F.posexplode(F.array(*(
        F.shiftrightunsigned("bits", first).bitwiseAND(2 ** (end - first) - 1) for first, end in zip(_CUTS, _CUTS[1:])
    ))).alias("block", "value")
    index = items.withColumn("bits", _simhash("item_words")).select("item", F.col("bits").alias("item_bits"), blocks)
    differ = F.col("bits").bitwiseXOR(F.col("item_bits"))
    # Fingerprints that agree in several blocks are met once, in the first of them.
    cuts = f"array({', '.join(map(str, _CUTS))})"
    met_before = F.expr(f"""exists(sequence(0, {BLOCKS - 1}), i -> i < block and
        (shiftrightunsigned(bits ^ item_bits, {cuts}[i]) & (shiftleft(1L, {cuts}[i + 1] - {cuts}[i]) - 1)) = 0)""")
    return (
        windows.select("*", blocks)
        .join(F.broadcast(index), ["item", "block", "value"])
        .where((F.bit_count(differ) <= RADIUS) & ~met_before)
        .join(F.broadcast(items), "item")
        .select("doc_id", "item_id", "start",
                weighted_similarity(_shingles("window"), _shingles("item_words")).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.similarity"))
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark table."""
    return find_passages(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
