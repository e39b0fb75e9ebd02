"""URL lists by a cascade of Bloom filters.

The first filter encodes the listed keys. The keys of the corpus that it accepts wrongly go into
a second filter, the listed keys which that one accepts into a third, and so on until no key is
left in doubt. Every key of the corpus took part, so membership is exact for all of them, and a
page is judged by reading bits, without a join. The first filter's error rate is set so that
about as many wrong keys pass as are listed: the cascade's size follows the list, with only the
logarithm of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import stored
from tidewell.session import job_folder

#: Error rate of every filter after the first.
RATE = 1 / 32
#: Whole words of a host's name, split at dots and hyphens, that put it on the list of unwanted hosts.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")

#: The rules of the registered job: hosts with their subdomains, and the start of the path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def _bits(level: int, slots: int, hashes: int) -> list[Column]:
    """The bit numbers of a key, from its two hashes; each level has its own, or errors would recur."""
    first, step = (F.pmod(F.xxhash64(c, F.lit(level)), F.lit(slots)) for c in "ab")
    return [(first + step * i) % slots for i in range(hashes)]


class Cascade:
    """Exact membership of the keys it was built over."""

    def __init__(self, keys: DataFrame, folder: str) -> None:
        """``keys`` has two 64-bit hashes ``a``, ``b`` and ``listed``, one row per key."""
        self._filters: list[tuple[DataFrame, int, int]] = []
        inside, outside = keys.where("listed"), keys.where("not listed")
        n_inside, n_outside = inside.count(), outside.count()
        while n_inside:
            level = len(self._filters)
            rate = RATE if level else min(0.5, max(n_inside / max(n_outside, 1), 2**-20))
            hashes = math.ceil(-math.log2(rate))
            slots = 64 * math.ceil(n_inside * hashes * 1.4427 / 64)
            # A row of zeros for each 64-bit word, so that none is missing.
            zeros = keys.sparkSession.range(slots // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
            set_bits = inside.select(F.explode(F.array(*_bits(level, slots, hashes))).alias("bit")).select(
                F.floor(F.col("bit") / 64).alias("word"),
                F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("bits"),
            )
            words = set_bits.union(zeros).groupBy("word").agg(F.bit_or("bits").alias("bits"))
            self._filters.append((
                stored(words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")), folder, f"filter-{level}"),
                slots, hashes,
            ))
            doubtful = stored(outside.where(self._accepted(level)), folder, f"doubtful-{level}")
            inside, outside = doubtful, inside
            n_inside, n_outside = doubtful.count(), n_inside

    def _accepted(self, level: int) -> Column:
        table, slots, hashes = self._filters[level]
        words = table.scalar()
        found = F.lit(True)
        for bit in _bits(level, slots, hashes):
            found &= F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1
        return found

    def contains(self) -> Column:
        """Whether the key with hashes ``a`` and ``b`` is listed."""
        answer = F.lit(False)
        for level in reversed(range(len(self._filters))):
            answer = self._accepted(level) & ~answer
        return answer


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _keys(lengths: list[int]) -> Column:
    """Everything that could be listed for a page: ``(kind, key)`` for its host and path."""
    suffixes = "transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))"
    starts = ", ".join(f"if(length(path) >= {n}, left(path, {n}), null)" for n in lengths)
    return F.expr(f"""concat(
        transform({suffixes}, s -> struct('host' as kind, s as key)),
        flatten(transform({suffixes}, s -> flatten(transform(array_compact(array({starts or 'null'})),
            p -> array(struct('allow' as kind, concat(s, p) as key), struct('block' as kind, concat(s, p) as key)))))))""")


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], hosts: DataFrame) -> DataFrame:
    """Judge the ``url`` of every page.

    ``rules`` are ``(host and start of path, allow or block)``; a rule fits its host and all
    subdomains, and the longest that fits decides. Other pages are blocked if their host or a
    parent domain is in ``hosts`` (column ``host``), else allowed. Returns ``page`` (the given
    columns as a struct), ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A
    null URL has an empty host and path and is allowed; repeated rows are judged each.
    """
    folder = job_folder(pages.sparkSession, "url-filter")
    host, path = url_parts("url")
    lengths = sorted({len(rule) - rule.index("/") for rule, _ in rules})
    parts = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("labels", F.split("host", r"\.")).withColumn("keys", _keys(lengths))
    both = [F.xxhash64("kind", "key").alias("a"), F.xxhash64("key", "kind", F.lit(1)).alias("b")]

    fixed = pages.sparkSession.range(1).select(F.explode(F.array(*(
        F.struct(F.lit(verdict).alias("kind"), F.lit(rule).alias("key")) for rule, verdict in rules
    ))).alias("k")).select("k.*") if rules else None
    listed = hosts.select(F.lit("host").alias("kind"), F.col("host").alias("key"))
    listed = (listed.union(fixed) if rules else listed).select(*both, F.lit(True).alias("listed"))
    corpus = keyed.select(F.explode("keys").alias("k")).select("k.*").select(*both, F.lit(False).alias("listed"))
    universe = corpus.union(listed).groupBy("a", "b").agg(F.max("listed").alias("listed"))
    cascade = Cascade(stored(universe, folder, "keys"), folder)

    found = (
        keyed.withColumn("row", F.monotonically_increasing_id())
        .select("row", "page", "host", "path", F.explode("keys").alias("k"))
        .select("row", "page", "host", "path", "k.kind", "k.key").withColumns({"a": both[0], "b": both[1]})
        .withColumn("listed", cascade.contains())
    )
    rule = F.when(
        F.col("listed") & (F.col("kind") != "host"), F.struct(F.length("key").alias("n"), "key", "kind")
    )
    return found.groupBy("row").agg(
        F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max(rule).alias("rule"), F.max(F.col("listed") & (F.col("kind") == "host")).alias("unwanted"),
    ).select(
        "page", "host", "path", F.col("rule.key").alias("rule"),
        F.coalesce("rule.kind", F.when(F.col("unwanted"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all pages by the fixed rules, then by the corpus's hosts with unwanted names."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    unwanted = rf"(^|[.@-])({'|'.join(UNWANTED_WORDS)})($|[.:-])"
    hosts = pages.select(url_parts("url")[0].alias("host")).where(F.col("host").rlike(unwanted))
    return filter_urls(pages, RULES, hosts.distinct()).select("page.page_id", "host", "path", "rule", "verdict")
