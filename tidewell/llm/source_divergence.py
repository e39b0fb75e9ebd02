"""How the word use of each source departs from that of its language and of its other sources.

A document is an exact sparse vector of term counts. Tasks sum the vectors of each source as they
read them, and the sums are merged by term; terms that too few documents of a language hold are left
out. The vocabulary stays a table and may have any size.

Sums are then compared in pairs. A term that two sources both lack, or that only one has, is never
looked up for the pair: its part in the comparison follows from how many terms of a source have each
count, so the work follows the terms that sources have in common.

Counts are turned into whole parts of a billion (``_share``), and all sums are of whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import documents, stored
from tidewell.session import job_folder

#: A term must be in so many documents of a language.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
LISTED_TERMS = 200
#: Terms that a task sums up before it hands them on (about 200 MB).
HELD_TERMS = 1_000_000

_WHOLE = 1_000_000_000
#: A-Z as a-z; other characters that are no letters, of ASCII, as spaces.
_LETTERS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
_COUNTS = "lang string, source string, term string, n long, documents long"


class GroupSums:
    """Sums of documents' count vectors, and of the documents that hold each term, for each group."""

    def __init__(self) -> None:
        self._counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self._documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def add(self, text: str, group: tuple[str, str]) -> None:
        """Add one document."""
        terms = text.encode().translate(_LETTERS).split()
        self._counts[group].update(terms)
        self._documents[group].update(set(terms))

    def size(self) -> int:
        return sum(map(len, self._counts.values()))

    def take(self) -> Iterator[pa.RecordBatch]:
        """Hand out the sums and begin anew."""
        for (lang, source), counts in self._counts.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            holding = map(self._documents[lang, source].__getitem__, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(counts)), pa.repeat(source, len(counts)), terms,
                 pa.array(list(counts.values()), pa.int64()), pa.array(list(holding), pa.int64())],
                ["lang", "source", "term", "n", "documents"],
            )
        self.__init__()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n`` of all terms that enough documents of their language hold.

    Takes ``text, lang, source`` without nulls. Terms are runs of ASCII letters and characters beyond
    ASCII, with A-Z as a-z.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = GroupSums()
        for batch in batches:
            for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
                sums.add(text, tuple(group))
            if sums.size() > HELD_TERMS:
                yield from sums.take()
        yield from sums.take()

    by_lang = Window.partitionBy("lang", "term")
    return (
        docs.select("text", "lang", "source").mapInArrow(run, _COUNTS)
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumn("documents", F.sum("documents").over(by_lang))
        .where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")
    )


def _share(count: str, total: str, terms: str) -> Column:
    """The count, plus one for every term, as parts of a billion, rounded down, plus 1."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(38, 0)) * {_WHOLE}) div ({total} + {terms})")


def _gap(p: str, q: str) -> str:
    """The squared difference of two shares over the second, rounded down."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare every source of a language with the language and with its other sources.

    Takes ``text, lang, source``; nulls count as empty strings. Returns ``lang, source, part, item,
    value, rank``: for the part ``pair`` an item is another source of the language and the value its
    distance, over all terms; for the part ``term`` it is one of the terms that the source uses more
    than its language does, the ``LISTED_TERMS`` foremost ones. A source without terms, or whose
    language has none, is compared too. Repeated rows count each, an empty table gives no rows, and
    other columns are ignored.
    """
    folder = job_folder(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(term_counts(docs), folder, "counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    langs = by_lang.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0).withColumn("none", F.when(F.col("terms") > 0, _share("0", "total", "terms"))), folder, "groups")

    shares = stored(
        counts.join(groups, ["lang", "source"])
        .select("lang", "source", "term", "none", "total_lang", "terms", _share("n", "total", "terms").alias("p")),
        folder, "shares",
    )
    return _terms_ahead(shares, by_lang).unionByName(_pairs(shares, groups))


def _ranked(values: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    ranked = ranked if most is None else ranked.where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _terms_ahead(shares: DataFrame, by_lang: DataFrame) -> DataFrame:
    ahead = (
        shares.join(by_lang, ["lang", "term"]).withColumn("q", _share("n_lang", "total_lang", "terms"))
        .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    )
    return _ranked(ahead, "term", LISTED_TERMS)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The distances of all sources of a language to each other.

    Were no term shared, the distance would be the sum over the first one's terms, the second one's
    terms and the terms that neither has, with the share of an absent term on the other side. Shared
    terms are then put right one by one.
    """
    left = groups.select("lang", "source", "own", "terms", F.col("none").alias("p0"))
    right = groups.select("lang", F.col("source").alias("item"), F.col("own").alias("own_item"), F.col("none").alias("q0"))
    pairs = left.join(right, "lang").where("source != item")
    # Few different counts occur, so a source's terms are taken by their share and not one by one.
    like = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    first = like.join(right, "lang").where("source != item").select(
        "lang", "source", "item", F.expr(f"n * {_gap('p', 'q0')}").alias("value"))
    second = like.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "n").join(left, "lang").where("source != item").select(
        "lang", "source", "item", F.expr(f"n * {_gap('p0', 'q')}").alias("value"))
    neither = pairs.select("lang", "source", "item", F.expr(
        f"if(terms = 0, 0, (terms - own - own_item) * {_gap('p0', 'q0')})").alias("value"))
    other = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("q0"))
    shared = shares.withColumnRenamed("none", "p0").join(other, ["lang", "term"]).where("source != item").select(
        "lang", "source", "item",
        F.expr(f"{_gap('p', 'q')} - {_gap('p', 'q0')} - {_gap('p0', 'q')} + {_gap('p0', 'q0')}").alias("value"))
    parts = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (first, second, shared)]
    every = neither.unionByName(parts[0]).unionByName(parts[1]).unionByName(parts[2])
    return _ranked(every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def document_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The word use of all documents' sources, compared within each language."""
    return source_divergence(documents(spark, sf_dir))
