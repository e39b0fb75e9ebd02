"""Measures of whole texts, as Spark expressions over a ``text`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words(text: str) -> Column:
    """The words of a text column; none for a null."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")


def with_word_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines`` and the array ``words``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumns({"words": words("text"), "lines": lines}).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }).drop("lines")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows that the text holds twice or more.

    Needs ``words``. A sort by the windows' 64-bit hashes brings equal windows together. Steps are
    bound as lambda arguments over one-element arrays: a later filter on the result then can't
    make Spark repeat them per word.
    """
    starts = "if(size(all_words) < 3, cast(array() AS array<int>), sequence(0, size(all_words) - 3))"
    windows = f"""transform({starts}, i ->
        struct(xxhash64(all_words[i], all_words[i + 1], all_words[i + 2]) AS hash, i AS place))"""
    repeated = """filter(windows, (x, i) ->
        x.hash = get(windows, i - 1).hash or x.hash = get(windows, i + 1).hash)"""
    places = f"sort_array(transform({repeated}, x -> x.place))"
    covered = """aggregate(transform(places, (p, i) ->
        least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (n, x) -> n + x)"""
    return docs.withColumn("n_repeat_words", F.expr(f"""
        transform(array(words), all_words ->
        transform(array(sort_array({windows})), windows ->
        transform(array({places}), places -> {covered})[0])[0])[0]"""))
