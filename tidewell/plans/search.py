"""Full-text search over the text topic: every message that holds a word asked for, with a score.

Scores follow BM25: a word counts more the rarer it is among all messages and the oftener it occurs in
a message that is not long. Words are runs of Unicode letters, marks and decimal digits, whatever their
case. Payloads that are NULL or not valid UTF-8 are left out, and re-sent copies are found once.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import is_utf8
from tidewell.sources import tables

_TERM = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def query_terms(query: str) -> list[str]:
    """The different words of a query, in lower case."""
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in query)
    return sorted({word.lower() for word in re.split(" +", kept) if word})


def search(records: DataFrame, query: str) -> DataFrame:
    """``partition, offset, value, score`` of every message that holds a word of ``query``.

    One pass counts the words; a digest stands for each payload there, and only the payloads of
    messages that are found travel on.
    """
    wanted = query_terms(query)
    text = F.col("value").cast("string")

    def occurrences(words: Column, term: str) -> Column:
        return F.size(F.filter(words, lambda word: word == term))

    words = F.transform(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), F.lower)
    counts = F.transform(F.array(words), lambda all_words: F.struct(
        F.size(all_words).alias("length"),
        F.array(*(occurrences(all_words, term) for term in wanted)).alias("found"),
    ))[0]
    valid = records.where(F.col("value").isNotNull() & is_utf8("value"))
    measured = valid.select("partition", "offset", "key", "timestamp", F.sha2("value", 256).alias("payload"), text.alias("text"), counts.alias("c"))
    hit = F.exists("c.found", lambda n: n > 0)
    once = measured.groupBy("partition", "key", "timestamp", "payload", "c").agg(
        F.min("offset").alias("offset"), F.max(F.when(hit, F.col("text"))).alias("value"))
    totals = once.agg(F.struct(
        F.count("*").alias("messages"), F.avg("c.length").alias("length"),
        F.array(*(F.count_if(F.get("c.found", F.lit(i)) > 0) for i in range(len(wanted)))).alias("holding"),
    )).scalar()

    def weight(i: int) -> Column:
        held, n = F.get("all.holding", F.lit(i)), F.get("c.found", F.lit(i))
        rarity = F.log1p((F.col("all.messages") - held + 0.5) / (held + 0.5))
        relative = F.col("c.length") / F.col("all.length")
        return rarity * (SATURATION + 1) * n / (n + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))

    score = sum((weight(i) for i in range(len(wanted))), F.lit(0.0))
    return once.where("value is not null").select("*", totals.alias("all")).select("partition", "offset", "value", score.alias("score"))


def message_search(spark: SparkSession, folder: str, query: str = "train ticket") -> DataFrame:
    """Search the text topic archived under ``folder``."""
    return search(tables.text_records(spark, folder), query)
