import math
from collections import Counter

import pytest
import regex

import brute
from tidewell.plans.search import message_search, query_terms, search


def brute_force(recs, query):
    words = lambda text: [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]
    once = {}
    for r in sorted(recs, key=lambda r: r["offset"]):
        if r["value"] is not None and brute.utf8(r["value"]) is not None:
            once.setdefault((r["partition"], r["key"], r["value"], r["timestamp"]), r)
    found = {(r["partition"], r["offset"]): Counter(words(r["value"].decode())) for r in once.values()}
    mean = sum(c.total() for c in found.values()) / len(found)
    out = {}
    for place, c in found.items():
        for t in set(words(query)) & set(c):
            n = sum(t in x for x in found.values())
            out[place] = out.get(place, 0) + math.log(1 + (len(found) - n + 0.5) / (n + 0.5)) * 2.2 * c[t] / (c[t] + 0.3 + 0.9 * c.total() / mean)
    return out


@pytest.mark.parametrize("query", ["train ticket", "Café, HELLO hello 7!", "no-such-word-at-all"])
def test_scores_equal_a_full_count(spark, tables_dir, query):
    want = brute_force(brute.records(tables_dir, "text_records"), query)
    got = {(r.partition, r.offset): r.score for r in message_search(spark, tables_dir, query).collect()}
    assert set(got) == set(want) and all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_search_of_nothing(spark):
    assert query_terms(" ,-") == []
    none = spark.createDataFrame([], "partition int, offset bigint, key binary, value binary, timestamp timestamp")
    assert search(none, "a").collect() == []
    assert search(spark.createDataFrame([(0, 1, None, b"a", None)], none.schema), "").collect() == []
