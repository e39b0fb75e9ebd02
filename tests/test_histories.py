import datetime as dt
import random

import pytest

import brute
from helpers import duck, norm, rows, same_multiset, sql_rows
from tidewell.plans import profile_history, terminals

RECORD = "partition int, offset bigint, key binary, value binary, timestamp timestamp"


def test_history_equals_its_reference(spark, tables_dir):
    got = rows(profile_history.person_profile_history(spark, tables_dir))
    want = sql_rows(duck(tables_dir), profile_history.PERSON_PROFILE_HISTORY_SQL)
    assert got and same_multiset(got, want)


@pytest.mark.parametrize("part_rows", [3, 1000])
def test_history_of_busy_keys_with_late_records_copies_and_deletions(spark, part_rows):
    # Made-up profiles: two keys switch between three names, with deletions and repeats.
    draw, start = random.Random(6), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    name = '{"firstName":"%s","lastName":"L","birthDate":"1984-10-26T03:52:14.449+0000"}'
    made = []
    for i in range(300):
        value = draw.choice([None, *(name % n for n in "ABC"), name % "A", "{bad"])
        made.append((i % 3, i, draw.choice([b"k1", b"k2"]), value and value.encode(), start + dt.timedelta(seconds=draw.randint(0, 100))))
    want = []
    for key in (b"k1", b"k2"):
        held, version = None, 0
        for p, o, k, value, when in sorted(made, key=lambda r: (r[4], r[0], r[1])):
            first = brute.person(value)[0]
            if k != key or value is not None and first is None or first == held:
                continue
            if held is not None:
                want[-1][-1] = norm(when)
            if first is not None:
                version += 1
                want.append([key.decode(), version, first, norm(when), None])
            held = first
    states = profile_history.profile_states(spark.createDataFrame(made, RECORD))
    got = profile_history.profile_versions(states, part_rows).select("key", "version", "firstName", "valid_from", "valid_to")
    assert sorted(rows(got), key=lambda r: r[:2]) == [tuple(r) for r in want]


def test_sessions_equal_a_pass_over_each_terminal(spark, tables_dir):
    want = [tuple(norm(x) for x in r) for r in brute.terminal_sessions(brute.records(tables_dir, "text_records"))]
    assert want and same_multiset(rows(terminals.terminal_sessions(spark, tables_dir)), want)


def test_session_edges(spark):
    start = dt.datetime(2026, 3, 1, 0, 9, 59, tzinfo=dt.timezone.utc)
    seconds = [0, 600, 1201, 1201, 1202, 1200 * 3]
    made = [(0, i, b"t", None if i == 2 else b"a  b", start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    got = rows(terminals.sessions(spark.createDataFrame(made, RECORD)).orderBy("session_start"))
    assert [(r[3], r[4]) for r in got] == [(2, 4), (3, 4), (1, 2)]
    assert terminals.sessions(spark.createDataFrame([], RECORD)).collect() == []
