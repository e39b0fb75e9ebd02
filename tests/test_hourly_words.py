import datetime as dt
import random

import pytest

import brute
from helpers import norm, rows, same_multiset
from tidewell.plans import hourly_words
from tidewell.sources import envelope_stream
from tidewell.streaming import wait_until_done

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def made_records(n=400, seed=4):
    """Made-up messages of two partitions over about four days, with late records and re-sent copies."""
    draw, start, out = random.Random(seed), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), []
    for i in range(n):
        back = draw.choice([0, 0, 0, 0, 5, 23, 24, 30])
        when = start + dt.timedelta(minutes=15 * i) - dt.timedelta(hours=back)
        value = draw.choice([None, b"", b"\xff a", "Ä ä\tb ".encode(), b"a A  b", b"c"])
        out.append((draw.choice([None, b"t"]), value, "notes.lines", i % 2, i, when, 0))
        if i % 7 == 0:
            out.append((*out[-1][:4], n + i, when, 0))
    return [(*r[:4], k, *r[5:]) for k, r in enumerate(sorted(out, key=lambda r: r[4]))]


def run(spark, made, cuts, work):
    """Let the records arrive in ``cuts`` with a restart before each, and give the table after each."""
    source, tables = f"{work}/topic", []
    for first, last in zip([0, *cuts], [*cuts, len(made)]):
        spark.createDataFrame(made[first:last], ENVELOPE).write.mode("append").parquet(source)
        wait_until_done(hourly_words.start_hourly_words(
            envelope_stream(spark, source), f"{work}/table", work, f"{work}/checkpoint", 2, "available_now"))
        tables.append(rows(hourly_words.read_hourly_words(spark, f"{work}/table")))
    return tables


@pytest.mark.parametrize("cuts", [[], [1, 90, 91, 300]])
def test_hours_are_published_once_however_records_are_cut(spark, tmp_path, cuts):
    made = made_records()
    recs = [dict(zip(("key", "value", "topic", "partition", "offset", "timestamp"), r)) for r in made]
    tables = run(spark, made, cuts, str(tmp_path))
    want = [(norm(hour), word, *n) for (hour, word), n in brute.hourly_words(recs).items()]
    assert want and same_multiset(tables[-1], want)
    for earlier, later in zip(tables, tables[1:]):
        assert set(earlier) <= set(later)


def test_a_batch_that_runs_again_repeats_nothing(spark, tmp_path):
    records = spark.createDataFrame(made_records(), ENVELOPE)
    step = hourly_words.HourlyWordsBatch(f"{tmp_path}/table", str(tmp_path), 2, hourly_words.DELAY_SECONDS)
    seen = []
    for batch_id, part in ((0, "offset < 200"), (1, "offset >= 200"), (1, "offset >= 200")):
        step(records.where(part), batch_id)
        seen.append(rows(hourly_words.read_hourly_words(spark, f"{tmp_path}/table")))
    assert len(seen[0]) < len(seen[1]) and same_multiset(seen[1], seen[2])


def test_no_hour_closes_while_a_partition_is_silent(spark, tmp_path):
    records = spark.createDataFrame(made_records(), ENVELOPE)
    step = hourly_words.HourlyWordsBatch(f"{tmp_path}/table", str(tmp_path), 2, hourly_words.DELAY_SECONDS)
    step(records.where("partition = 0"), 0)
    step(records.where("false"), 1)
    assert hourly_words.read_hourly_words(spark, f"{tmp_path}/table").count() == 0
