import datetime as dt
import random

from pyspark.sql import functions as F

from tidewell.operators import (
    content_fingerprints,
    first_delivery,
    late_records,
    latest_by_key,
    on_time_records,
    with_high_mark,
)

BASE = dt.datetime(2026, 3, 1)  # session time zone is UTC


def brute_high_marks(rows):
    out, best = {}, {}
    for part, off, ts in sorted(rows):
        out[(part, off)] = best.get(part)
        best[part] = ts if best.get(part) is None or ts > best[part] else best[part]
    return out


def make_records(n=400, parts=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for p in range(parts):
        off = 0
        for _ in range(n):
            off += rnd.choice([1, 1, 2, 5])
            ts = BASE + dt.timedelta(hours=off / 3 - rnd.choice([0, 0, 0, 30, 80, 200]))
            rows.append((p, off, ts))
    return rows


def test_high_mark_matches_brute_force_across_chunks(spark):
    rows = make_records()
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    want = brute_high_marks(rows)
    for chunk, block in ((1, 1), (1, 3), (7, 2), (7, 1024), (64, 4), (1 << 16, 1 << 10)):
        got = {
            (r.partition, r.offset): r.high_mark
            for r in with_high_mark(df, chunk_size=chunk, block_size=block).collect()
        }
        assert got == want, (chunk, block)


def test_late_and_on_time_split_the_records(spark):
    rows = make_records(seed=3)
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    marks = brute_high_marks(rows)
    late_want = {(p, o) for p, o, ts in rows if marks[(p, o)] is not None and ts < marks[(p, o)] - dt.timedelta(days=1)}
    late = {(r.partition, r.offset) for r in late_records(df, chunk_size=16).collect()}
    kept = {(r.partition, r.offset) for r in on_time_records(df, chunk_size=16).collect()}
    assert late == late_want and late
    assert kept == {(p, o) for p, o, _ in rows} - late_want


def test_exactly_one_day_behind_is_not_late(spark):
    rows = [(0, 1, BASE), (0, 2, BASE - dt.timedelta(days=1)), (0, 3, BASE - dt.timedelta(days=1, microseconds=1))]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    assert [r.offset for r in late_records(df).collect()] == [3]


def test_first_delivery_keeps_lowest_offset_and_null_keys_match(spark):
    rows = [
        (0, None, b"v", BASE, 5), (0, None, b"v", BASE, 2), (0, b"k", b"v", BASE, 3),
        (1, None, b"v", BASE, 4), (0, None, None, BASE, 8), (0, None, None, BASE, 9),
    ]
    df = spark.createDataFrame(rows, "partition int, key binary, value binary, timestamp timestamp, offset long")
    got = sorted((r.partition, r.offset) for r in first_delivery(df).collect())
    assert got == [(0, 2), (0, 3), (0, 8), (1, 4)]


def test_latest_by_key_prefers_greater_partition_then_offset(spark):
    rows = [(b"a", 0, 10, b"x"), (b"a", 1, 2, b"y"), (b"a", 1, 1, b"z"), (b"b", 0, 5, None), (None, 3, 3, b"n")]
    df = spark.createDataFrame(rows, "key binary, partition int, offset long, value binary")
    got = sorted((bytes(r.key), r.partition, r.offset, r.value) for r in latest_by_key(df).collect())
    assert got == [(b"a", 1, 2, bytearray(b"y")), (b"b", 0, 5, None)]


def test_content_fingerprints_depend_on_order_and_text(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"), (3, 1, "b"), (3, 2, "a"), (4, 1, "a")]
    df = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    fp = {r.file_id: (r.n_lines, r.n_bytes, r.fp1, r.fp2) for r in content_fingerprints(df).collect()}
    assert fp[1] == fp[2]
    assert fp[1] != fp[3] and fp[1] != fp[4]


def test_streamed_lateness_equals_the_batch_rule(spark, tmp_path):
    import os

    from tidewell.sources.topics import envelope_stream
    from tidewell.streaming import APPEND, start_stream, wait_until_done
    from tidewell.operators import drop_late_in_stream

    rows = make_records(n=300, parts=3, seed=11)
    env = [(None, b"p", "people", p, o, ts, 0) for p, o, ts in rows]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    topic = str(tmp_path / "topic")
    seen = set()
    top = max(r[4] for r in env) + 1
    for part in range(4):
        # Four arrivals, each a quarter of every partition's offsets, in offset order.
        chunk = [r for r in env if (r[4] * 4) // top == part]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(topic)
        for name in os.listdir(topic):
            if name.endswith(".parquet") and name not in seen:
                seen.add(name)
                stamp = (1_700_000_000 + part) * 10**9
                os.utime(os.path.join(topic, name), ns=(stamp, stamp))
    kept_stream = drop_late_in_stream(envelope_stream(spark, topic, max_files_per_trigger=1))
    out = str(tmp_path / "out")
    wait_until_done(start_stream(kept_stream, APPEND, "parquet", str(tmp_path / "ck"), "available_now", path=out))
    got = {(r.partition, r.offset) for r in spark.read.parquet(out).collect()}
    batch = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    want = {(r.partition, r.offset) for r in on_time_records(batch).collect()}
    assert got == want and len(want) < len(rows)


def test_a_day_is_86400_seconds_across_a_clock_change(spark):
    # New York skips an hour on 8 March 2026; the second record is 23.5 hours behind the first.
    rows = [(0, 1, 1773014400 + 3600), (0, 2, 1773014400 + 3600 - 84600), (0, 3, 1773014400 + 3600 - 86401)]
    df = spark.createDataFrame(rows, "partition int, offset long, s long").withColumn("timestamp", F.timestamp_seconds("s"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.offset for r in late_records(df).collect()] == [3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
