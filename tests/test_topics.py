import datetime as dt
from collections import Counter

import pytest

import brute
from helpers import duck, norm, rows, same_multiset, sql_rows
from tidewell.plans import messages, people
from tidewell.sources.topics import envelope_stream
from tidewell.streaming import wait_until_done


def person_tuple(row, *keep):
    return (*[getattr(row, k) for k in keep], row.firstName, row.lastName, norm(row.birthDate))


def brute_person(r, *keep):
    p = brute.person(r["value"])
    return (*[r[k] for k in keep], p[0], p[1], p[2])


def test_person_feed_matches_brute_force(spark, tables_dir):
    recs = brute.records(tables_dir, "person_records")
    got = Counter(person_tuple(r) for r in people.person_feed(spark, tables_dir).collect())
    assert got == Counter(brute_person(r) for r in recs)


def test_person_feed_on_time_and_late_records_partition_the_topic(spark, tables_dir):
    recs = brute.records(tables_dir, "person_records")
    marks = brute.high_marks(recs)
    kept = Counter(person_tuple(r, "partition", "offset") for r in people.person_feed_on_time(spark, tables_dir).collect())
    assert kept == Counter(brute_person(r, "partition", "offset") for r in recs if not brute.is_late(r, marks))
    late = {(r.partition, r.offset): (norm(r.timestamp), norm(r.high_mark))
            for r in people.late_person_records(spark, tables_dir).collect()}
    want = {(r["partition"], r["offset"]): (norm(r["timestamp"]), norm(marks[(r["partition"], r["offset"])]))
            for r in recs if brute.is_late(r, marks)}
    assert late == want and all(t < m - 86_400_000 for t, m in late.values())


def test_person_feed_deduplicated_keeps_first_delivery(spark, tables_dir):
    recs = brute.records(tables_dir, "person_records")
    first = {}
    for r in recs:
        ident = (r["partition"], r["key"], r["value"], r["timestamp"])
        if ident not in first or r["offset"] < first[ident]["offset"]:
            first[ident] = r
    got = Counter(person_tuple(r, "partition", "offset") for r in people.person_feed_deduplicated(spark, tables_dir).collect())
    assert got == Counter(brute_person(r, "partition", "offset") for r in first.values())


def test_person_records_rejected_lists_exactly_the_incomplete_rows(spark, tables_dir):
    recs = brute.records(tables_dir, "person_records")
    want = {}
    for r in recs:
        first, last, birth, is_object = brute.person(r["value"])
        if r["value"] is None or len(r["value"]) == 0:
            reason = "no_payload"
        elif not is_object or (brute.utf8(r["value"]) is None and None in (first, last, birth)):
            reason = "not_object"
        elif first is None or last is None:
            reason = "missing_name"
        elif birth is None:
            reason = "bad_birth_date"
        else:
            continue
        want[(r["partition"], r["offset"])] = reason
    got = {(r.partition, r.offset): r.reason for r in people.person_records_rejected(spark, tables_dir).collect()}
    assert got == want


def test_latest_person_profiles_upserts_and_deletes(spark, tables_dir):
    recs = brute.records(tables_dir, "person_records")
    latest = {}
    for r in recs:
        if r["key"] is None:
            continue
        if r["key"] not in latest or (r["partition"], r["offset"]) > (latest[r["key"]]["partition"], latest[r["key"]]["offset"]):
            latest[r["key"]] = r
    want = Counter(
        (k.decode("utf-8", "replace"), *brute_person(r, "partition", "offset"))
        for k, r in latest.items() if r["value"] is not None
    )
    got = Counter(person_tuple(r, "key", "partition", "offset") for r in people.latest_person_profiles(spark, tables_dir).collect())
    assert got == want


def test_message_feed_decodes_every_payload(spark, tables_dir):
    recs = brute.records(tables_dir, "text_records")
    got = Counter(r.value for r in messages.message_feed(spark, tables_dir).collect())
    assert got == Counter(None if r["value"] is None else r["value"].decode("utf-8", "replace") for r in recs)


def test_word_count_matches_brute_force(spark, tables_dir):
    want = brute.word_counts(brute.records(tables_dir, "text_records"))
    got = {r.word: r.word_count for r in messages.word_count(spark, tables_dir).collect()}
    assert got == dict(want)


def test_top_words_orders_by_count_then_utf8_bytes(spark, tables_dir):
    counts = brute.word_counts(brute.records(tables_dir, "text_records"))
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.word, r.word_count) for r in messages.top_words(spark, tables_dir).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(best)]


def test_word_count_normalized_matches_brute_force(spark, tables_dir):
    want = brute.normalized_word_counts(brute.records(tables_dir, "text_records"))
    got = {r.word: r.word_count for r in messages.word_count_normalized(spark, tables_dir).collect()}
    assert got == dict(want)
    assert all(w == w.lower() and w for w in got)


def test_undecodable_records_match_reference_sql(spark, tables_dir):
    from helpers import duck, rows, same_multiset, sql_rows

    got = rows(messages.undecodable_records(spark, tables_dir))
    assert same_multiset(got, sql_rows(duck(tables_dir), messages.UNDECODABLE_RECORDS_SQL))


def test_undecodable_records_lists_invalid_payloads(spark, tables_dir):
    want = set()
    for table in ("text_records", "person_records"):
        for r in brute.records(tables_dir, table):
            if r["value"] is not None and brute.utf8(r["value"]) is None:
                want.add((r["topic"], r["partition"], r["offset"], len(r["value"])))
    got = {tuple(r) for r in messages.undecodable_records(spark, tables_dir).collect()}
    assert got == want


def test_word_count_golden_batches_and_restart(spark, tmp_path):
    # Messages as typed into a console producer; one file per micro-batch.
    batches = [
        ["test", "test 2", "test 3", "test 4", "test 5"],
        ["hello"],
        ["world", "hello", "india", "india", "is", "a", "asian", "country", "it's"],
        ["democratic"],
        ["America"],
        ["this"],
    ]
    expected_distinct = [5, 6, 13, 14, 15, 16]
    topic, tables, checkpoint = str(tmp_path / "topic"), str(tmp_path / "tables"), str(tmp_path / "checkpoint")
    from pyspark.sql import functions as F

    from tidewell.sources.topics import envelope_stream
    from tidewell.streaming import COMPLETE, read_snapshot, snapshots, start_stream, wait_until_done

    def land(i, texts):
        rows = [(None, t.encode(), "notes", 0, 100 * i + j, dt.datetime(2026, 3, 1), 0) for j, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
        df.coalesce(1).write.mode("append").parquet(topic)

    def run():
        counts = messages.word_counts(envelope_stream(spark, topic, max_files_per_trigger=1))
        return wait_until_done(start_stream(counts, COMPLETE, snapshots(tables), checkpoint, "available_now"))

    for i, texts in enumerate(batches[:5]):
        land(i, texts)
    run()
    land(5, batches[5])
    run()
    for batch_id, distinct in enumerate(expected_distinct):
        table = read_snapshot(spark, tables, batch_id)
        assert table.count() == distinct
        assert table.agg(F.sum("word_count")).first()[0] == [9, 10, 19, 20, 21, 22][batch_id]
    final = {r.word: r.word_count for r in read_snapshot(spark, tables, 5).collect()}
    assert final["test"] == 5 and final["hello"] == 2 and final["india"] == 2
    assert all(n == 1 for w, n in final.items() if w not in ("test", "hello", "india"))


def test_word_count_changes_rebuild_the_full_count(spark, tables_dir, tmp_path):
    from tidewell.streaming import last_batch_id, read_changes, wait_until_done

    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    query = wait_until_done(
        messages.start_word_count_changes(messages.text_stream(spark, tables_dir), changes, ck, "available_now")
    )
    got = {r.word: r.word_count for r in read_changes(spark, changes, ["word"], last_batch_id(query)).collect()}
    assert got == dict(brute.word_counts(brute.records(tables_dir, "text_records")))


TOP_WORDS_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tidewell.plans import messages
from tidewell.streaming import wait_until_done
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setLogLevel("ERROR")
wait_until_done(messages.start_top_words(messages.text_stream(spark, sys.argv[1]), 3, None, "available_now"))
spark.stop()
"""


def test_streamed_top_words_print_the_leaders(tables_dir):
    import os
    import subprocess
    import sys

    counts = brute.word_counts(brute.records(tables_dir, "text_records"))
    leader = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", TOP_WORDS_SCRIPT, tables_dir],
                          capture_output=True, text=True, env=env, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert f"|{leader[1]}" in done.stdout.replace(" ", "")


def test_normalized_words_use_the_unicode_default_case_mapping(spark):
    import datetime as dt

    # Made-up messages for the test.
    texts = ["ΣΑΣ Σ", "İstanbul ISTANBUL", "STRASSE Straße", "Café CAFÉ café", "\tTab\x0bVT\x0cFF\r\nEnd "]
    rows_in = [(None, t.encode(), "notes", 0, i, dt.datetime(2026, 3, 1), 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(
        rows_in, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    got = {r.word: r.word_count for r in messages.normalized_word_counts(df).collect()}
    assert got == dict(brute.normalized_word_counts(rows_in_dicts(rows_in)))


def rows_in_dicts(rows_in):
    return [{"value": r[1]} for r in rows_in]


@pytest.mark.parametrize(
    "job, sql",
    [
        (people.person_feed, people.PERSON_FEED_SQL),
        (people.person_feed_on_time, people.PERSON_FEED_ON_TIME_SQL),
        (people.person_feed_deduplicated, people.PERSON_FEED_DEDUPLICATED_SQL),
        (people.person_records_rejected, people.PERSON_RECORDS_REJECTED_SQL),
        (people.latest_person_profiles, people.LATEST_PERSON_PROFILES_SQL),
        (people.late_person_records, people.LATE_PERSON_RECORDS_SQL),
    ],
)
def test_person_jobs_match_reference_sql(spark, tables_dir, job, sql):
    from helpers import duck, rows, same_multiset, sql_rows

    assert same_multiset(rows(job(spark, tables_dir)), sql_rows(duck(tables_dir), sql))


def test_person_jobs_do_not_depend_on_ansi_mode(spark, tables_dir):
    from helpers import rows

    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append((
                Counter(rows(people.person_records_rejected(spark, tables_dir))),
                Counter(rows(people.person_feed_on_time(spark, tables_dir))),
                Counter(rows(people.late_person_records(spark, tables_dir))),
            ))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]


def test_feed_from_a_start_keeps_later_offsets_whatever_their_time(spark, tables_dir):
    new = rows(messages.message_feed_new(spark, tables_dir))
    text = {(r["partition"], r["offset"]): r["value"] for r in brute.records(tables_dir, "text_records")}
    assert new and same_multiset([r[:2] for r in new], sql_rows(duck(tables_dir), messages.MESSAGE_FEED_NEW_SQL))
    assert all(v == (None if text[p, o] is None else text[p, o].decode("utf-8", "replace")) for p, o, v in new)
    assert messages.message_feed_new(spark, tables_dir, "earliest").count() == len(text)
    assert messages.message_feed_new(spark, tables_dir, "latest").count() == 0
    future = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert messages.message_feed_new(spark, tables_dir, future).count() == 0


def test_stored_word_counts_are_running_counts(spark, tmp_path, capfd):
    for part in ([(0, 10, b"a b"), (1, 5, b"b")], [(0, 11, b"a"), (0, 13, None)], []):
        df = spark.createDataFrame(part, "partition int, offset long, value binary")
        df.write.mode("append").parquet(str(tmp_path / "in"))
        stream = envelope_stream(spark, str(tmp_path / "in"))
        wait_until_done(messages.start_word_count_tables(stream, str(tmp_path / "out"), str(tmp_path / "ck"), "available_now"))
    got = spark.read.parquet(str(tmp_path / "out")).select("batch_id", "word", "word_count").collect()
    assert sorted(map(tuple, got)) == [(0, "a", 1), (0, "b", 2), (1, "a", 2), (1, "b", 2), (2, "a", 2), (2, "b", 2)]
    assert "Batch: 2" in capfd.readouterr().out
