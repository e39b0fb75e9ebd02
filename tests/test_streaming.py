import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows, same_multiset
from tidewell.plans import crime, people
from tidewell.sources import kafka_stream
from tidewell.sources.topics import envelope_stream
from tidewell.streaming import (
    APPEND,
    UPDATE,
    last_batch_id,
    read_changes,
    read_snapshot,
    start_stream,
    wait_until_done,
)


def scratch():
    return tempfile.mkdtemp(prefix="work-", dir="/tmp")


def land(folder, name, lines, second):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write("".join(line + "\n" for line in lines).encode("utf-8"))
    stamp = (1_700_000_000 + second) * 10**9
    os.utime(path, ns=(stamp, stamp))


def test_csv_stream_reads_a_uri(spark):
    folder = os.path.join(scratch(), "drop")
    land(folder, "a.csv", ["K,C,Cat,m,4,2016,1"], 0)
    work = scratch()
    got = rows(crime.run_totals(spark, "file://" + folder, crime.category_year_totals, work))
    assert got == [("2016", "Cat", 4.0)]


def test_watermarked_person_feed_still_emits_late_rows(spark):
    topic, work = os.path.join(scratch(), "topic"), scratch()
    # Made-up person payloads for the test.
    for i, day in enumerate([10, 10, 1, 20]):
        payload = ('{"firstName": "P%d", "lastName": "L", "birthDate": "1990-01-01T00:00:00.000+0000"}' % i).encode()
        df = spark.createDataFrame(
            [(None, payload, "people.profile", 0, i, dt.datetime(2026, 1, day), 0)],
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
        )
        df.coalesce(1).write.mode("append").parquet(topic)
    feed = people.person_feed_rows(envelope_stream(spark, topic, max_files_per_trigger=1))
    query = wait_until_done(start_stream(feed, APPEND, "parquet", f"{work}/ck", "available_now", path=f"{work}/rows"))
    assert sorted(r.firstName for r in spark.read.parquet(f"{work}/rows").collect()) == ["P0", "P1", "P2", "P3"]
    assert query.lastProgress["eventTime"]["watermark"] > "2026-01-01"


def test_update_mode_changes_rebuild_the_complete_table(spark):
    folder = os.path.join(scratch(), "drop")
    for i in range(6):
        land(folder, f"f{i}.csv", [f"K{j},C{j % 4},Cat{j % 3},m,{j - 5},{2015 + j % 2},1" for j in range(i, i + 7)], i)
    complete = rows(crime.run_totals(spark, folder, crime.city_category_year, scratch(), 2))
    work = scratch()
    query = crime.start_totals(
        spark, folder, crime.city_category_year, f"{work}/changes", f"{work}/ck", 2, "available_now", mode=UPDATE
    )
    wait_until_done(query)
    changed = rows(read_changes(spark, f"{work}/changes", ["city", "major_category", "year"], last_batch_id(query)))
    assert same_multiset(changed, complete)
    assert same_multiset(rows(read_changes(spark, f"{work}/changes", ["city", "major_category", "year"])), complete)
    per_batch = spark.read.parquet(f"{work}/changes/changes").groupBy("batch_id").count().collect()
    assert len(per_batch) == 3


def test_totals_do_not_depend_on_ansi_mode(spark):
    folder = os.path.join(scratch(), "drop")
    # Made-up extract lines with deliberately malformed counts.
    land(folder, "a.csv", ["K,C,Cat,m,x,2016,1", "K,C,Cat,m, 3,2016,1", "K,C,Dog,m,n/a,2016,1", "K,C,Cat,m,1e1,2016,1"], 0)
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        results.append(rows(crime.run_totals(spark, folder, lambda r: crime.category_totals(r, "2016"), scratch(),
                                             order=crime.category_order())))
    spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1] == [("Cat", 13.0), ("Dog", None)]


class RecordingReader:
    """Stands in for a session and its stream reader; keeps the options it is given."""

    def __init__(self):
        self.readStream, self.options = self, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.options


def test_kafka_stream_sets_the_subscription_options():
    # Made-up broker and topic names for the test.
    plain = {"format": "kafka", "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092", "subscribe": "notes.lines",
             "startingOffsets": "earliest"}
    servers = ["broker-1:9092", "broker-2:9092"]
    assert kafka_stream(RecordingReader(), servers, "notes.lines") == plain
    got = kafka_stream(RecordingReader(), ",".join(servers), "notes.lines", "latest", 1000, 16, failOnDataLoss="false")
    assert got == plain | {"startingOffsets": "latest", "maxOffsetsPerTrigger": 1000, "minPartitions": 16,
                           "failOnDataLoss": "false"}
    instant = dt.datetime(2026, 3, 15, 1, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    since = kafka_stream(RecordingReader(), servers, "notes.lines", instant)
    assert since["startingTimestamp"] == "1773532800000" and "startingOffsets" not in since


def test_restarted_feed_reads_each_file_once(spark):
    folder, work = os.path.join(scratch(), "drop"), scratch()
    for i in range(3):
        land(folder, f"f{i}.csv", [f"K,C{i},Cat,m,{i},2016,1"], i)

    def run():
        return wait_until_done(crime.start_feed(spark, folder, f"{work}/rows", f"{work}/ck", 2, "available_now"))

    run()
    run()
    for i in range(3, 5):
        land(folder, f"f{i}.csv", [f"K,C{i},Cat,m,{i},2016,1", f"K,C{i},Cat,m,{i},2016,1"], i)
    run()
    got = sorted(r.city for r in crime.read_feed(spark, f"{work}/rows").collect())
    assert got == ["C0", "C1", "C2", "C3", "C3", "C4", "C4"]


def test_snapshot_reader_finds_the_last_batch(spark):
    folder = os.path.join(scratch(), "drop")
    for i in range(3):
        land(folder, f"f{i}.csv", [f"K,C,Cat,m,{i + 1},2016,1"], i)
    work = scratch()
    query = crime.start_totals(spark, folder, crime.category_year_totals, f"{work}/t", f"{work}/ck", 1, "available_now")
    wait_until_done(query)
    assert read_snapshot(spark, f"{work}/t").select(F.col("convictions")).first()[0] == 6.0


def test_jobs_over_an_empty_drop_directory_give_empty_results(spark):
    folder = os.path.join(scratch(), "drop")
    os.makedirs(folder)
    totals = crime.run_totals(spark, folder, lambda r: crime.category_totals(r, "2016", ranked=False), scratch())
    assert totals.columns == ["major_category", "convictions"] and totals.count() == 0
    assert crime.run_ranked_batches(spark, folder, scratch()).count() == 0
    assert crime.run_file_batches(spark, folder, scratch()).count() == 0
    work = scratch()
    wait_until_done(crime.start_feed(spark, folder, f"{work}/rows", f"{work}/ck", 2, "available_now"))
    assert crime.read_feed(spark, f"{work}/rows").count() == 0


def test_profile_merge_survives_a_restart(spark, tmp_path):
    topic, changes, ck = str(tmp_path / "topic"), str(tmp_path / "changes"), str(tmp_path / "ck")
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    when = dt.datetime(2026, 3, 1)
    # Made-up person records for the test.
    first = [(b"person-1", b'{"firstName": "A", "lastName": "B"}', "p", 0, 1, when, 0),
             (b"person-2", b'{"firstName": "C", "lastName": "D"}', "p", 0, 2, when, 0)]
    second = [(b"person-1", None, "p", 0, 3, when, 0),
              (b"person-2", b'{"firstName": "E", "lastName": "F"}', "p", 1, 1, when, 0),
              (b"person-3", b'{"firstName": "G", "lastName": "H"}', "p", 0, 4, when, 0)]

    def run():
        return wait_until_done(people.start_profile_merge(envelope_stream(spark, topic), changes, ck, "available_now"))

    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(topic)
    run()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(topic)
    run()
    run()
    got = sorted((r.key, r.partition, r.offset, r.firstName) for r in people.read_profiles(spark, changes).collect())
    assert got == [("person-2", 1, 1, "E"), ("person-3", 0, 4, "G")]


def test_shuffle_partitions_apply_to_the_query_and_leave_the_session_alone(spark):
    folder = os.path.join(scratch(), "drop")
    for i in range(3):
        land(folder, f"f{i}.csv", [f"K,C,Cat{i},m,{i},2016,1"], i)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    work = scratch()
    query = crime.start_totals(spark, folder, crime.category_year_totals, f"{work}/t", f"{work}/ck", 1,
                               "available_now", shuffle_partitions=1)
    wait_until_done(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state_ops = query.lastProgress["stateOperators"]
    assert state_ops and state_ops[0]["numShufflePartitions"] == 1
    assert read_snapshot(spark, f"{work}/t").count() == 3


def test_a_failed_batch_is_replayed_exactly_after_restart(spark):
    folder, work = os.path.join(scratch(), "drop"), scratch()
    for i in range(4):
        land(folder, f"f{i}.csv", [f"K,C,Cat{i % 2},m,{i + 1},2016,1"], i)
    failed = {"done": False}

    def fail_once(table):
        # Made-up failure for the test: the second batch's write fails the first time.
        if table.agg(F.sum("convictions")).first()[0] == 10.0 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("lost the batch write")
        return table

    def run(transform=None):
        query = crime.start_totals(spark, folder, lambda r: crime.category_totals(r, "2016", ranked=False),
                                   f"{work}/t", f"{work}/ck", 2, "available_now", transform=transform)
        return wait_until_done(query)

    with pytest.raises(Exception):
        run(fail_once)
    assert failed["done"]
    second = run()
    assert second.recentProgress[0]["batchId"] == 1
    final = read_snapshot(spark, f"{work}/t", 1).orderBy(*crime.category_order())
    assert [tuple(r) for r in final.drop("batch_id").collect()] == [("Cat1", 6.0), ("Cat0", 4.0)]


def test_progress_summary_reports_batches_rows_and_state(spark):
    from tidewell.streaming import progress_summary

    folder = os.path.join(scratch(), "drop")
    for i in range(3):
        land(folder, f"f{i}.csv", [f"K,C{j},Cat,m,1,2016,1" for j in range(i + 2)], i)
    work = scratch()
    query = wait_until_done(crime.start_totals(spark, folder, lambda r: crime.city_totals(r, "2016", ranked=False),
                                               f"{work}/t", f"{work}/ck", 1, "available_now"))
    summary = progress_summary(query)
    assert summary["batches"] == 3 and summary["input_rows"] == 9 and summary["state_rows"] == 4


@pytest.mark.parametrize("every", [1, 2, 3])
def test_change_log_compaction_keeps_the_newest_row_of_every_key(spark, tmp_path, every):
    from tidewell.streaming import change_log

    folder = str(tmp_path / "log")
    write = change_log(folder, ["k"], compact_every=every)
    # Made-up change batches for the test: a key changes, another appears, one changes back.
    batches = [[("a", 1.0), ("b", None)], [("a", 2.0)], [("c", 5.0), ("b", 3.0)], [], [("a", 1.0)]]
    for batch_id, rows_in in enumerate(batches):
        write(spark.createDataFrame(rows_in, "k string, v double"), batch_id)
    want = {("a", 1.0), ("b", 3.0), ("c", 5.0)}
    assert {tuple(r) for r in read_changes(spark, folder, ["k"], 4, compact_every=every).collect()} == want
    assert {tuple(r) for r in read_changes(spark, folder, ["k"], compact_every=every).collect()} == want
    assert {tuple(r) for r in read_changes(spark, folder, ["k"], 1, compact_every=every).collect()} == {("a", 2.0), ("b", None)}


def test_an_idle_restart_reports_no_batch_and_reads_still_work(spark, tmp_path):
    topic, changes, ck = str(tmp_path / "topic"), str(tmp_path / "changes"), str(tmp_path / "ck")
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    # A made-up person record for the test.
    row = (b"person-1", b'{"firstName": "A", "lastName": "B"}', "p", 0, 1, dt.datetime(2026, 3, 1), 0)
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(topic)

    def run():
        return wait_until_done(people.start_profile_merge(envelope_stream(spark, topic), changes, ck, "available_now"))

    assert last_batch_id(run()) == 0
    idle = run()
    assert last_batch_id(idle) is None
    assert [r.key for r in people.read_profiles(spark, changes, last_batch_id(idle)).collect()] == ["person-1"]
    assert [r.key for r in people.read_profiles(spark, changes, 1).collect()] == ["person-1"]


def test_logs_on_a_local_disk_are_renamed_by_plain_calls(spark):
    from tidewell.streaming.sinks import FILE_MANAGER, _log_settings

    assert FILE_MANAGER in _log_settings(spark, "/tmp/ck") and FILE_MANAGER in _log_settings(spark, "file:///tmp/ck")
    assert _log_settings(spark, "s3a://bucket/ck") == _log_settings(spark, "hdfs://host/ck") == _log_settings(spark, None) == {}
    folder, work = f"{scratch()}/drop", scratch()
    land(folder, "a.csv", ["K,C,Cat,m,4,2016,1"], 0)
    wait_until_done(crime.start_feed(spark, folder, f"{work}/rows", f"{work}/ck", 2, "available_now"))
    assert spark.conf.get(FILE_MANAGER, None) is None


def test_a_query_has_opened_its_sources_when_it_is_returned(spark):
    folder, work = f"{scratch()}/drop", scratch()
    land(folder, "a.csv", ["K,C,Cat,m,4,2016,1"], 0)
    query = crime.start_feed(spark, folder, f"{work}/rows", f"{work}/ck", 2, "available_now")
    assert not query.status["message"].startswith("Initializing")
    wait_until_done(query)


def test_a_batch_is_shown_while_it_is_written():
    import threading

    from tidewell.streaming import shown

    calls, printing = [], threading.Event()

    class Batch:
        """Stands in for a batch; notes that it is being printed."""

        def show(self, rows, truncate):
            calls.append((rows, truncate))
            printing.set()

    store = shown(lambda batch, batch_id: calls.append(printing.wait(20)), 10)
    for batch_id in range(2):
        printing.clear()
        store(Batch(), batch_id)
    assert calls == [(10, False), True] * 2

    def lose(batch, batch_id):
        raise RuntimeError("lost the batch write")  # made-up failure for the test

    with pytest.raises(RuntimeError, match="lost the batch write"):
        shown(lose, 10)(Batch(), 0)


def test_the_feed_tables_hold_every_record_and_are_shown(spark, capsys):
    folder, work = f"{scratch()}/drop", scratch()
    for i in range(3):
        land(folder, f"f{i}.csv", [f"K,C{i},Cat,m,{j},2016,1" for j in range(12)], i)
    wait_until_done(crime.start_feed_tables(spark, folder, f"{work}/rows", f"{work}/ck", 2, "available_now"))
    got = spark.read.parquet(f"{work}/rows").groupBy("batch_id", "city").count().collect()
    assert sorted(tuple(r) for r in got) == [(0, "C0", 12), (0, "C1", 12), (1, "C2", 12)]
    printed = capsys.readouterr().out
    assert printed.index("Batch: 0") < printed.index("Batch: 1") and printed.count("only showing top 10 rows") == 2


def test_listing_file_batches_takes_one_job_a_batch(spark, monkeypatch):
    folder, queries = f"{scratch()}/drop", []
    for i, name in enumerate(["a+b.csv", "c d%20.csv", "empty.csv", "é.csv"]):
        land(folder, name, ["K,C,Cat,m,1,2016,1"] * i if name != "empty.csv" else [], i)

    def wait(query):
        queries.append(query)
        return wait_until_done(query)

    monkeypatch.setattr(crime, "wait_until_done", wait)
    got = sorted(tuple(r) for r in crime.run_file_batches(spark, folder, scratch(), 2).collect())
    assert got == [("a+b.csv", 0, 0), ("c d%20.csv", 0, 1), ("empty.csv", 1, 0), ("é.csv", 1, 3)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(queries[0].runId))) == 2


def test_state_on_a_local_disk_has_one_checksum_a_file(spark):
    from tidewell.streaming.sinks import STATE_CHECKSUMS

    folder, work = f"{scratch()}/drop", scratch()
    land(folder, "a.csv", ["K,C,Cat,m,4,2016,1"], 0)
    crime.run_totals(spark, folder, crime.category_year_totals, work, shuffle_partitions=1)
    names = {name for _, _, files in os.walk(f"{work}/checkpoint/state") for name in files}
    assert "1.delta" in names and ".1.delta.crc" in names and "1.delta.crc" not in names
    assert spark.conf.get(STATE_CHECKSUMS, None) is None
