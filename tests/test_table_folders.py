"""Tables may be landed as one Parquet file or as a folder of part files; streams read both."""

import pytest

from helpers import rows, same_multiset
from tidewell.plans import crime, messages, people


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The same small made-up tables twice: a file for each table, and a folder of files for each."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    records = pa.schema({
        "key": pa.binary(), "value": pa.binary(), "topic": pa.string(), "partition": pa.int32(), "offset": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"), "timestampType": pa.int32(),
    })

    def topic(name, values):
        return pa.Table.from_pylist([
            {"key": b"k%d" % i, "value": v, "topic": name, "partition": 0, "offset": i, "timestamp": at, "timestampType": 0}
            for i, v in enumerate(values)
        ], records)

    tables = {
        "drop_files": pa.table({"file_id": [1, 2], "file_name": ["a.csv", "b.csv"], "modified_at": [at, at]}),
        "crime_lines": pa.table({
            "file_id": [1, 1, 2], "line_no": pa.array([1, 2, 1], pa.int32()),
            "line": ["K1,Ashmere,Arson,Arson,2,2016,7", "K1,Ashmere,Arson,Arson,x,2016,7", "K1,Ashmere"],
        }),
        "text_records": topic("notes.lines", [b"one two", b"\xff", b"two"]),
        "person_records": topic("people.profile", [
            b'{"firstName": "A", "lastName": "B", "birthDate": "1984-10-26T03:52:14.449+0000"}', b"{bad", b"\xfe",
        ]),
    }
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    for name, table in tables.items():
        pq.write_table(table, files / f"{name}.parquet")
        (folders / f"{name}.parquet").mkdir()
        for i in range(table.num_rows):
            pq.write_table(table.slice(i, 1), folders / f"{name}.parquet" / f"part-{i}.parquet")
    return str(files), str(folders)


def same_rows(spark, landed, job, count):
    one, many = (rows(job(spark, folder)) for folder in landed)
    assert len(one) == count
    assert same_multiset(many, one)


def test_rejected_lines(spark, landed):
    same_rows(spark, landed, crime.crime_lines_rejected, 2)


def test_person_topic(spark, landed):
    same_rows(spark, landed, people.latest_person_profiles, 3)
    same_rows(spark, landed, people.person_feed, 3)


def test_rejected_person_records(spark, landed):
    same_rows(spark, landed, people.person_records_rejected, 2)


def test_a_topic_without_records_has_no_rejected_ones(spark, tmp_path):
    (tmp_path / "person_records.parquet").mkdir()
    assert people.person_records_rejected(spark, str(tmp_path)).count() == 0


def test_text_topic(spark, landed):
    same_rows(spark, landed, messages.undecodable_records, 2)
    same_rows(spark, landed, messages.message_feed, 3)
    same_rows(spark, landed, messages.word_count, 3)
