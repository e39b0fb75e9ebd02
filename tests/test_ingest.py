import pytest

from helpers import duck, rows, same_multiset, sql_rows
from tidewell.plans import ingest


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.drop_file_report, ingest.DROP_FILE_REPORT_SQL),
        (ingest.topic_partition_report, ingest.TOPIC_PARTITION_REPORT_SQL),
    ],
)
def test_reports_match_reference_sql(spark, tables_dir, job, sql):
    assert same_multiset(rows(job(spark, tables_dir)), sql_rows(duck(tables_dir), sql))


def test_file_report_counts_add_up(spark, tables_dir):
    for r in ingest.drop_file_report(spark, tables_dir).collect():
        assert r.records + r.blank == r.lines
        assert r.blank + r.short + r.long + r.bad_value <= r.lines
        assert r.first_file_name != r.file_name


def test_partition_report_on_made_up_records(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 10)
    rows_in = [
        (b"k", b"a", "t", 0, 0, base, 0),
        (b"k", b"a", "t", 0, 3, base, 0),                      # re-sent copy, after a gap
        (None, b"", "t", 0, 4, base - dt.timedelta(days=2), 0),  # late, empty payload
        (None, None, "t", 1, 7, base, 0),
        (None, b"\xff", "t", 1, 8, base, 0),                    # deliberately undecodable
    ]
    df = spark.createDataFrame(
        rows_in, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    got = sorted(tuple(r) for r in ingest.partition_report(df).collect())
    assert got == [("t", 0, 3, 0, 4, 2, 1, 1, 1, 1, 0), ("t", 1, 2, 7, 8, 0, 0, 0, 2, 1, 1)]
