"""Plan shape: every job stays inside the JVM, and filters reach the scans."""

import pytest

from helpers import plan_text

from tidewell.plans import crime, ingest, messages, people
from tidewell.sources import tables

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plans(spark, folder):
    files, lines = tables.drop_files(spark, folder), tables.crime_lines(spark, folder)
    named = tables.named_lines(files, lines)
    text, persons = tables.text_records(spark, folder), tables.person_records(spark, folder)
    return {
        "records": crime.records_from_lines(named),
        "rejected": crime.rejected_lines(named),
        "resent": crime.repeated_files(files, lines),
        "clean": crime.conviction_totals(crime.clean_records(files, lines), ["major_category"], "2016"),
        "words": messages.word_counts(text),
        "top_words": messages.ranked_words(text),
        "normalized": messages.normalized_word_counts(text),
        "undecodable": messages.undecodable(text),
        "persons": people.person_rows(persons),
        "on_time": people.on_time_rows(persons),
        "late": people.late_rows(persons),
        "deduplicated": people.deduplicated_rows(persons),
        "person_rejects": people.rejected_rows(persons),
        "profiles": people.profiles_from_changes(people.latest_changes(persons)),
        "file_report": ingest.file_report(files, lines),
        "partition_report": ingest.partition_report(text),
    }


def test_no_job_runs_python(spark, data_root):
    for name, df in plans(spark, f"{data_root}/sf0.001").items():
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("column", ["key", "value"])
def test_scans_read_only_the_columns_they_need(spark, data_root, column):
    persons = tables.person_records(spark, f"{data_root}/sf0.001")
    plan = plan_text(people.late_rows(persons))
    assert "ReadSchema: struct<partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert f"{column}:binary" not in plan
