import os
import tempfile

import pytest

from helpers import duck, rows, same_multiset, sql_rows
from tidewell.plans import crime
from tidewell.sources import tables
from tidewell.streaming import last_batch_id, read_snapshot, wait_until_done

CATEGORIES_GOLDEN = [
    ("Theft and Handling", [50.0, 81.0, 132.0, 163.0]),
    ("Violence Against the Person", [44.0, 63.0, 93.0, 134.0]),
    ("Burglary", [4.0, 26.0, 35.0, 43.0]),
    ("Criminal Damage", [9.0, 19.0, 27.0, 34.0]),
    ("Other Notifiable Offences", [4.0, 9.0, 12.0, 17.0]),
    ("Drugs", [2.0, 6.0, 8.0, 14.0]),
    ("Robbery", [1.0, 2.0, 2.0, 10.0]),
    ("Fraud or Forgery", [0.0, 0.0, 0.0, 0.0]),
    ("Sexual Offences", [0.0, 0.0, 0.0, 0.0]),
]


def drop_dir():
    return tempfile.mkdtemp(prefix="drop-", dir="/tmp")


def land(folder, name, lines, second):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        for line in lines:
            f.write(line.encode("utf-8") + b"\n")
    stamp = (1_700_000_000 + second) * 10**9
    os.utime(path, ns=(stamp, stamp))


def work_dir():
    return tempfile.mkdtemp(prefix="work-", dir="/tmp")


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (crime.crime_records, crime.CRIME_RECORDS_SQL, False),
        (crime.crime_lines_rejected, crime.CRIME_LINES_REJECTED_SQL, False),
        (crime.repeated_drop_files, crime.REPEATED_DROP_FILES_SQL, False),
        (crime.clean_category_totals, crime.CLEAN_CATEGORY_TOTALS_SQL, True),
    ],
)
def test_table_jobs_match_reference_sql(spark, tables_dir, job, sql, ordered):
    got = rows(job(spark, tables_dir))
    want = sql_rows(duck(tables_dir), sql)
    assert got == want if ordered else same_multiset(got, want)


def test_rejected_and_accepted_lines_partition_the_input(spark, tables_dir):
    lines = tables.named_lines(tables.drop_files(spark, tables_dir), tables.crime_lines(spark, tables_dir))
    reasons = crime.with_reject_reason(lines)
    assert reasons.count() == lines.count()
    assert set(r.reason for r in reasons.select("reason").distinct().collect()) <= {
        None, "blank", "short", "long", "bad_value"}


def test_category_totals_by_batch_reproduce_the_captured_tables(spark):
    # Made-up extract rows whose running totals give the captured per-batch tables.
    folder = drop_dir()
    for batch in range(4):
        lines = []
        for name, totals in CATEGORIES_GOLDEN:
            step = totals[batch] - (totals[batch - 1] if batch else 0.0)
            quoted = f'"{name}"' if batch % 2 else name
            lines.append(f"E1,Camden,{quoted},Minor,{int(step)},2016,{batch + 1}")
            lines.append(f"E1,Camden,{name},Minor,7,2015,{batch + 1}")
        land(folder, f"part_{batch}.csv", lines, batch)
    got = crime.run_ranked_batches(spark, folder, work_dir(), year="2016", max_files_per_trigger=1)
    table = {(r.batch_id, r.major_category): (r.convictions, r.rank) for r in got.collect()}
    for batch in range(4):
        expected = sorted(CATEGORIES_GOLDEN, key=lambda c: (-c[1][batch], c[0]))
        for rank, (name, totals) in enumerate(expected, start=1):
            assert table[(batch, name)] == (totals[batch], rank)
    assert len(table) == 4 * len(CATEGORIES_GOLDEN)


def test_files_are_admitted_two_per_batch_oldest_first(spark):
    folder = drop_dir()
    names = ["e.csv", "d (1).csv", "c+x.csv", "b.csv", "a.csv"]
    for i, name in enumerate(names):
        land(folder, name, [f"K{i},C,M,m,{i},2016,1", ""], i)
    land(folder, "g.csv", ["", " \t"], 5)
    land(folder, "empty.csv", [], 6)
    got = {r.file_name: (r.batch_id, r.records) for r in crime.run_file_batches(spark, folder, work_dir(), 2).collect()}
    assert got == {**{name: (i // 2, 1) for i, name in enumerate(names)}, "g.csv": (2, 0), "empty.csv": (3, 0)}


def test_totals_survive_a_restart_and_batch_ids_continue(spark):
    folder, work = drop_dir(), work_dir()
    for i in range(2):
        land(folder, f"f{i}.csv", [f"K,C,Cat{i % 2},m,{i + 1},2016,1"], i)

    def run():
        query = crime.start_totals(
            spark, folder, lambda r: crime.category_totals(r, "2016"),
            f"{work}/tables", f"{work}/checkpoint", 1, "available_now")
        return wait_until_done(query)

    first = run()
    for i in range(2, 5):
        land(folder, f"f{i}.csv", [f"K,C,Cat{i % 2},m,{i + 1},2016,1"], i)
    second = run()
    assert last_batch_id(first) == 1 and last_batch_id(second) == 4
    final = read_snapshot(spark, f"{work}/tables", 4).orderBy(*crime.category_order())
    assert [(r.major_category, r.convictions) for r in final.collect()] == [("Cat0", 9.0), ("Cat1", 6.0)]


def test_final_totals_do_not_depend_on_batching(spark):
    folder = drop_dir()
    for i in range(5):
        land(folder, f"f{i}.csv", [f"K{j},C{j % 3},Cat{j % 4},m,{j},{2015 + j % 2},1" for j in range(i, i + 9)], i)
    one = rows(crime.run_totals(spark, folder, crime.category_year_totals, work_dir()))
    many = rows(crime.run_totals(spark, folder, crime.category_year_totals, work_dir(), 1))
    assert same_multiset(one, many)


def test_ranking_small_totals_computes_each_batch_once(spark, tmp_path, monkeypatch):
    drop, started = tmp_path / "drop", []
    drop.mkdir()
    (drop / "a.csv").write_text("".join(f"K,C,Cat{n},m,{n % 7},2016,1\n" for n in range(40)))
    start = crime.start_stream
    monkeypatch.setattr(crime, "start_stream", lambda *a, **b: started.append(start(*a, **b)) or started[-1])
    crime.run_totals(
        spark, str(drop), lambda r: crime.category_totals(r, ranked=False), str(tmp_path / "work"), 2,
        crime.category_order(), crime.SMALL_TABLE_PARTITIONS,
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(started[0].runId))) == 1
    stored = spark.read.parquet(str(tmp_path / "work/tables/batch_id=0")).collect()
    assert [tuple(r) for r in stored] == sorted(map(tuple, stored), key=lambda r: (-r[1], r[0])) and len(stored) == 40
