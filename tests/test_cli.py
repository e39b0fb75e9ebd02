import os
import tempfile

from tidewell.cli import run
from tidewell.streaming import read_changes, read_snapshot


def land(folder, name, lines, second):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, ns=((1_700_000_000 + second) * 10**9,) * 2)


def test_totals_command_runs_a_job_to_the_end(spark):
    root = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    drop = os.path.join(root, "drop")
    for i in range(3):
        land(drop, f"f{i}.csv", [f"K,C,Cat{i % 2},m,{i + 1},2016,1"], i)
    run(["totals", drop, "--by", "category", "--checkpoint", f"{root}/ck", "--out", f"{root}/out",
         "--max-files", "2", "--once"], spark)
    got = sorted(tuple(r) for r in read_snapshot(spark, f"{root}/out").drop("batch_id").collect())
    assert got == [("Cat0", 4.0), ("Cat1", 2.0)]
    run(["totals", drop, "--by", "area", "--checkpoint", f"{root}/ck2", "--out", f"{root}/out2", "--update", "--once"], spark)
    assert [tuple(r) for r in read_changes(spark, f"{root}/out2", ["city_code"]).collect()] == [("K", 6.0, 3)]


def test_report_command_writes_a_table(spark, data_root):
    root = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    run(["report", "files", os.path.join(data_root, "sf0.001"), "--out", f"{root}/files"], spark)
    assert spark.read.parquet(f"{root}/files").count() > 0


def test_topic_commands_over_an_archive(spark, data_root, tmp_path):
    from collections import Counter

    from tidewell.plans import messages, people
    from tidewell.sources import tables

    source = os.path.join(data_root, "sf0.001")
    text_archive, person_archive = str(tmp_path / "notes"), str(tmp_path / "people")
    tables.text_records(spark, source).write.parquet(text_archive)
    tables.person_records(spark, source).write.parquet(person_archive)
    texts, persons = tables.text_records(spark, source), tables.person_records(spark, source)

    def go(job, archive, *extra):
        out, ck = str(tmp_path / job / "out"), str(tmp_path / job / "ck")
        run([job, "--archive", archive, "--checkpoint", ck, "--out", out, "--once", *extra], spark)
        return out

    assert spark.read.parquet(go("message-feed", text_archive)).count() == texts.count()
    assert spark.read.parquet(go("message-archive", text_archive)).count() == texts.count()
    got = {r.word: r.word_count for r in read_changes(spark, go("word-count", text_archive, "--update"), ["word"]).collect()}
    assert got == {r.word: r.word_count for r in messages.word_counts(texts).collect()}
    assert spark.read.parquet(go("undecodable", text_archive)).count() == messages.undecodable(texts).count()
    assert spark.read.parquet(go("person-feed", person_archive)).count() == persons.count()
    rejects = spark.read.parquet(go("person-quarantine", person_archive)).collect()
    assert Counter(r.reason for r in rejects) == Counter(r.reason for r in people.rejected_rows(persons).collect())
    profiles = people.read_profiles(spark, go("profiles", person_archive))
    assert profiles.count() == people.profiles_from_changes(people.latest_changes(persons)).count()


def test_archive_glob_picks_one_topic_from_a_shared_folder(spark, data_root, tmp_path):
    from tidewell.sources import tables

    folder = os.path.join(data_root, "sf0.001")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(["message-feed", "--archive", folder, "--glob", "text_records.parquet",
         "--checkpoint", ck, "--out", out, "--once"], spark)
    assert spark.read.parquet(out).count() == tables.text_records(spark, folder).count()
