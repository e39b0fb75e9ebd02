"""Console forms of the jobs, run in a child process whose output can be read."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tidewell.plans import crime, messages, people
from tidewell.streaming import wait_until_done
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
drop, topics = sys.argv[1], sys.argv[2]
jobs = {
    "feed": lambda: crime.start_feed(spark, drop, None, None, 2, "available_now", console=True),
    "totals": lambda: crime.start_totals(spark, drop, lambda r: crime.category_totals(r, "2016"), None, None,
                                         2, "available_now", console_rows=30),
    "messages": lambda: messages.start_message_feed(messages.text_stream(spark, topics), None, "available_now"),
    "words": lambda: messages.start_word_count(messages.text_stream(spark, topics), None, "available_now"),
    "persons": lambda: people.start_person_feed(people.person_stream(spark, topics), None, "available_now"),
}
for name, start in jobs.items():
    print(f"=== {name}", flush=True)
    wait_until_done(start())
spark.stop()
"""


def run_console_jobs(drop, topics):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT, drop, topics],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    sections, current = {}, None
    for line in done.stdout.splitlines():
        if line.startswith("=== "):
            current = line[4:]
            sections[current] = []
        elif current:
            sections[current].append(line)
    return {k: "\n".join(v) for k, v in sections.items()}


def test_console_forms_show_the_configured_rows_and_truncation(data_root):
    drop = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    district = "District" * 4
    # Made-up extract rows for the test.
    with open(os.path.join(drop, "a.csv"), "w", encoding="utf-8") as f:
        f.write("".join(f"K{i},{district},Cat{i % 40},m,{i},2016,1\n" for i in range(45)))
    out = run_console_jobs(drop, os.path.join(data_root, "sf0.001"))

    assert district in out["feed"] and "only showing top 10 rows" in out["feed"]
    assert "Cat" in out["totals"] and "only showing top 30 rows" in out["totals"]
    assert "Batch: 0" in out["messages"] and "only showing top 20 rows" in out["messages"]
    assert "...|" in out["messages"].replace(" ", "")
    assert "word_count" in out["words"] and "only showing top 20 rows" in out["words"]
    assert "firstName" in out["persons"] and "only showing top 30 rows" in out["persons"]
