"""Command line: start a tidewell job on a SparkSession (``python -m tidewell JOB ...``).

Run it under ``spark-submit`` on a cluster, which supplies the master and packages.
Streaming jobs run until stopped, or with ``--once`` process what is there and stop.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewell.plans import clean, crime, ingest, messages, people
from tidewell.sources import EARLIEST, LATEST, envelope_stream, envelope_table, kafka_stream, records_since, tables
from tidewell.streaming import APPEND, COMPLETE, UPDATE, change_log, snapshots, start_stream

TOTALS = {
    "category": lambda year: (lambda r: crime.category_totals(r, year, ranked=False)),
    "city": lambda year: (lambda r: crime.city_totals(r, year, ranked=False)),
    "minor-category": lambda year: (lambda r: crime.minor_category_totals(r, year, ranked=False)),
    "category-year": lambda year: crime.category_year_totals,
    "month": lambda year: crime.month_totals,
    "area": lambda year: crime.area_totals,
    "city-category-year": lambda year: crime.city_category_year,
}
CONSOLE_TOTALS = {"category": lambda year: (lambda r: crime.category_totals(r, year))}


def _topic(spark: SparkSession, args) -> DataFrame:
    if args.archive:
        records = envelope_stream(spark, args.archive, file_glob=args.glob, max_files_per_trigger=args.max_files)
        return records_since(records, envelope_table(spark, args.archive), args.start)
    return kafka_stream(spark, args.brokers, args.topic, args.start, max_offsets_per_trigger=args.max_offsets)


def _start(text: str) -> str | dt.datetime:
    """``earliest``, ``latest`` or an instant such as ``2026-03-15T00:00:00Z`` (UTC unless it names an offset)."""
    if text in (EARLIEST, LATEST):
        return text
    instant = dt.datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)


def _trigger(args):
    return "available_now" if args.once else None


def _output(df: DataFrame, args, mode: str, console_rows: int = 20, truncate: bool = True, keys=None):
    if args.console:
        return start_stream(df, mode, "console", args.checkpoint, _trigger(args), num_rows=console_rows, truncate=truncate)
    if mode == APPEND:
        return start_stream(df, mode, "parquet", args.checkpoint, _trigger(args), path=args.out)
    if mode == UPDATE:
        return start_stream(df, mode, change_log(args.out, keys), args.checkpoint, _trigger(args))
    return start_stream(df, mode, snapshots(args.out), args.checkpoint, _trigger(args))


def run(argv: list[str] | None = None, spark: SparkSession | None = None):
    """Parse ``argv`` and run the job it names; streaming jobs block until they stop.

    Returns the started query (``None`` for reports). ``spark`` defaults to the active
    or a new session.
    """
    parser = argparse.ArgumentParser(prog="tidewell", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    def streaming(name, help_text, topic=False):
        p = jobs.add_parser(name, help=help_text)
        if topic:
            src = p.add_mutually_exclusive_group(required=True)
            src.add_argument("--archive", help="folder of Parquet files in the topic envelope")
            src.add_argument("--brokers", help="Kafka bootstrap servers, host:port[,host:port]")
            p.add_argument("--glob", help="with --archive: only files whose name matches, e.g. notes-*.parquet")
            p.add_argument("--topic", help="Kafka topic name")
            p.add_argument("--start", type=_start, default=EARLIEST,
                           help="earliest (default), latest for new records only, or an instant, on the first start")
            p.add_argument("--max-offsets", type=int, help="records per micro-batch (Kafka)")
        else:
            p.add_argument("drop_dir", help="drop directory of CSV extracts (path or URI)")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder, one per job")
        out = p.add_mutually_exclusive_group(required=True)
        out.add_argument("--out", help="output folder")
        out.add_argument("--console", action="store_true", help="print each batch")
        p.add_argument("--max-files", type=int, help="new files per micro-batch")
        p.add_argument("--once", action="store_true", help="process what is there, then stop")
        return p

    p = streaming("totals", "running conviction totals over a drop directory")
    p.add_argument("--by", required=True, choices=sorted(TOTALS), help="what to total by")
    p.add_argument("--year", default=crime.DEFAULT_YEAR)
    p.add_argument("--update", action="store_true", help="write only changed keys per batch")
    streaming("conviction-feed", "each crime record's city, year, month and count")
    p = jobs.add_parser("clean-totals", help="category totals without re-sent files or rejected lines")
    p.add_argument("landed_dir", help="folder of landed line files (one Parquet file per drop file)")
    p.add_argument("--work", required=True, help="folder for tables, quarantine and fingerprints")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder")
    p.add_argument("--year", default=crime.DEFAULT_YEAR)
    p.add_argument("--max-files", type=int, help="new files per micro-batch")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    streaming("message-feed", "text topic payloads as text", topic=True)
    streaming("message-archive", "text topic records with envelope ids, landed once each", topic=True)
    p = streaming("word-count", "running word count of the text topic", topic=True)
    p.add_argument("--update", action="store_true", help="write only changed words per batch")
    streaming("person-feed", "typed person rows from the person topic", topic=True)
    streaming("profiles", "current profile per person key", topic=True)
    streaming("person-quarantine", "incomplete person records with the reason", topic=True)
    streaming("undecodable", "records whose payload is not valid UTF-8", topic=True)
    p = jobs.add_parser("report", help="ingest reports over landed tables")
    p.add_argument("which", choices=["files", "partitions", "rejected-lines", "resent-files", "clean-totals"])
    p.add_argument("tables_dir", help="folder holding the landed tables")
    p.add_argument("--out", required=True, help="new output folder (Parquet); must not exist")
    p.add_argument("--year", default=crime.DEFAULT_YEAR)

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tidewell-{args.job}").getOrCreate()

    if args.job == "report":
        table = {
            "files": lambda: ingest.drop_file_report(spark, args.tables_dir),
            "partitions": lambda: ingest.topic_partition_report(spark, args.tables_dir),
            "rejected-lines": lambda: crime.rejected_lines_of(
                tables.drop_files(spark, args.tables_dir), tables.crime_lines(spark, args.tables_dir)),
            "resent-files": lambda: crime.repeated_drop_files(spark, args.tables_dir),
            "clean-totals": lambda: crime.clean_category_totals(spark, args.tables_dir, args.year),
        }[args.which]()
        table.write.mode("errorifexists").parquet(args.out)
        return None

    if args.job == "totals":
        pick = CONSOLE_TOTALS.get(args.by, TOTALS[args.by]) if args.console else TOTALS[args.by]
        query = crime.start_totals(
            spark, args.drop_dir, pick(args.year), args.out, args.checkpoint, args.max_files,
            _trigger(args), console_rows=30 if args.console else None,
            mode=UPDATE if args.update else COMPLETE,
        )
    elif args.job == "clean-totals":
        stream = clean.landed_line_stream(spark, args.landed_dir, args.max_files)
        query = clean.start_clean_totals(stream, args.landed_dir, args.work, args.checkpoint, args.year, _trigger(args))
    elif args.job == "conviction-feed":
        query = crime.start_feed(spark, args.drop_dir, args.out, args.checkpoint,
                                 args.max_files or 2, _trigger(args), console=args.console)
    elif args.job == "message-feed":
        query = _output(messages.message_values(_topic(spark, args)), args, APPEND)
    elif args.job == "message-archive":
        query = _output(messages.archive_rows(_topic(spark, args)), args, APPEND)
    elif args.job == "word-count":
        mode = UPDATE if args.update else COMPLETE
        query = _output(messages.word_counts(_topic(spark, args)), args, mode, keys=["word"])
    elif args.job == "person-feed":
        query = _output(people.person_feed_rows(_topic(spark, args), "partition", "offset"), args, APPEND, 30, False)
    elif args.job == "profiles":
        query = _output(people.latest_changes(_topic(spark, args)), args, UPDATE, keys=["key"])
    elif args.job == "person-quarantine":
        query = _output(people.rejected_rows(_topic(spark, args)), args, APPEND)
    else:
        query = _output(messages.undecodable(_topic(spark, args)), args, APPEND)
    query.awaitTermination()
    return query


def main() -> None:
    """Entry point of ``python -m tidewell`` and the ``tidewell`` command."""
    run()
