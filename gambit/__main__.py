"""Command line: run the whole Bronze-to-Gold job over a folder of input tables.

    python -m gambit --tables /data/tables --out /data/run-2027-01-10
    python -m gambit --tables /data/tables --ingest --out /data/run
    python -m gambit --collection /data/saved --book-csv /data/openings.csv --out /data/run

With ``--ingest``, planned archive months are landed first. A collection is a
folder per player with ``games.json`` files at any depth.

The session comes from ``spark-submit`` or a local default; the output folder
receives ``silver/``, ``gold/`` and ``export/`` (the per-player CSV files).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gambit.plans.medallion import LAST_N, TOP_K, run_medallion
from gambit.plans.runs import ingest_and_report, report_collection
from gambit.plans.silver import book_from_tables
from gambit.sources.tables import read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="gambit", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding raw_games.parquet and opening_book.parquet")
    source.add_argument("--collection", help="folder of saved games.json files")
    parser.add_argument("--book-csv", help="opening book of a collection, as CSV with a header")
    parser.add_argument("--ingest", action="store_true", help="land planned archive months first and report all time classes")
    parser.add_argument("--time-classes", nargs="+", help="limit the reports to these time classes")
    parser.add_argument("--out", required=True, help="output folder (Silver, Gold and CSV exports)")
    parser.add_argument("--last-n", type=int, default=LAST_N, help="games in the recent-form window")
    parser.add_argument("--top-k", type=int, default=TOP_K, help="openings kept per player, time class and colour")
    args = parser.parse_args(argv)
    if args.collection and not args.book_csv:
        parser.error("--collection needs --book-csv")
    if args.ingest and (args.collection or args.time_classes or args.top_k != TOP_K):
        parser.error("--ingest goes with --tables and --last-n only")
    spark = SparkSession.builder.appName("gambit").getOrCreate()
    if args.collection:
        report_collection(spark, args.collection, args.book_csv, args.out, args.last_n, args.top_k, args.time_classes)["summary"].show()
        return
    if args.ingest:
        ingest_and_report(spark, args.tables, args.out, last_n=args.last_n).show()
        return
    report = run_medallion(
        spark,
        read_table(spark, args.tables, "raw_games"),
        book_from_tables(spark, args.tables),
        args.out,
        last_n=args.last_n,
        k=args.top_k,
        time_classes=args.time_classes,
    )
    report.groupBy("dataset").sum("rows").show()


if __name__ == "__main__":
    main()
