"""Command line: run the monitoring job, a set of SQL files or one SQL file.

    python -m stockframe monitor --root <tables> --output <folder> [--today YYYY-MM-DD]
    python -m stockframe load <name>=<file.sql> ... --root <tables> --output <folder> [--param name=value ...]
    python -m stockframe sql <file.sql> --root <tables> [--param name=value ...] [--output <folder>]

Spark settings come from ``spark-submit`` / ``spark-defaults``; set
``spark.checkpoint.dir`` to shared storage (or pass --checkpoint-dir).
"""

from __future__ import annotations

import argparse
import datetime as dt

from stockframe.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockframe")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    commands = parser.add_subparsers(dest="command", required=True)
    monitor = commands.add_parser("monitor", help="build, write and report the six monthly datasets")
    monitor.add_argument("--root", required=True, help="folder holding <table>.parquet")
    monitor.add_argument("--output", required=True, help="folder for the dataset tables")
    monitor.add_argument("--today", default=dt.date.today().isoformat(), help="as-of date; the current date by default")
    load = commands.add_parser("load", help="run a set of named SQL files over the raw tables, write and report each result")
    load.add_argument("files", nargs="+", help="name=path of each SQL file")
    load.add_argument("--root", required=True)
    load.add_argument("--output", required=True, help="folder for the result tables")
    load.add_argument("--param", action="append", default=[], help="name=value, typed from the value; today is the current date by default")
    sql = commands.add_parser("sql", help="run one SQL file over the registered tables")
    sql.add_argument("path")
    sql.add_argument("--root", required=True)
    sql.add_argument("--param", action="append", default=[], help="name=value, typed from the value")
    sql.add_argument("--output", default=None, help="write the result as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "monitor":
        from stockframe.plans.monitor import run_monitor

        run_monitor(spark, args.root, args.today, args.output).show(truncate=False)
    elif args.command == "load":
        from stockframe.plans.datasets import register_sources
        from stockframe.plans.file_sets import load_file_set
        from stockframe.sources.tables import register_tables

        register_tables(spark, args.root)
        register_sources(spark, args.root)
        files, params = (dict(pair.split("=", 1) for pair in pairs) for pairs in (args.files, args.param))
        load_file_set(spark, files, params, args.output)[1].show(truncate=False)
    else:
        from stockframe.sources.sql_files import sql_file_query

        params = dict(p.split("=", 1) for p in args.param)
        result = sql_file_query(spark, args.root, args.path, params)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(truncate=False)


if __name__ == "__main__":
    main()
