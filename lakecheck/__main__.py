"""Command line: load tables, run a rule suite and read its log with ``spark-submit`` or ``python -m``.

    python -m lakecheck load   --extracts /data/extracts
    python -m lakecheck load   --files fato_empresas=/data/in/empresas/*/*.csv dim_pais=/data/in/paises.zip
    python -m lakecheck check  --extracts /data/extracts [--suite suite.yaml] [--run-ts 2026-01-05T06:00:00]
    python -m lakecheck validate --extracts /data/extracts [--suite suite.yaml]
    python -m lakecheck log    --family Unicidade

``load`` takes Parquet extracts, or delivered files (delimited text or zip archives) for each table.
``check`` loads the twelve tables, evaluates the suite (the rules extract, or a YAML file) and
appends the verdicts to the audit table; rerunning with the same ``--run-ts`` after a stop
completes the run without duplicates. ``log`` shows the newest verdicts of a rule family. The session comes from the environment (``spark-submit``
settings, or a local session when run with plain Python).
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lakecheck.operators import audit, suite
from lakecheck.plans import file_loads, layouts, loads
from lakecheck.sources import extracts


def _entries(spark: SparkSession, args) -> list[suite.SuiteEntry]:
    if args.suite:
        return suite.suite_from_yaml(args.suite)
    return suite.suite_from_rules(extracts.read_extract(spark, args.extracts, extracts.RULES))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakecheck", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["load", "check", "validate", "log"])
    parser.add_argument("--extracts", help="folder holding <name>.parquet extracts")
    parser.add_argument("--files", nargs="+", default=[], metavar="TABLE=PATH", help="delivered files of each table to load")
    parser.add_argument("--family", default="", help="part of the rule labels that log shows (default: all)")
    parser.add_argument("--suite", help="YAML suite file (default: the rules extract)")
    parser.add_argument("--run-ts", help="run time, ISO format, UTC when no offset is given")
    parser.add_argument("--database", help="database for the tables (default: the current one)")
    args = parser.parse_args(argv)
    if not args.extracts and args.command != "log" and not (args.command == "load" and args.files):
        parser.error(f"{args.command} needs --extracts")

    spark = SparkSession.builder.appName(f"lakecheck-{args.command}").getOrCreate()
    if args.database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
        spark.catalog.setCurrentDatabase(args.database)

    if args.command == "load":
        if args.extracts:
            loads.load_all(spark, args.extracts)
        for table, _, path in (given.partition("=") for given in args.files):
            file_loads.load_files(spark, path, layouts.layout_for(table))
        return 0
    if args.command == "log":
        audit.newest_of_family(spark, args.family).show(100, truncate=False)
        return 0
    if args.command == "validate":
        columns_of = {layout.table: layout.columns for layout in layouts.all_layouts()}
        problems = suite.validate(_entries(spark, args), columns_of)
        for rule_id, problem in problems:
            print(f"{rule_id}\t{problem}")
        return 1 if problems else 0
    run_ts = None
    if args.run_ts:
        run_ts = datetime.fromisoformat(args.run_ts)
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=timezone.utc)
    loads.load_all(spark, args.extracts)
    verdicts = suite.run_suite(spark, _entries(spark, args), run_ts)
    failed = verdicts.where("NOT passou").count()
    print(f"{verdicts.count()} verdicts, {failed} failed")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
