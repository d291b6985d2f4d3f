"""Command line for scheduled runs, for example with spark-submit:

    spark-submit portolan/cli.py build --root /data/raw --warehouse /data/wh \\
        --start 2016-01 --end 2016-12
    spark-submit portolan/cli.py load-months --root /data/raw --warehouse /data/wh \\
        --start 2016-02 --end 2016-02
    spark-submit portolan/cli.py query top_ports --root /data/raw --out /data/reports/top

``build`` builds missing dimensions, loads the months and checks the warehouse;
``publish`` writes the dashboard summary tables from a stored warehouse; ``load-months``
(re)loads months; ``load-dimensions`` builds dimensions (``--refresh`` to rebuild, ``--files``
to read the source files themselves); ``exit-reports`` merges departures reported later;
``compact`` rewrites months in many small files; ``migrate`` takes over an old fact table that is
partitioned by year alone; ``check`` checks a warehouse; ``query`` runs a named query over the raw tables (or, with
``--warehouse``, a dashboard summary over a range of stored months) and writes its result
as Parquet (or shows it without ``--out``). Exit status is non-zero when a
check fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _is_query(job) -> bool:
    """A query job takes (spark, root) first."""
    import inspect
    if not callable(job):
        return False
    names = list(inspect.signature(job).parameters)[:2]
    return names == ["spark", "root"]


def _rows_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("arrival_year", "arrival_month").count().orderBy(
        "arrival_year", "arrival_month")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="portolan")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "load-months"):
        c = sub.add_parser(name)
        c.add_argument("--root", required=True, help="folder of the raw tables")
        c.add_argument("--warehouse", required=True)
        c.add_argument("--start", required=True, help="first month, yyyy-mm")
        c.add_argument("--end", required=True, help="last month, yyyy-mm")
    d = sub.add_parser("load-dimensions")
    lists = d.add_mutually_exclusive_group(required=True)
    lists.add_argument("--root", help="folder of the raw tables")
    lists.add_argument("--files", help="folder of the lookup source files")
    d.add_argument("--warehouse", required=True)
    d.add_argument("--refresh", action="store_true")
    for name in ("check", "compact"):
        sub.add_parser(name).add_argument("--warehouse", required=True)
    e = sub.add_parser("exit-reports")
    e.add_argument("--root", required=True, help="folder of the raw tables, exit_reports among them")
    e.add_argument("--warehouse", required=True)
    m = sub.add_parser("migrate")
    m.add_argument("--old", required=True, help="the old fact table; it stays as it is")
    m.add_argument("--warehouse", required=True)
    u = sub.add_parser("publish")
    u.add_argument("--warehouse", required=True)
    u.add_argument("--out", required=True, help="folder of the summary tables")
    q = sub.add_parser("query")
    q.add_argument("name")
    source = q.add_mutually_exclusive_group(required=True)
    source.add_argument("--root", help="folder of the raw tables")
    source.add_argument("--warehouse", help="stored warehouse (dashboard summaries only)")
    q.add_argument("--start", help="first stored month, yyyy-mm (with --warehouse)")
    q.add_argument("--end", help="last stored month, yyyy-mm (with --warehouse)")
    q.add_argument("--out", help="Parquet folder for the result; shown when absent")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    from portolan import jobs
    from portolan.plans import compaction, upkeep, warehouse
    from portolan.plans.warehouse import CheckFailed
    from portolan.sources.tables import read_table, table_path

    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"portolan {args.command}").getOrCreate()
    try:
        if args.command == "build":
            report = jobs.build_warehouse(spark, args.root, args.start, args.end,
                                          location=args.warehouse)
        elif args.command == "load-months":
            report = jobs.load_arrival_periods(spark, args.root, args.start, args.end,
                                               location=args.warehouse)
        elif args.command == "load-dimensions" and args.files:
            report = warehouse.load_dimensions(
                spark, warehouse.read_source_files(spark, args.files), args.warehouse, args.refresh)
        elif args.command == "compact":
            report = compaction.compact_fact_table(spark, args.warehouse)
        elif args.command == "exit-reports":
            merged = upkeep.apply_exit_reports(
                spark, read_table(spark, args.root, "arrivals"),
                spark.read.parquet(table_path(args.root, "exit_reports")), args.warehouse)
            report = _rows_by_month(merged)
        elif args.command == "migrate":
            report = _rows_by_month(upkeep.migrate_fact_table(spark, args.old, args.warehouse))
        elif args.command == "load-dimensions":
            report = jobs.load_dimensions(spark, args.root, args.refresh,
                                          location=args.warehouse)
        elif args.command == "check":
            report = warehouse.check_warehouse(spark, args.warehouse)
        elif args.command == "publish":
            from portolan.plans.summaries import publish_summaries
            report = publish_summaries(spark, args.warehouse, args.out)
        else:
            if args.warehouse:
                from portolan.plans import summaries
                if args.name not in summaries.SUMMARIES:
                    print(f"no summary {args.name}", file=sys.stderr)
                    return 2
                result = summaries.summary_over(
                    spark, args.warehouse, args.name,
                    jobs.parse_month(args.start) if args.start else None,
                    jobs.parse_month(args.end) if args.end else None)
            else:
                job = getattr(jobs, args.name, None)
                if job is None or args.name.startswith("_") or not _is_query(job):
                    print(f"unknown query {args.name}", file=sys.stderr)
                    return 2
                result = job(spark, args.root)
            if args.out:
                result.write.mode("overwrite").parquet(args.out)
            else:
                result.show(50, truncate=False)
            return 0
    except CheckFailed as failure:
        print(str(failure), file=sys.stderr)
        return 1
    report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
