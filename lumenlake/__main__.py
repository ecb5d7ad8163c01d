"""Command line: run the lake refresh, the quality gate, a layer profile or a compaction.

    spark-submit -m lumenlake refresh --raw RAW_DIR --lake LAKE_ROOT [--format parquet]
                                      [--prefix P] [--skip-dq] [--fail-dq]
    python -m lumenlake gate --lake LAKE_ROOT [--layer all] [--fail]
    python -m lumenlake profile --lake LAKE_ROOT --layer silver
    python -m lumenlake compact --lake LAKE_ROOT [--target-bytes N]

The session comes from the environment (``spark-submit`` settings or a local
default); the lake root may be a plain path or any Hadoop file-system URI.
"""

from __future__ import annotations

import argparse
import sys

from lumenlake.plans import compaction, profiling, quality, refresh
from lumenlake.session import build_session
from lumenlake.sources.lake import Lake
from lumenlake.sources.raw import RawTables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lumenlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="raw -> Bronze -> Silver -> Gold, then quality rules")
    run.add_argument("--raw", required=True)
    run.add_argument("--raw-format", default="parquet", choices=["parquet", "csv"])
    gate = sub.add_parser("gate", help="evaluate the quality rules of a lake")
    gate.add_argument("--layer", default="all", choices=["silver", "gold", "all"])
    gate.add_argument("--fail", action="store_true")
    prof = sub.add_parser("profile", help="profile one layer of a lake")
    prof.add_argument("--layer", required=True, choices=["bronze", "silver", "gold"])
    merge_files = sub.add_parser("compact", help="merge the small files of a lake")
    merge_files.add_argument("--target-bytes", type=int, default=compaction.TARGET_BYTES)
    for p in (run, gate, prof, merge_files):
        p.add_argument("--lake", required=True)
        p.add_argument("--prefix", default="")
        p.add_argument("--format", default="parquet")
    run.add_argument("--skip-dq", action="store_true")
    run.add_argument("--fail-dq", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    lake = Lake(spark, args.lake, args.prefix, args.format)
    if args.command == "refresh":
        result = refresh.refresh_lake(spark, RawTables(spark, args.raw, args.raw_format), lake, args.skip_dq, args.fail_dq)
        result.report.show(truncate=False)
        if result.gate:
            result.gate.report.show(50, truncate=False)
            print(f"data quality: {result.gate.verdict}")
    elif args.command == "gate":
        result = quality.run_gate(refresh.read_silver(lake), refresh.read_gold(lake), args.layer, args.fail)
        result.report.show(50, truncate=False)
        print(f"data quality: {result.verdict}")
    elif args.command == "compact":
        compaction.compact_lake(lake, args.target_bytes).show(50, truncate=False)
    else:
        if args.layer == "bronze":
            loaders = {t: (lambda t=t: lake.read("bronze", t)) for t in ("category", "products", "sales", "stores", "warranty")}
            report = profiling.profile_bronze_tables(spark, loaders)
        elif args.layer == "silver":
            loaders = {t: (lambda t=t: refresh.read_appended_silver(lake, t)) for t in refresh.SILVER_TABLES}
            report = profiling.profile_silver_tables(spark, loaders)
        else:
            names = ("dim_category", "dim_product", "dim_store")
            dimensions = {name: (lambda name=name: lake.read("gold", name)) for name in names}
            report = profiling.profile_gold_tables(spark, dimensions, lambda: refresh.read_gold(lake))
        report.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
