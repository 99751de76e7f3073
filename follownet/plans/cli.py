"""Command-line entry for the path-in, path-out jobs.

    spark-submit --py-files follownet.zip follownet/plans/cli.py counts LINES REPORT
    spark-submit ... follownet/plans/cli.py top-parquet LINES OUT
    spark-submit ... follownet/plans/cli.py top-tsv LINES OUT
    spark-submit ... follownet/plans/cli.py suggest FOLLOWS OUT
    spark-submit ... follownet/plans/cli.py rank FOLLOWS PROFILES RANKS_OUT RECS_OUT [--profiles-format tsv]
    spark-submit ... follownet/plans/cli.py rank-text EDGE_LINES PROFILE_LINES RANKS_OUT RECS_OUT
    spark-submit ... follownet/plans/cli.py report NAME TABLES_DIR OUT   (NAME from follownet.plans.reports)

Set ``spark.checkpoint.dir`` to a shared folder; iterative jobs checkpoint
every round there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from follownet.plans import jobs, reports


def report_names() -> list[str]:
    """Public functions of :mod:`follownet.plans.reports` taking ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == reports.__name__ and params == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="follownet")
    sub = parser.add_subparsers(dest="job", required=True)
    counts = sub.add_parser("counts", help="distinct users and edges of a text edge list")
    counts.add_argument("lines")
    counts.add_argument("report")
    for name in ("top-parquet", "top-tsv"):
        top = sub.add_parser(name, help="the 100 most-followed users of a text edge list")
        top.add_argument("lines")
        top.add_argument("output")
    suggest = sub.add_parser("suggest", help="accounts that each user could follow")
    suggest.add_argument("follows")
    suggest.add_argument("output")
    rank = sub.add_parser("rank", help="PageRank and topic recommendations of the follow table")
    rank.add_argument("follows")
    rank.add_argument("profiles")
    rank.add_argument("ranks_out")
    rank.add_argument("recommendations_out")
    rank.add_argument("--profiles-format", default="parquet", choices=["parquet", "tsv"])
    text = sub.add_parser("rank-text", help="PageRank and recommendations from raw text files")
    text.add_argument("edge_lines")
    text.add_argument("profile_lines")
    text.add_argument("ranks_out")
    text.add_argument("recommendations_out")
    report = sub.add_parser("report", help="run one report over a folder of tables and write it as Parquet")
    report.add_argument("name", choices=report_names())
    report.add_argument("tables_dir")
    report.add_argument("output")
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = SparkSession.builder.appName(f"follownet-{args.job}").getOrCreate()
    if args.job == "counts":
        result = jobs.count_graph_job(spark, args.lines, args.report)
    elif args.job == "top-parquet":
        result = jobs.top_followed_parquet_job(spark, args.lines, args.output)
    elif args.job == "top-tsv":
        result = jobs.top_followed_tsv_job(spark, args.lines, args.output)
    elif args.job == "suggest":
        result = jobs.follow_suggestions_job(spark, args.follows, args.output)
    elif args.job == "report":
        getattr(reports, args.name)(spark, args.tables_dir).write.parquet(args.output)
        result = spark.read.parquet(args.output)
    elif args.job == "rank":
        result = jobs.rank_and_recommend_tables_job(
            spark, args.follows, args.profiles, args.ranks_out, args.recommendations_out, args.profiles_format
        )
    else:
        result = jobs.rank_and_recommend_text_job(
            spark, args.edge_lines, args.profile_lines, args.ranks_out, args.recommendations_out
        )
    result.show(5, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
