"""The command-line report runner."""

from __future__ import annotations

import os

from follownet.plans import cli


def test_report_names_cover_the_per_table_reports():
    names = cli.report_names()
    assert {"ranks", "topic_picks", "mutual_follows", "streamed_in_degrees"} <= set(names)
    assert not any(name.startswith("_") for name in names)


def test_report_command_writes_parquet(spark, data_root, workdir):
    out = os.path.join(workdir, "mutual")
    cli.main(["report", "mutual_follows", os.path.join(data_root, "sf0.001"), out])
    # The command reuses the running session and leaves it open.
    assert spark.read.parquet(out).columns == ["user_a", "user_b"]
