"""Monthly reports on recommendations against full runs over each month's graph."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from follownet.operators import changes, recommendations
from follownet.plans import monthly
from follownet.sources import fs
from follownet.sources.tables import FOLLOW_CHANGES_SCHEMA
from tests.conftest import profiles_df


def test_refreshes_and_uptake_by_month_equal_those_of_full_runs(spark):
    # Made up for the test: follows and unfollows in January and March, one of them late, and an action that is none.
    chosen, rows = random.Random(3), []
    for seq in range(120):
        action = "unfollow" if seq > 60 and chosen.random() < 0.4 else "follow"
        day = datetime(2025, 1 if seq < 80 else 3, 5)
        rows.append((seq, chosen.randrange(1, 14), chosen.randrange(1, 14), action, day))
    rows += [rows[7], (200, 1, 2, "block", datetime(2025, 2, 5))]
    feed = spark.createDataFrame(chosen.sample(rows, len(rows)), FOLLOW_CHANGES_SCHEMA)
    profiles = profiles_df(spark, [(u, float(u % 5), float(u % 7), 3.0) for u in range(1, 14) if u != 6])

    graphs = [feed.limit(0), feed.where("changed_at < '2025-02-01'"), feed]
    edges = [{(r[0], r[1]) for r in changes.current_edges(g).collect()} for g in graphs]
    picks = []
    for graph in graphs:
        found = recommendations.recommend(changes.current_edges(graph), profiles).collect()
        picks.append({r[0]: (r[1], r[2]) for r in found})
    refreshes, uptake = [], []
    for i, month in enumerate((1, 3)):
        old, new = picks[i], picks[i + 1]
        both = old.keys() & new.keys()
        refreshes.append((len(new), len(new) - len(both), len(old) - len(both), sum(old[u] != new[u] for u in both)))
        offered = {(u, r) for u, (r, f) in old.items() if f > 0 and r != u} - edges[i]
        followed = {(a, b) for _, a, b, action, day in rows if action == "follow" and day.month == month}
        uptake.append((len(offered), len(offered & followed)))
    assert [tuple(r)[1:] for r in monthly.refreshes_by_month(feed, profiles).orderBy("month").collect()] == refreshes
    found = monthly.uptake_by_month(feed, profiles).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == uptake and [r["month"].month for r in found] == [1, 3]


@pytest.mark.parametrize("report", [monthly.refreshes_by_month, monthly.uptake_by_month])
def test_months_share_their_rounds(spark, monkeypatch, report):
    # Made up for the test: a chain of follows over four months.
    rows = [(i, i, i + 1, "follow", datetime(2025, 1 + i % 4, 5)) for i in range(1, 9)]
    rows.append((20, 3, 4, "unfollow", datetime(2025, 4, 9)))
    feed = spark.createDataFrame(rows, FOLLOW_CHANGES_SCHEMA)
    profiles = profiles_df(spark, [(u, 13.0 - u, 0.0, float(u)) for u in range(1, 10)])
    written, new_dir = [], fs.new_scratch_dir
    monkeypatch.setattr(fs, "new_scratch_dir", lambda spark, purpose: written.append(purpose) or new_dir(spark, purpose))
    together = sorted(map(tuple, report(feed, profiles).collect()))
    assert len(together) == 4 and written.count("round") <= 11
    monkeypatch.setattr(monthly, "MONTHS_AT_ONCE", 3, raising=False)
    assert sorted(map(tuple, report(feed, profiles).collect())) == together
