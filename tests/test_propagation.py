"""Topic propagation over the prepared graph: one edge row for each pair, settled receivers, stored rounds."""

from __future__ import annotations

import random

import pytest

from follownet.operators import graph, recommendations, refresh
from follownet.operators.prepared import prepare_graph
from follownet.operators.rounds import TableRounds
from tests.conftest import edges_df, profiles_df


@pytest.fixture(scope="module")
def tables(spark):
    chosen = random.Random(11)
    pairs = [(chosen.randrange(1, 80), chosen.randrange(1, 80)) for _ in range(600)]
    pairs += pairs[:50] + [(i, i + 1) for i in range(100, 115)] + [(5, 5)]
    users = sorted({u for pair in pairs for u in pair})
    rows = [(u, *(round(chosen.uniform(0, 9), 1) for _ in range(3))) for u in users if u % 9]
    return edges_df(spark, pairs), profiles_df(spark, rows)


def brute(edges, profiles, rounds: int) -> tuple[dict, list[int]]:
    """The greatest pair by user and topic, and how many change in each round."""
    follows = {tuple(r) for r in edges.collect()}
    best = {(r["user_id"], t): (r[t], r["user_id"]) for r in profiles.collect() for t in recommendations.TOPICS if r[t] >= 3.0}
    changed = []
    for _ in range(rounds):
        sent = dict(best)
        for a, b in follows:
            for t in recommendations.TOPICS:
                if (a, t) in best and (b, t) in best:
                    sent[b, t] = max(sent[b, t], best[a, t])
        changed.append(sum(sent[k] != best[k] for k in best))
        best = sent
    return best, changed


@pytest.mark.parametrize("unsettled", [0, recommendations.MOST_UNSETTLED])
def test_candidates_equal_those_of_plain_rounds(tables, monkeypatch, unsettled):
    monkeypatch.setattr(recommendations, "MOST_UNSETTLED", unsettled)
    found = recommendations.propagate(*tables)
    best, changed = brute(*tables, 10)
    assert {(r["user_id"], r["topic"]): (r["freq"], r["src"]) for r in found.candidates.collect()} == best
    assert found.changed == changed


def test_edges_to_settled_receivers_carry_no_messages(tables):
    prepared = prepare_graph(*tables)
    pairs = tables[0].distinct().count()
    assert prepared.edges.count() == pairs  # whatever the number of topics
    pairs = recommendations.interested_topics(prepared.users).orderBy("freq", "user_id").toPandas()
    pairs["place"] = range(len(pairs))
    rows = tables[0].sparkSession.createDataFrame(pairs)
    greatest = pairs.groupby("topic")["place"].max().to_dict()
    state = recommendations.first_state(rows).join(prepared.users.select("user_id", "buckets"), "user_id")
    for _ in range(3):
        state = recommendations.propagation_step(state, prepared.edges, prepared.grid).checkpoint()
    fewer = recommendations.edges_to_unsettled(prepared.edges, state, greatest)
    sent = [recommendations.propagation_messages(state, edges, prepared.grid).count() for edges in (prepared.edges, fewer)]
    after = [recommendations.propagation_step(state, edges, prepared.grid).orderBy("user_id").collect() for edges in (prepared.edges, fewer)]
    prepared.release()
    assert sent[1] < sent[0] / 2 and after[0] == after[1]


def test_stored_rounds_continue_to_the_same_candidates(spark, tables, workdir):
    recommendations.propagate(*tables, rounds=2, store=TableRounds(spark, workdir))
    continued = recommendations.propagate(*tables, store=TableRounds(spark, workdir), rows_per_bucket=5)
    whole = recommendations.propagate(*tables)
    assert sorted(continued.candidates.collect()) == sorted(whole.candidates.collect())
    assert continued.changed == whole.changed and continued.reached == whole.reached


def test_counts_of_ids_far_apart_and_below_zero(spark):
    ids = [0, -1, -64, -65, 63, 64, 2**63 - 1, -(2**63), 7]
    pairs = [(a, b) for a in ids for b in ids[:5]] * 2
    assert graph.graph_counts(edges_df(spark, pairs)).collect() == [(len(ids), len(set(pairs)))]
    assert graph.graph_counts(edges_df(spark, [(str(a), str(b)) for a, b in pairs], "string")).collect() == [(len(ids), len(set(pairs)))]
    assert graph.graph_counts(edges_df(spark, pairs).limit(0)).collect() == [(0, 0)]


def test_refreshed_recommendations_equal_those_of_a_full_run(spark, tables):
    edges, profiles = tables
    rows = [tuple(r) for r in edges.collect()]
    # The graph, then one with edges gone and new ones, users who appear and leave among them, and then none.
    graphs = [rows, rows[40:-6] + [(300, 5), (7, 301), (20, 100)], []]
    stored = refresh.no_rounds(profiles)
    for pairs in graphs:
        stored = refresh.refreshed(stored, edges_df(spark, pairs))
        expected = recommendations.recommend(edges_df(spark, pairs), profiles)
        assert sorted(stored.recommendations().collect()) == sorted(expected.collect())
