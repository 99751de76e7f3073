"""Raw line parsing on made-up odd lines, and bounds of the approximate reports."""

from __future__ import annotations

import os

from follownet.operators import approx, graph, lines
from follownet.sources.edge_lines import integer_edges, malformed_edge_lines, text_edges
from follownet.sources.profile_lines import parse_profile_lines, profile_line_rejects
from follownet.sources.tables import read_edges
from tests.conftest import lines_df

# Made-up edge lines covering every separator and junk case.
EDGE_LINES = [
    "1\t2",
    "1 2",
    "1\t2\t9",
    "\t1\t2",
    "1   \t 2\r",
    "007\t+7",
    "1 2",
    "",
    "  \t ",
    "5",
    "5\t",
    "follower\tfollowee",
    "-3\t4 junk junk",
    "9223372036854775808\t1",
]


def test_text_edges_keep_exact_text(spark):
    got = [tuple(r) for r in text_edges(lines_df(spark, EDGE_LINES)).collect()]
    assert got == [
        ("1", "2"),
        ("1", "2"),
        ("1", "2"),
        ("1", "2"),
        ("1", "2"),
        ("007", "+7"),
        ("follower", "followee"),
        ("-3", "4"),
        ("9223372036854775808", "1"),
    ]


def test_integer_edges_and_quarantine_partition_the_lines(spark):
    df = lines_df(spark, EDGE_LINES)
    valid = [tuple(r) for r in integer_edges(df).collect()]
    assert valid == [(1, 2)] * 5 + [(7, 7), (-3, 4)]
    bad = {(r["value"], r["reason"]) for r in malformed_edge_lines(df).collect()}
    assert bad == {
        ("1 2", "too_few_tokens"),
        ("", "too_few_tokens"),
        ("  \t ", "too_few_tokens"),
        ("5", "too_few_tokens"),
        ("5\t", "too_few_tokens"),
        ("follower\tfollowee", "not_an_integer"),
        ("9223372036854775808\t1", "not_an_integer"),
    }


def test_line_summary_counts(spark):
    row = lines.edge_line_summary(lines_df(spark, EDGE_LINES + ["1\t2"])).collect()[0].asDict()
    assert row == {
        "lines": 15,
        "distinct_lines": 14,
        "blank_lines": 2,
        "short_lines": 3,
        "text_edges": 10,
        "integer_edges": 8,
        "extra_token_lines": 2,
    }


def test_id_spellings(spark):
    df = lines_df(spark, ["42\t042", "+42\t1", "1\t2", "x\t42"])
    got = {tuple(r) for r in lines.text_id_collisions(df).collect()}
    assert got == {(42, 3, 4)}


# Made-up profile lines with every odd field form.
PROFILE_LINES = [
    "user\tgames\tmovies\tmusic",
    "1\t1.5\t2.5\t6.0",
    "2\t3,5\t4.0\t2.5\r",
    "3\t 2.0\t3.0 \t5.0",
    "4\tNaN\t3.8e-01\t1",
    "5\t1.0\t2.0",
    "6\t1\t2\t3\tx",
    "",
    "   ",
    "007\t１\tn/a\t",
    " 8\t1\t1\t1",
]


def test_profile_lines_parse_with_or_without_header(spark):
    rows = {r["user_id"]: tuple(r)[1:] for r in parse_profile_lines(lines_df(spark, PROFILE_LINES)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 7}
    assert rows[1] == (1.5, 2.5, 6.0)
    assert rows[2] == (None, 4.0, 2.5)
    assert rows[3] == (2.0, 3.0, 5.0)
    assert str(rows[4][0]) == "nan" and rows[4][1:] == (0.38, 1.0)
    assert rows[5] == (1.0, 2.0, None)
    assert rows[6] == (1.0, 2.0, 3.0)
    assert rows[7] == (None, None, None)


def test_profile_line_rejects_reasons(spark):
    got = {(r["value"], r["reason"]) for r in profile_line_rejects(lines_df(spark, PROFILE_LINES)).collect()}
    assert got == {
        ("user\tgames\tmovies\tmusic", "bad_user"),
        ("2\t3,5\t4.0\t2.5\r", "bad_value"),
        ("5\t1.0\t2.0", "missing_field"),
        ("", "blank"),
        ("   ", "blank"),
        ("007\t１\tn/a\t", "bad_value"),
        (" 8\t1\t1\t1", "bad_user"),
    }


def test_approximate_reports_stay_within_their_bounds(spark, data_root):
    edges = read_edges(spark, os.path.join(data_root, "sf0.01", "follows.parquet"))
    exact = graph.graph_counts(edges).collect()[0]
    est = approx.approx_graph_counts(edges).collect()[0]
    for key in ("num_vertices", "num_edges"):
        assert abs(est[key] - exact[key]) <= 0.05 * exact[key]

    true_counts = {r["followee"]: r["count"] for r in graph.follower_counts(edges).collect()}
    rows = edges.count()
    ordered = sorted(true_counts.values(), reverse=True)
    c100 = ordered[99] if len(ordered) >= 100 else 0
    top = {r["followee"]: r["count"] for r in approx.approx_top_followed(edges).collect()}
    assert len(top) <= 100
    for user, count in top.items():
        assert abs(count - true_counts[user]) <= 0.001 * rows
        assert true_counts[user] >= c100 - 0.002 * rows
    for user, count in true_counts.items():
        if count > c100 + 0.002 * rows:
            assert user in top
    # A small summary prunes counters; estimates stay low by at most rows / (capacity + 1).
    small = {r["followee"]: r["count"] for r in approx.approx_top_followed(edges, capacity=64).collect()}
    for user, count in small.items():
        assert true_counts[user] - rows / 65 <= count <= true_counts[user]

    distinct = {r["followee"]: r["distinct_followers"] for r in graph.distinct_followers(edges).collect()}
    for r in approx.approx_distinct_followers(edges).collect():
        assert abs(r["distinct_followers"] - distinct[r["followee"]]) <= 0.05 * distinct[r["followee"]]
        assert r["distinct_followers"] >= 1

    counts = sorted(true_counts.values())
    n = len(counts)
    for r in approx.in_degree_quantiles(edges).collect():
        positions = [i for i, c in enumerate(counts) if c == r["followers"]]
        assert any(abs(i - r["p"] * n) <= 0.01 * n + 1 for i in positions)


def test_edge_list_reader_options(spark, workdir):
    path = os.path.join(workdir, "edges.txt")
    with open(path, "w") as handle:
        handle.write("007\t7\n1 2\n\n5\n")
    from follownet.sources import read_edge_list
    from follownet.sources.edge_lines import MalformedEdgeLines

    text = sorted(tuple(r) for r in read_edge_list(spark, path).collect())
    assert text == [("007", "7"), ("1", "2")]
    typed = sorted(tuple(r) for r in read_edge_list(spark, path, id_type="long").collect())
    assert typed == [(1, 2), (7, 7)]
    for id_type in ("text", "long"):
        try:
            read_edge_list(spark, path, id_type=id_type, on_malformed="fail").collect()
        except MalformedEdgeLines:
            continue
        raise AssertionError(f"{id_type} read accepted malformed lines")
