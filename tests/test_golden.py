"""The four-user golden graph, end to end through the text readers and sinks."""

from __future__ import annotations

import os
import shutil

import pytest

from follownet.plans import jobs

GRAPH = "0\t2\n1\t0\n1\t2\n1\t3\n2\t3"
TOPICS_WITH_HEADER = (
    "user\tgames\tmovies\tmusic\n0\t0.200\t5.600\t4.200\n1\t5.300\t3.700\t1.000\n"
    "2\t4.500\t2.400\t3.100\n3\t2.500\t3.500\t4.000"
)
EXPECTED_RANKS = {0: 0.16126908461, 1: 0.12564836379, 2: 0.29835420937, 3: 0.41472834221}
EXPECTED_RECOMMENDATION_LINES = {"0\t0\t5.6", "1\t1\t5.3", "2\t1\t5.3", "3\t0\t4.2"}


def _write(path: str, text: str) -> str:
    with open(path, "w") as handle:
        handle.write(text)
    return path


@pytest.mark.parametrize("header", [True, False])
def test_rank_and_recommend_text_job_matches_golden(spark, workdir, header):
    graph = _write(os.path.join(workdir, "graph.txt"), GRAPH)
    topics_text = TOPICS_WITH_HEADER if header else TOPICS_WITH_HEADER.split("\n", 1)[1]
    topics = _write(os.path.join(workdir, "topics.tsv"), topics_text)
    ranks_out = os.path.join(workdir, "ranks")
    recs_out = os.path.join(workdir, "recs")
    result = jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out)

    rows = {r["user_id"]: r for r in result.collect()}
    assert set(rows) == set(EXPECTED_RANKS)
    for user, rank in EXPECTED_RANKS.items():
        assert abs(rows[user]["rank"] - rank) < 1e-5
    lines = {r["value"] for r in spark.read.text(recs_out).collect()}
    assert lines == EXPECTED_RECOMMENDATION_LINES


def test_tables_job_reads_tsv_profiles(spark, workdir):
    graph = spark.createDataFrame([(0, 2), (1, 0), (1, 2), (1, 3), (2, 3)], "follower long, followee long")
    follows = os.path.join(workdir, "follows")
    graph.selectExpr("follower", "followee", "cast(null as timestamp) followed_at",
                     "cast(null as timestamp) loaded_at").write.parquet(follows)
    topics = _write(os.path.join(workdir, "topics.tsv"), TOPICS_WITH_HEADER)
    result = jobs.rank_and_recommend_tables_job(
        spark, follows, topics, os.path.join(workdir, "r"), os.path.join(workdir, "c"), profiles_format="tsv"
    )
    got = {r["user_id"]: (r["recommended_user"], r["post_frequency"]) for r in result.collect()}
    assert got == {0: (0, 5.6), 1: (1, 5.3), 2: (1, 5.3), 3: (0, 4.2)}


def test_rerun_after_publish_is_complete_and_unchanged(spark, workdir):
    graph = _write(os.path.join(workdir, "graph.txt"), GRAPH)
    topics = _write(os.path.join(workdir, "topics.tsv"), TOPICS_WITH_HEADER)
    ranks_out, recs_out = os.path.join(workdir, "ranks"), os.path.join(workdir, "recs")
    first = sorted(jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out).collect())
    second = sorted(jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out).collect())
    assert first == second


def test_stop_between_publishing_two_outputs_is_finished_by_rerun(spark, workdir):
    graph = _write(os.path.join(workdir, "graph.txt"), GRAPH)
    topics = _write(os.path.join(workdir, "topics.tsv"), TOPICS_WITH_HEADER)
    ranks_out, recs_out = os.path.join(workdir, "ranks"), os.path.join(workdir, "recs")
    jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out)
    # Simulate a stop after the first output moved: put the second back into its attempt folder.
    pending = ranks_out + ".pending"
    run = os.path.join(pending, os.listdir(pending)[0])
    attempt = os.path.join(run, os.listdir(run)[0])
    os.rename(recs_out, os.path.join(attempt, "recommendations"))
    result = jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out)
    assert result.count() == 4
    assert {r["value"] for r in spark.read.text(recs_out).collect()} == EXPECTED_RECOMMENDATION_LINES


def test_removed_outputs_are_computed_anew_and_other_input_fails(spark, workdir):
    graph = _write(os.path.join(workdir, "graph.txt"), GRAPH)
    topics = _write(os.path.join(workdir, "topics.tsv"), TOPICS_WITH_HEADER)
    ranks_out, recs_out = os.path.join(workdir, "ranks"), os.path.join(workdir, "recs")
    first = sorted(jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out).collect())
    for path in (ranks_out, recs_out):
        shutil.rmtree(path)
    second = sorted(jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out).collect())
    assert first == second
    other = _write(os.path.join(workdir, "other.txt"), GRAPH + "\n7\t8")
    with pytest.raises(FileExistsError):
        jobs.rank_and_recommend_text_job(spark, other, topics, ranks_out, recs_out)


def test_malformed_edge_line_fails_before_writing(spark, workdir):
    graph = _write(os.path.join(workdir, "graph.txt"), GRAPH + "\n\n")
    topics = _write(os.path.join(workdir, "topics.tsv"), TOPICS_WITH_HEADER)
    ranks_out, recs_out = os.path.join(workdir, "ranks"), os.path.join(workdir, "recs")
    from follownet.sources.edge_lines import MalformedEdgeLines

    with pytest.raises(MalformedEdgeLines):
        jobs.rank_and_recommend_text_job(spark, graph, topics, ranks_out, recs_out)
    assert not os.path.exists(ranks_out) and not os.path.exists(recs_out)
    assert not os.path.exists(ranks_out + ".pending")


def test_top_followed_tsv_is_one_file_in_count_order(spark, workdir):
    lines = "\n".join(f"{i}\t{j}" for j in range(30) for i in range(j + 1)) + "\nx\tb\nx\ta"
    graph = _write(os.path.join(workdir, "graph.txt"), lines)
    out = os.path.join(workdir, "top")
    rows = jobs.top_followed_tsv_job(spark, graph, out, k=5)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as handle:
        written = handle.read().splitlines()
    assert written == ["29\t30", "28\t29", "27\t28", "26\t27", "25\t26"]
    assert rows.count() == 5
