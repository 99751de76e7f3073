"""Path-in, path-out jobs: counting, most-followed reports and rank-and-recommend.

Each job reads its inputs, runs the operators and writes its outputs, then
returns its result read back from what it wrote. They can be run with
``spark-submit follownet/plans/cli.py`` (see :mod:`follownet.plans.cli`).
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.operators import ranking as ranking_sql
from follownet.operators import recommendations as recommendation_sql
from follownet.operators.graph import graph_counts, top_followed
from follownet.operators.neighbours import SUGGESTIONS, follow_suggestions
from follownet.operators.prepared import folded_edges, prepared
from follownet.operators.profiles import clean_profiles
from follownet.operators.ranking import pagerank, pagerank_rounds
from follownet.operators.recommendations import TOPIC_ORDER, recommend
from follownet.settings import DAMPING, INTEREST_THRESHOLD, ROUNDS, TOP_K
from follownet.operators.rounds import TableRounds
from follownet.sources import fs
from follownet.sources.commit_log import CommitLog
from follownet.sources.edge_lines import (
    split_edge_lines,
    strict_integer_edges,
    text_edges,
)
from follownet.sources.profile_lines import parse_profile_lines, read_topics_tsv
from follownet.sources.sinks import (
    FAIL_IF_EXISTS,
    REPLACE,
    read_tsv,
    write_lines,
    write_parquet,
    write_sorted_tsv,
    write_tsv,
)
from follownet.sources.staging import staged
from follownet.sources.tables import read_edges, read_lines, read_topic_profiles

RANK_LINE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("rank", T.DoubleType())]
)
RECOMMENDATION_LINE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("recommended_user", T.LongType()),
        T.StructField("post_frequency", T.DoubleType()),
    ]
)
COUNT_LINE_SCHEMA = T.StructType(
    [T.StructField("followee", T.StringType()), T.StructField("count", T.LongType())]
)


def counts_report(counts: DataFrame) -> DataFrame:
    """``line_number, line``: the two report lines ``num_vertices=N`` and ``num_edges=M``."""
    lines = F.array(
        F.struct(F.lit(1).alias("line_number"), F.format_string("num_vertices=%d", "num_vertices").alias("line")),
        F.struct(F.lit(2).alias("line_number"), F.format_string("num_edges=%d", "num_edges").alias("line")),
    )
    return counts.select(F.explode(lines).alias("x")).select("x.line_number", "x.line")


#: Changes whenever stored rounds could no longer be continued.
RANK_STATE_FORMAT = 1


def count_graph_job(
    spark: SparkSession, lines_path: str, report_path: str, lines_format: str = "text"
) -> DataFrame:
    """Count distinct users and edges of a text edge list and write the two-line report.

    Ids are exact text; lines with fewer than two tokens are dropped. The
    report replaces any existing one. Returns ``num_vertices, num_edges``.
    """
    edges = text_edges(read_lines(spark, lines_path, lines_format))
    counts = graph_counts(edges)
    write_lines(counts_report(counts).select(F.col("line").alias("value")), report_path, REPLACE)
    return read_counts_report(spark, report_path)


def read_counts_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The counts written by :func:`count_graph_job`, as one row."""
    kv = spark.read.text(report_path).select(F.split(F.col("value"), "=", 2).alias("kv"))
    pivot = kv.agg(
        *[
            F.max(F.when(F.get("kv", 0) == F.lit(name), F.get("kv", 1).cast("long"))).alias(name)
            for name in ("num_vertices", "num_edges")
        ]
    )
    return pivot


def top_followed_parquet_job(
    spark: SparkSession, lines_path: str, output_path: str, lines_format: str = "text", k: int = TOP_K
) -> DataFrame:
    """The ``k`` most-followed text ids of an edge list, written as a Parquet table.

    Ties on count go to the id that is smaller as text (Unicode code point
    order). Fails if the output exists.
    """
    edges = text_edges(read_lines(spark, lines_path, lines_format))
    write_parquet(top_followed(edges, k), output_path, FAIL_IF_EXISTS)
    return spark.read.parquet(output_path)


def top_followed_tsv_job(
    spark: SparkSession, lines_path: str, output_path: str, lines_format: str = "text", k: int = TOP_K
) -> DataFrame:
    """The same ranking as :func:`top_followed_parquet_job`, as ``followee<TAB>count`` lines.

    Lines run from the highest count down, ties in text order; no header.
    Fails if the output exists.
    """
    edges = text_edges(read_lines(spark, lines_path, lines_format))
    ranking = top_followed(edges, k)
    order = [F.desc("count"), F.asc("followee")]
    write_sorted_tsv(ranking, ["followee", "count"], order, output_path, FAIL_IF_EXISTS, single_file=True)
    return read_tsv(spark, output_path, COUNT_LINE_SCHEMA)


def follow_suggestions_job(spark: SparkSession, follows_path: str, output_path: str, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` accounts to suggest to each user of the follow table, written as Parquet.

    Fails if the output exists.
    """
    write_parquet(follow_suggestions(read_edges(spark, follows_path), k), output_path, FAIL_IF_EXISTS)
    return spark.read.parquet(output_path)


def run_identity(settings: list, *inputs: DataFrame) -> str:
    """A short name for a run's settings and the rows of its inputs, whatever their order."""
    sums = [
        df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")).first()
        for df in inputs
    ]
    return hashlib.sha256(json.dumps([settings, *map(list, sums)]).encode()).hexdigest()[:16]


def _publish_pair(spark: SparkSession, outputs: dict[str, str], identity: str, compute) -> None:
    """Write several outputs so that they appear together and only when complete.

    Outputs are first written into one attempt folder next to the first
    output, and a completion marker is written after all of them. Then each
    output is moved into place; it carries the name of its attempt. A rerun
    with the same ``identity`` finishes moving a complete attempt, of which
    nothing may have been removed since. Otherwise the outputs are computed
    anew, which fails if one of them exists.
    """
    first = next(iter(outputs.values())).rstrip("/")
    pending = f"{first}.pending/{identity}"

    def is_from(path: str, attempt: str) -> bool:
        name = f"{path}/_ATTEMPT"
        return fs.exists(spark, name) and fs.read_text(spark, name) == attempt

    for attempt in fs.list_names(spark, pending):
        places = [(f"{pending}/{attempt}/{key}", final) for key, final in outputs.items()]
        complete = fs.exists(spark, f"{pending}/{attempt}/_COMPLETE.json")
        if complete and all(is_from(staged, attempt) or is_from(final, attempt) for staged, final in places):
            break
    else:
        for final in outputs.values():
            if fs.exists(spark, final):
                raise FileExistsError(f"{final} exists and is not from a run with this input and these settings")
        attempt = uuid.uuid4().hex
        places = [(f"{pending}/{attempt}/{key}", final) for key, final in outputs.items()]
        compute({key: staged for key, (staged, _) in zip(outputs, places)})
        for staged, _ in places:
            fs.write_text_atomically(spark, f"{staged}/_ATTEMPT", attempt)
        fs.write_text_atomically(spark, f"{pending}/{attempt}/_COMPLETE.json", json.dumps(sorted(outputs)))

    for staged, final in places:
        if not is_from(final, attempt) and not fs.rename(spark, staged, final):
            raise FileExistsError(f"could not move {staged} to {final}")


def rank_and_recommend_job(
    spark: SparkSession,
    edges: DataFrame,
    profiles: DataFrame,
    ranks_path: str,
    recommendations_path: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    threshold: float = INTEREST_THRESHOLD,
    tie_break: str = TOPIC_ORDER,
) -> DataFrame:
    """PageRank and topic recommendations of one graph, written as tab-separated text.

    ``ranks_path`` gets ``user_id<TAB>rank`` lines and ``recommendations_path``
    gets ``user_id<TAB>recommended_user<TAB>post_frequency`` lines, no header,
    doubles in their shortest exact form. Both outputs appear together, only
    once complete. Both inputs are read once, and ranks and recommendations
    share one prepared graph. Returns both read back and joined on ``user_id``.
    """

    pairs, profiles = folded_edges(edges), staged(clean_profiles(profiles), "profiles")

    def compute(paths: dict[str, str]) -> None:
        with prepared(pairs, profiles, threshold) as graph:
            write_tsv(pagerank(graph, rounds, damping), ["user_id", "rank"], paths["ranks"])
            recs = recommend(graph, rounds=rounds, tie_break=tie_break)
            write_tsv(recs, ["user_id", "recommended_user", "post_frequency"], paths["recommendations"])

    identity = run_identity([rounds, damping, threshold, tie_break], pairs, profiles)
    _publish_pair(spark, {"ranks": ranks_path, "recommendations": recommendations_path}, identity, compute)
    ranks = read_tsv(spark, ranks_path, RANK_LINE_SCHEMA)
    recs = read_tsv(spark, recommendations_path, RECOMMENDATION_LINE_SCHEMA)
    return ranks.join(recs, "user_id", "full")


def rank_and_recommend_tables_job(
    spark: SparkSession,
    follows_path: str,
    profiles_path: str,
    ranks_path: str,
    recommendations_path: str,
    profiles_format: str = "parquet",
    rounds: int = ROUNDS,
) -> DataFrame:
    """Rank-and-recommend over the typed follow table and a profile table or TSV files."""
    edges = read_edges(spark, follows_path)
    if profiles_format == "parquet":
        profiles = read_topic_profiles(spark, profiles_path)
    elif profiles_format == "tsv":
        profiles = read_topics_tsv(spark, profiles_path)
    else:
        raise ValueError("profiles_format must be 'parquet' or 'tsv'")
    return rank_and_recommend_job(spark, edges, profiles, ranks_path, recommendations_path, rounds)


def rank_and_recommend_text_job(
    spark: SparkSession,
    edge_lines_path: str,
    profile_lines_path: str,
    ranks_path: str,
    recommendations_path: str,
    lines_format: str = "text",
    rounds: int = ROUNDS,
) -> DataFrame:
    """Rank-and-recommend over raw text: integer edge lines and profile lines.

    Every edge line is validated before anything is written; one malformed
    line (a blank line included) raises
    :class:`~follownet.sources.edge_lines.MalformedEdgeLines` and writes nothing.
    """
    edges = strict_integer_edges(read_lines(spark, edge_lines_path, lines_format))
    profiles = parse_profile_lines(read_lines(spark, profile_lines_path, lines_format))
    return rank_and_recommend_job(spark, edges, profiles, ranks_path, recommendations_path, rounds)


def numbered_report_lines(spark: SparkSession, report_path: str) -> DataFrame:
    """``line_number, line`` of a counts report, numbered by its key."""
    text = spark.read.text(report_path).select(F.col("value").alias("line"))
    number = F.when(F.col("line").startswith("num_vertices="), F.lit(1)).when(
        F.col("line").startswith("num_edges="), F.lit(2)
    )
    return text.select(number.alias("line_number"), "line")


def ingest_edge_lines(
    spark: SparkSession, lines: DataFrame, edges_path: str, quarantine_path: str
) -> dict[str, int]:
    """Write integer edges and the quarantined lines (with reasons) as Parquet tables.

    Returns the numbers of valid and quarantined lines, counted from what was
    written.
    """
    edges, malformed = split_edge_lines(lines)
    write_parquet(edges, edges_path, FAIL_IF_EXISTS)
    write_parquet(malformed, quarantine_path, FAIL_IF_EXISTS)
    return {
        "valid": spark.read.parquet(edges_path).count(),
        "quarantined": spark.read.parquet(quarantine_path).count(),
    }


def write_rank_lines(ranks: DataFrame, path: str) -> None:
    """``user_id<TAB>rank`` lines, no header, any order."""
    write_tsv(ranks, ["user_id", "rank"], path)


def read_rank_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, RANK_LINE_SCHEMA)


def write_recommendation_lines(recommendations: DataFrame, path: str) -> None:
    """``user_id<TAB>recommended_user<TAB>post_frequency`` lines, no header."""
    write_tsv(recommendations, ["user_id", "recommended_user", "post_frequency"], path)


def restartable_pagerank(
    spark: SparkSession,
    edges: DataFrame,
    state_dir: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
) -> DataFrame:
    """PageRank that commits every finished round under ``state_dir``.

    A rerun on the same edges with the same damping loads the committed rounds
    and continues from the last one, so a stop at any point still ends with the
    exact ``rounds``-round result. Other edges or damping have rounds of their
    own, and other numbers of rounds have final ranks of their own.
    """
    state = rank_state_dir(edges, state_dir, damping)
    final = CommitLog(spark, f"{state}/final")
    key = f"ranks={rounds}"
    if key not in final.keys():
        rounds_store = TableRounds(spark, f"{state}/rounds")
        final.write(key, pagerank_rounds(edges, rounds, damping, store=rounds_store, keep_history=False).ranks)
    return final.read([key])


def rank_state_dir(edges: DataFrame, state_dir: str, damping: float = DAMPING) -> str:
    """The folder under ``state_dir`` for rounds over these edges with this damping."""
    return f"{state_dir.rstrip('/')}/{run_identity([RANK_STATE_FORMAT, damping], edges)}"


# Reference SQL (DuckDB, over views ``follows`` and ``topic_profiles``): both outputs joined.
RANK_AND_RECOMMEND_SQL = (
    "WITH "
    + ",\n".join(
        ranking_sql.pagerank_ctes(ROUNDS, DAMPING)
        + [c for c in recommendation_sql.propagation_ctes(ROUNDS, INTEREST_THRESHOLD) if not c.startswith("v AS")]
        + ["rec AS (" + recommendation_sql.pick_sql(ROUNDS, "freq DESC, topic_index ASC") + ")"]
    )
    + f"\nSELECT user_id, rank, recommended_user, post_frequency FROM r{ROUNDS} JOIN rec USING (user_id)"
)
