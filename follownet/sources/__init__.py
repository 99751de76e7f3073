"""Readers and writers: typed tables, raw edge and profile lines, text and Parquet sinks."""

from follownet.sources.edge_lines import (
    MalformedEdgeLines,
    integer_edges,
    malformed_edge_lines,
    read_edge_list,
    split_edge_lines,
    strict_integer_edges,
    text_edges,
)
from follownet.sources.profile_lines import (
    parse_profile_lines,
    profile_line_rejects,
    read_topics_tsv,
)
from follownet.sources.sinks import read_tsv, write_parquet, write_sorted_tsv, write_tsv
from follownet.sources.tables import (
    FOLLOWS_SCHEMA,
    TOPIC_PROFILES_SCHEMA,
    read_edges,
    read_follows,
    read_lines,
    read_topic_profiles,
    table_path,
)

__all__ = [
    "FOLLOWS_SCHEMA",
    "MalformedEdgeLines",
    "TOPIC_PROFILES_SCHEMA",
    "integer_edges",
    "malformed_edge_lines",
    "parse_profile_lines",
    "profile_line_rejects",
    "read_edge_list",
    "read_edges",
    "read_follows",
    "read_lines",
    "read_topic_profiles",
    "read_topics_tsv",
    "read_tsv",
    "split_edge_lines",
    "strict_integer_edges",
    "table_path",
    "text_edges",
    "write_parquet",
    "write_sorted_tsv",
    "write_tsv",
]
