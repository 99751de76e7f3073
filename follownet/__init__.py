"""follownet: follower-graph analytics on Apache Spark.

Reads follow edge lists and per-user topic profiles, counts users and edges,
finds the most-followed users, runs PageRank with dangling-mass
redistribution, recommends users by propagating topic interests along the
graph, validates raw inputs, and keeps counts and tables up to date from a
stream of follow rows.

Sub-packages:

* :mod:`follownet.functions` - Column expressions (tokens, parsing, formats)
* :mod:`follownet.sources` - readers and writers
* :mod:`follownet.operators` - DataFrame operators (graph, PageRank, recommendations, ...)
* :mod:`follownet.plans` - end-to-end jobs and per-table reports
* :mod:`follownet.streaming` - Structured Streaming queries and incremental tables
"""

__version__ = "0.1.0"
