"""Constants shared by the graph jobs.

These values define the results: changing any of them changes what PageRank
and the topic recommendations return.
"""

from __future__ import annotations

# PageRank damping factor: the share of rank that follows edges each round.
DAMPING = 0.85

# Number of synchronous rounds for PageRank and for topic propagation.
ROUNDS = 10

# A user is interested in a topic when their own posting frequency is at least this.
INTEREST_THRESHOLD = 3.0

# The three posting topics, in the order that breaks ties across topics.
TOPICS = ("games", "movies", "music")

# Size of the most-followed and top-ranked reports.
TOP_K = 100
