"""Link analysis on large directed graphs with Spark DataFrames.

Subpackages:

* ``sources``: loading edge tables, parsing edge-list and labelled text, text sinks.
* ``functions``: column-level helpers: parsing, hashing, sparse vector algebra, error metrics.
* ``operators``: graph structure, PageRank by power, static and tolerance-driven iteration,
  random walks.
* ``plans``: complete jobs over the crawl tables, each a function of (session, folder).
* ``streaming``: Structured Streaming ingest and running counts.
"""
