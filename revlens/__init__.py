"""revlens: product-review analytics on Apache Spark.

The library turns raw review records into a typed review table and answers
the questions a shop asks of it: which products are best (Bayesian ranking),
what a user should try next (user-based collaborative filtering), how a
product's mean score moves over years and months, and which reviewers write
the most helpful reviews. Every operator is a plain function from DataFrames
to a DataFrame built from Spark's own expressions, so Catalyst plans, prunes
and pushes down the whole job.

Packages:

* ``revlens.functions`` - column expressions (helpfulness percentage, UTC
  calendar, record parsing, rounding).
* ``revlens.sources`` - readers and writers: the typed review table, raw
  record scans, gzip Latin-1 dumps, incremental merges and CSV export.
* ``revlens.operators`` - ranking, trends, helpfulness, recommendation,
  neighbourhoods and sampling.
* ``revlens.plans`` - whole jobs: the command reports, batch request
  answering, command scripts and the timing script.
* ``revlens.streaming`` - Structured Streaming versions of the ingest and the
  live aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
