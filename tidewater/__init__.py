"""tidewater: batch ETL, file ingest, change-stream, log-archive and inventory jobs on Spark.

Everything is expressed with DataFrames and Spark SQL so Catalyst can prune, push down and
re-plan. Transforms are plain functions that compose with ``DataFrame.transform``; jobs that
read tables and write outputs live in :mod:`tidewater.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
