"""Helpers that the training-data operators share: staging, label folds and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir

FOLDS = 5
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def use_short_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about 8 MB, unless the session has a limit of its own.

    Spark's default is 64 MB. An executor holds a batch several times, as it grows and as it is copied to a
    worker, and does so for every running task; long texts and token lists fill it up.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps read one fixed copy, and a lost executor costs only the
    tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def held_out(key: str | Column) -> Column:
    """Whether a row belongs to the fifth of all keys that no model may learn from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % FOLDS == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (src, dst: bigint) with the smallest vertex it can reach.

    Returns (id, component) for each vertex that has an edge. Every round joins each vertex to
    the smallest of its neighbours and then to that neighbour's own smallest, so chains halve
    and the number of rounds follows the logarithm of the longest one. A vertex with very many
    neighbours only meets partial ``min`` aggregations and joins that adaptive execution splits.
    Rows with a NULL end and loops are ignored.
    """
    edges = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint")).where("src <> dst")
    graph = staged(edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(),
                   "components")
    before, now = None, _digest(graph)
    while now != before:
        # Each vertex's smallest neighbour; its larger neighbours are linked to that one.
        both = graph.select(F.col("hi").alias("v"), F.col("lo").alias("u")).union(
            graph.select(F.col("lo").alias("v"), F.col("hi").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = graph.join(least.withColumnRenamed("v", "lo"), "lo").select("hi", F.col("m").alias("lo"))
        # Then each vertex keeps one link down, and its other lower neighbours link to that one.
        down = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(down, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        graph = staged(small.union(down.select("hi", F.col("m").alias("lo"))).distinct(), "components")
        before, now = now, _digest(graph)
    # The graph is now a set of stars: every vertex points at its component's smallest.
    return graph.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        graph.select("lo", "lo").distinct())


def _digest(graph: DataFrame) -> tuple:
    return tuple(graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
