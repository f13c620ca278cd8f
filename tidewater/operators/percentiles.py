"""Exact percentiles of groups that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, group: str, value: str, percents: Mapping[str, int], bin_width: int = 1000) -> DataFrame:
    """For each ``group``, the smallest integer ``value`` that at least so many percent do not exceed.

    ``percents`` maps result columns to percentages above 0. Values are counted first. Ranks are then
    counted over bins of ``bin_width``, and only the bin that holds a rank is looked at value by value,
    so no task sorts a whole group. NULL values are left out.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("bin", F.floor(F.col(value) / bin_width))
    by_bin = counts.groupBy(group, "bin").agg(F.sum("n").alias("in_bin"))
    upto = F.sum("in_bin").over(Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("in_bin").over(Window.partitionBy(group))
    ranks = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("total") * p / 100).alias("rank"))
                                for name, p in percents.items()]))
    # The product is exact, so a rank is only rounded up where the percentage falls between two rows.
    summed = by_bin.select(group, "bin", (upto - F.col("in_bin")).alias("below"), upto.alias("upto"), total.alias("total"))
    wanted = summed.select("*", ranks.alias("r")).where("r.rank > below and r.rank <= upto").select(group, "bin", "below", "r.*")
    within = F.sum("n").over(Window.partitionBy(group, "bin", "name").orderBy(value)) + F.col("below")
    hits = counts.join(wanted, [group, "bin"]).withColumn("seen", within).where("seen >= rank")
    return hits.groupBy(group).agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])
