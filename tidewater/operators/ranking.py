"""Ranking, numbering and latest-record selection that scale past one task.

A window without a partition key runs in a single task, so global orders are built from
range partitions: each partition is numbered locally and shifted by the row counts of the
partitions before it (one small table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq_no",
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps in ``order`` (which should be unique).

    The range-partitioned rows are written to the shared work folder with their partition's
    number first, so that the counts and the local numbers are taken from one copy.
    """
    n = partitions or _shuffle_partitions(df)
    path = work_dir(df.sparkSession, "sequence")
    df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition, so this single-partition window is bounded by n.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return (
        ranged.withColumn("__local", local)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
        .drop("__part", "__local", "__offset")
    )


def dense_rank_desc(df: DataFrame, col: str, name: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Dense rank, highest first, overall or within ``by`` groups (NULL is its own group):
    1 + number of distinct larger non-NULL values. A NULL value gets a NULL rank.

    Values are de-duplicated first (a partial aggregation), so ranking touches distinct
    values only: overall through :func:`with_sequence` (no single-task window), per group
    through a window over that group's distinct values. Ranks are joined back to the rows.
    """
    values = df.select(*by, col).where(F.col(col).isNotNull()).distinct()
    if not by:
        ranked = with_sequence(values, [F.col(col).desc()], name).withColumn(name, F.col(name).cast("int"))
        return df.join(ranked, on=col, how="left")
    w = Window.partitionBy(*[F.col(b) for b in by]).orderBy(F.col(col).desc())
    ranked = values.withColumn(name, F.row_number().over(w).cast("int")).select(
        *[F.col(b).alias(f"__r_{b}") for b in by], F.col(col).alias("__r_v"), name)
    cond = [df[b].eqNullSafe(ranked[f"__r_{b}"]) for b in by] + [df[col] == ranked["__r_v"]]
    return df.join(ranked, on=cond, how="left").drop(*[f"__r_{b}" for b in by], "__r_v")


def nth_highest(df: DataFrame, col: str, n: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """The n-th highest distinct non-NULL value, overall or per ``by`` group.

    Groups (or the whole table) with fewer than ``n`` distinct values give no row. Values
    are de-duplicated per group first, a partial aggregation, so a hot group shrinks to
    its distinct values before the ranking window.
    """
    values = df.select(*by, col).where(F.col(col).isNotNull()).distinct()
    if not by:
        return values.orderBy(F.col(col).desc()).offset(n - 1).limit(1)
    w = Window.partitionBy(*[F.col(b) for b in by]).orderBy(F.col(col).desc())
    return values.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == n).drop("__r")


def latest_record(df: DataFrame, ts: str, tiebreak: str, by: Sequence[str] = (),
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Per group (or overall) the row with the greatest ``ts``, ties to the smallest ``tiebreak``.

    Rows with a NULL ``ts`` are not candidates. Per group this is one ``min`` over a struct,
    which aggregates partially and is safe under skew; overall it is a top-1 sort.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in by]
    cand = df.where(F.col(ts).isNotNull())
    if not by:
        return cand.orderBy(F.col(ts).desc(), F.col(tiebreak).asc()).limit(1).select(*cols)
    key = F.struct(
        (-F.unix_micros(F.col(ts).cast("timestamp"))).alias("__k"),
        F.col(tiebreak).alias("__t"),
        *[F.col(c).alias(c) for c in cols],
    )
    return cand.groupBy(*by).agg(F.min(key).alias("__best")).select(
        *by, *[F.col("__best").getField(c).alias(c) for c in cols]
    )


def preview(df: DataFrame, n: int = 20, order: Sequence[Column] = ()) -> DataFrame:
    """A bounded look at a result (a top-n report)."""
    return (df.orderBy(*order) if order else df).limit(n)
