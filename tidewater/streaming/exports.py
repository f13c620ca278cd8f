"""Watching archive export tasks while their polls arrive.

Polls may come late, twice or in any order, so a task's end is certain only once its time limit has passed.
Until then its polls are kept in a bucketed table; reports are committed to a second one, each task once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.logs import END_STATES, export_outcomes
from tidewater.sources.buckets import BucketedTable

EXPORT_STATUS_SCHEMA = ("task_id string, group_name string, from_ms bigint, to_ms bigint, destination string, "
                        "observed_at timestamp, status string")
POLLS = "task_id string, group_name string, from_ms bigint, observed_at timestamp, status string"
REPORTS = ("task_id string, group_name string, from_ms bigint, terminal_status string, outcome string, "
           "reported_at timestamp")


def task_reports(polls: DataFrame, limit_seconds: int) -> DataFrame:
    """How each task stands at its limit, ``limit_seconds`` after its first poll; later polls don't count.

    A task without an end state is ``timed_out``, or ``failed`` if every poll came back empty. It is
    reported at its end state, else at ``limit``.
    """
    limits = polls.groupBy("task_id").agg(F.min("observed_at").alias("first")).select(
        "task_id", F.timestamp_micros(F.unix_micros("first") + limit_seconds * 1_000_000).alias("limit"))
    counted = polls.join(limits, "task_id").where("observed_at <= limit")
    ends = counted.groupBy("task_id").agg(
        F.min(F.when(F.col("status").isin(*END_STATES), F.col("observed_at"))).alias("ended"), F.min("limit").alias("limit"))
    return export_outcomes(counted).join(ends, "task_id").select(
        "task_id", "group_name", "from_ms", "terminal_status",
        F.when(F.col("outcome") == "pending", "timed_out").otherwise(F.col("outcome")).alias("outcome"),
        F.coalesce("ended", "limit").alias("reported_at"), "limit")


class ExportWatch:
    """The polls and reports stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str, limit_seconds: int = 3600, buckets: int = 16):
        self.limit_seconds = limit_seconds
        self.polls = BucketedTable(spark, f"{root}/polls", ["task_id"], POLLS, buckets)
        self.reports = BucketedTable(spark, f"{root}/reports", ["task_id"], REPORTS, buckets)

    def write_batch(self, batch: DataFrame, batch_id: int = 0) -> None:
        """Keep the polls of a batch; repeated ones change nothing."""
        self.polls.update(batch.select(*self.polls.read([]).columns), lambda stored, new: stored.union(new).distinct())

    def report(self, until: str | None = None) -> DataFrame:
        """Report the tasks whose limit has passed at ``until`` (None: all) and that were not reported yet.

        Returns the new reports. They are stored whole or not at all, so a restart neither loses nor
        repeats one.
        """
        due = task_reports(self.polls.read(), self.limit_seconds)
        if until is not None:
            due = due.where(F.col("limit") <= F.lit(until).cast("timestamp"))
        new = due.drop("limit").join(self.reports.read().select("task_id"), "task_id", "left_anti")
        self.reports.update(new, lambda stored, found: stored.unionByName(found))
        return new
