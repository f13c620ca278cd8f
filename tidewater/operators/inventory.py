"""Inventory decisions: tag filters, tag- and clock-driven start/stop lists, newest images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import local_clock

POLICY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("tag_key", T.StringType(), True),  # NULL matches any key
    T.StructField("tag_value", T.StringType(), False),
    T.StructField("start_hhmm", T.StringType(), False),
    T.StructField("stop_hhmm", T.StringType(), False),
    T.StructField("up_state", T.StringType(), False),
    T.StructField("days", T.ArrayType(T.StringType()), False),
])

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday"]

# Availability policy: kind, tag key (None = any key), exact tag value, local start and
# stop time (HHMM), the state that counts as up, and the local days it applies.
AVAILABILITY_POLICY = [
    ("instance", None, '{"availability": "8x5"}', "0740", "1900", "running", WEEKDAYS),
    ("instance", None, '{"availability": "8x0"}', "0740", "2350", "running", WEEKDAYS),
    ("db_cluster", "Availability", "8x5", "0740", "1900", "available", WEEKDAYS),
    ("db_cluster", "Availability", "8x0", "0740", "2350", "available", WEEKDAYS),
    ("db_instance", "Availability", "8x5", "0700", "1900", "available", WEEKDAYS),
    ("db_instance", "Availability", "8x0", "0700", "2350", "available", WEEKDAYS),
]


def policy_table(spark: SparkSession, rows=AVAILABILITY_POLICY) -> DataFrame:
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def resource_tags(resources: DataFrame) -> DataFrame:
    """One row per (resource, tag); NULL or empty tag lists give no rows."""
    return resources.select("resource_id", "kind", "state", F.explode("tags").alias("__t")).select(
        "resource_id", "kind", "state", F.col("__t.key").alias("tag_key"), F.col("__t.value").alias("tag_value")
    )


def filter_tags(resources: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Distinct (resource, tag value) where a tag has exactly ``key`` and a listed value."""
    t = resource_tags(resources)
    return t.where((F.col("tag_key") == key) & F.col("tag_value").isin(*values)).select(
        "resource_id", "kind", "tag_value").distinct()


def availability_actions(resources: DataFrame, policy: DataFrame, now_utc: Column, tz: str) -> DataFrame:
    """START or STOP decisions per resource from its tag, state and the local clock.

    START when stopped and ``start <= now < stop``; STOP when up, ``now >= stop`` and
    ``now > start``; only on the policy's days. The policy is a handful of rows, so it is
    broadcast; tags are matched exactly, without trimming or case folding.
    """
    hhmm, day_name, _ = local_clock(now_utc, tz)
    p = policy.select(
        F.col("kind").alias("p_kind"), F.col("tag_key").alias("p_key"), F.col("tag_value").alias("p_value"),
        "start_hhmm", "stop_hhmm", "up_state", "days")
    t = resource_tags(resources)
    m = t.join(
        F.broadcast(p),
        (t["kind"] == p["p_kind"]) & (t["tag_value"] == p["p_value"])
        & (p["p_key"].isNull() | (t["tag_key"] == p["p_key"])),
        "inner",
    )
    on_day = F.array_contains(F.col("days"), day_name)
    action = (
        F.when(on_day & (F.col("state") == "stopped") & (F.col("start_hhmm") <= hhmm) & (hhmm < F.col("stop_hhmm")),
               F.lit("START"))
        .when(on_day & (F.col("state") == F.col("up_state")) & (hhmm >= F.col("stop_hhmm"))
              & (hhmm > F.col("start_hhmm")), F.lit("STOP"))
    )
    return m.select("resource_id", "kind", action.alias("action")).where(F.col("action").isNotNull()).distinct()


def ignored_schedule_tags(resources: DataFrame, policy: DataFrame, schedules: Sequence[str]) -> DataFrame:
    """Tags that name one of ``schedules``, in any letter case, but match no policy row of their kind.

    ``scheduled`` tells whether another tag of the same resource is obeyed. Only kinds that the
    policy covers count. The policy is a handful of rows, so it is broadcast.
    """
    p = policy.select(F.col("kind").alias("p_kind"), F.col("tag_key").alias("p_key"), F.col("tag_value").alias("p_value"))
    by_kind = p.groupBy(F.col("p_kind").alias("kind")).agg(F.collect_set(F.struct("p_key", "p_value")).alias("rules"))

    def obeyed(tag: Column) -> Column:
        return F.exists("rules", lambda r: (r.p_value == tag.value) & (r.p_key.isNull() | r.p_key.eqNullSafe(tag.key)))

    tags = F.filter("tags", lambda t: t.value.isNotNull())
    r = resources.join(F.broadcast(by_kind), "kind").select("resource_id", "kind", "rules", tags.alias("tags"))
    ignored = F.filter("tags", lambda t: ~obeyed(t) & t.value.rlike("(?i)" + "|".join(schedules)))
    return r.select("resource_id", "kind", F.explode(F.array_distinct(ignored)).alias("t"),
                    F.exists("tags", obeyed).alias("scheduled")).select(
        "resource_id", "kind", F.col("t.key").alias("tag_key"), F.col("t.value").alias("tag_value"), "scheduled").distinct()


def action_summary(actions: DataFrame) -> DataFrame:
    """Count and sorted id list per resource kind and action."""
    return actions.groupBy("kind", "action").agg(
        F.count_distinct("resource_id").cast("bigint").alias("resources"),
        F.sort_array(F.collect_set("resource_id")).alias("resource_ids"),
    )
