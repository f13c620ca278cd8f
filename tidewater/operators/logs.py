"""Log catalogue operators: active groups, archive layout, audits and export outcomes.

Log groups, streams and events are three flat tables. Every per-group reduction is a
partial aggregation (``min`` over a struct instead of a ranking window), so a group with
a large share of the streams or events never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import archive_key, group_key
from tidewater.functions.time import DAY_MS, day_key_of_ms

END_STATES = ("COMPLETED", "FAILED", "CANCELLED", "PENDING_CANCEL")
FAILING_STATES = ("FAILED", "CANCELLED", "PENDING_CANCEL")


def top_streams(streams: DataFrame) -> DataFrame:
    """Per group, the stream with the greatest ``last_event_ms`` (NULLs last, ties to the
    smallest ``stream_name``): ``group_name, last_event_ms, stream_name``."""
    key = F.struct(
        F.col("last_event_ms").isNull().alias("__null"),
        (-F.col("last_event_ms")).alias("__neg"),
        F.col("stream_name").alias("stream_name"),
        F.col("last_event_ms").alias("last_event_ms"),
    )
    return streams.groupBy("group_name").agg(F.min(key).alias("__top")).select(
        "group_name", F.col("__top.last_event_ms").alias("last_event_ms"), F.col("__top.stream_name").alias("stream_name")
    )


def active_groups(streams: DataFrame, day_start_ms: int, day_end_ms: int, mode: str = "since_start") -> DataFrame:
    """Groups whose top stream is recent enough; NULL times never qualify.

    ``since_start``: last event at or after the day's first millisecond.
    ``within_day``: last event inside the day. ``after_end``: after the day's last millisecond.
    """
    top = top_streams(streams)
    last = F.col("last_event_ms")
    if mode == "since_start":
        cond = last >= F.lit(day_start_ms)
    elif mode == "within_day":
        cond = (last >= F.lit(day_start_ms)) & (last <= F.lit(day_end_ms))
    elif mode == "after_end":
        cond = last > F.lit(day_end_ms)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return top.where(last.isNotNull() & cond)


def non_empty_groups(groups: DataFrame, streams: DataFrame, group_prefix: str, stream_prefix: str) -> DataFrame:
    """Groups with the prefix holding at least one stream whose name has ``stream_prefix``."""
    g = groups.where(F.col("group_name").startswith(group_prefix)).select("group_name")
    s = streams.where(
        F.col("group_name").startswith(group_prefix) & F.col("stream_name").startswith(stream_prefix)
    ).select("group_name")
    return g.join(s, on="group_name", how="left_semi")


def day_events(events: DataFrame, groups: DataFrame, day_start_ms: int, day_end_ms: int, day_key: str) -> DataFrame:
    """One day's events of the listed groups in archive layout.

    The ms range filters the raw column, so it reaches the Parquet scan; the group list is
    one row per group and is semi-joined (broadcast when AQE measures it small).
    """
    sel = events.where((F.col("event_ms") >= F.lit(day_start_ms)) & (F.col("event_ms") <= F.lit(day_end_ms)))
    sel = sel.join(groups.select("group_name").distinct(), on="group_name", how="left_semi")
    return sel.select(
        F.lit(day_key).alias("day"),
        group_key(F.col("group_name")).alias("group_key"),
        "group_name",
        "stream_name",
        "event_ms",
        "message",
    )


def archive_layout(events: DataFrame) -> DataFrame:
    """Every event under its own UTC event day and group key (late events included)."""
    return events.select(
        day_key_of_ms(F.col("event_ms")).alias("day"),
        group_key(F.col("group_name")).alias("group_key"),
        "group_name",
        "stream_name",
        "event_ms",
        "message",
    )


def audit_groups(expected: DataFrame, archived_day: DataFrame, day_key: str) -> DataFrame:
    """Per expected group: its key, the day, archived row count and a copied flag.

    A row counts for a group only if it carries that ``group_name``; a folder shared by a
    different group with the same key does not.
    """
    found = archived_day.groupBy("group_name").agg(F.count(F.lit(1)).alias("events"))
    return (
        expected.join(found, on="group_name", how="left")
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint"))
        .withColumn("group_key", group_key(F.col("group_name")))
        .withColumn("day", F.lit(day_key))
        .withColumn("copied", F.col("events") > 0)
    )


def export_requests(groups: DataFrame, day_start_ms: int, day_end_ms: int, day_key: str,
                    root: str = "archive") -> DataFrame:
    """One export request per group for the day: its ms range and archive destination."""
    return groups.select(
        "group_name",
        group_key(F.col("group_name")).alias("group_key"),
        F.lit(day_start_ms).alias("from_ms"),
        F.lit(day_end_ms).alias("to_ms"),
        archive_key(root, F.lit(day_key), F.col("group_name")).alias("destination"),
    )


def export_layout_check(status: DataFrame, root: str = "archive") -> DataFrame:
    """Per export task: whether it covers one whole UTC day and targets that day's folder.

    Each task's first reported request fields are compared with the expected layout
    ``root/<unpadded day of from_ms>/<group key>`` and ``to_ms = from_ms + 1 day - 1 ms``.
    """
    tasks = status.groupBy("task_id").agg(
        F.min(F.struct("observed_at", "group_name", "from_ms", "to_ms", "destination")).alias("__t"))
    t = tasks.select("task_id", *[F.col("__t").getField(c).alias(c)
                                  for c in ["group_name", "from_ms", "to_ms", "destination"]])
    expected = archive_key(root, day_key_of_ms(F.col("from_ms")), F.col("group_name"))
    whole_day = (F.pmod(F.col("from_ms"), F.lit(DAY_MS)) == 0) & (F.col("to_ms") == F.col("from_ms") + F.lit(DAY_MS - 1))
    return t.select("task_id", "group_name", "from_ms", "to_ms", "destination",
                    expected.alias("expected_destination"),
                    F.coalesce(whole_day & (F.col("destination") == expected), F.lit(False)).alias("layout_ok"))


def export_outcomes(status: DataFrame) -> DataFrame:
    """Each export task's first end state and its outcome.

    The end state with the earliest ``observed_at`` wins; at a tie a failing state beats
    COMPLETED, then the alphabetically first. COMPLETED succeeds; a failing end state, or
    a task whose every poll returned nothing, fails; anything else is pending.
    """
    st = F.col("status")
    first_end = F.min(F.when(st.isin(*END_STATES), F.struct(
        F.col("observed_at").alias("t"), (st == "COMPLETED").alias("c"), st.alias("s"))))
    agg = status.groupBy("task_id").agg(
        F.min("group_name").alias("group_name"),
        F.min("from_ms").alias("from_ms"),
        first_end.alias("__end"),
        F.count(st).alias("__seen"),
    )
    terminal = F.col("__end.s")
    outcome = (
        F.when(terminal == "COMPLETED", "succeeded")
        .when(terminal.isin(*FAILING_STATES), "failed")
        .when(F.col("__seen") == 0, "failed")
        .otherwise("pending")
    )
    return agg.select("task_id", "group_name", "from_ms", terminal.alias("terminal_status"), outcome.alias("outcome"))


def exported_days(status: DataFrame) -> DataFrame:
    """(group_name, from_ms, exported_at): each group's UTC days that an export task completed, and when the
    first such task was first seen complete. Tasks that don't start with a day are passed over."""
    seen = status.where(F.col("status") == "COMPLETED").groupBy("task_id").agg(F.min("observed_at").alias("at"))
    done = export_outcomes(status).where((F.col("outcome") == "succeeded") & (F.pmod(F.col("from_ms"), F.lit(DAY_MS)) == 0))
    return done.join(seen, "task_id").groupBy("group_name", "from_ms").agg(F.min("at").alias("exported_at"))


def lacking_copies(events: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows of ``events`` that ``archive`` lacks, as often as it lacks them; both in the archive's layout.

    Copies are counted by a digest of the message, so texts travel only for the rows that are lacking.
    """
    key = ["day", "group_name", "stream_name", "event_ms", "__digest"]

    def digested(df: DataFrame) -> DataFrame:
        return df.withColumn("__digest", F.unhex(F.sha2("message", 256)))

    counted = digested(events).select(*key, F.lit(1).alias("n")).union(digested(archive).select(*key, F.lit(-1).alias("n")))
    lacking = counted.groupBy(*key).agg(F.sum("n").alias("__lacking")).where("__lacking > 0").alias("l")
    e = digested(events).alias("e")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}")) for c in key]
    one_each = e.join(lacking, same).select("e.*", "__lacking").dropDuplicates(key)
    return one_each.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__lacking"))).select(*events.columns)


def groups_to_reexport(outcomes: DataFrame) -> DataFrame:
    """(group, from_ms) pairs with a failed task and no succeeded one, with their task count."""
    agg = outcomes.groupBy("group_name", "from_ms").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("outcome") == "failed").alias("__failed"),
        F.count_if(F.col("outcome") == "succeeded").alias("__ok"),
    )
    return agg.where((F.col("__failed") > 0) & (F.col("__ok") == 0)).select(
        "group_name", "from_ms", F.to_date(F.timestamp_millis(F.col("from_ms"))).alias("day"), F.col("tasks").cast("bigint")
    )


def unexported_events(events: DataFrame, exported: DataFrame) -> DataFrame:
    """Events whose group and UTC day are not in ``exported`` (group_name, from_ms: the day's start)."""
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(DAY_MS))
    return events.withColumn("from_ms", start).join(exported.distinct(), ["group_name", "from_ms"], "left_anti").drop("from_ms")


def volume_by_group_day(events: DataFrame) -> DataFrame:
    """Events, message bytes and late arrivals per group and UTC event day."""
    day_start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(DAY_MS))
    return (
        events.select(
            "group_name",
            F.to_date(F.timestamp_millis(F.col("event_ms"))).alias("day"),
            F.octet_length("message").alias("__bytes"),
            (F.col("ingest_ms") >= day_start + F.lit(DAY_MS)).alias("__late"),
        )
        .groupBy("group_name", "day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.coalesce(F.sum("__bytes"), F.lit(0)).cast("bigint").alias("message_bytes"),
            F.count_if("__late").cast("bigint").alias("late_events"),
        )
    )


def inactive_groups(groups: DataFrame, streams: DataFrame, active: DataFrame) -> DataFrame:
    """Catalogued groups not in ``active``, with their newest stream time and stream count."""
    stats = streams.groupBy("group_name").agg(
        F.max("last_event_ms").alias("last_event_ms"), F.count(F.lit(1)).alias("streams")
    )
    return (
        groups.select("group_name")
        .join(active.select("group_name"), on="group_name", how="left_anti")
        .join(stats, on="group_name", how="left")
        .select("group_name", "last_event_ms", F.coalesce(F.col("streams"), F.lit(0)).cast("bigint").alias("streams"))
    )


def late_after_export(events: DataFrame, day_start_ms: int, day_end_ms: int, export_ms: int) -> DataFrame:
    """Events of the day that were ingested after the export ran."""
    return events.where(
        (F.col("event_ms") >= F.lit(day_start_ms))
        & (F.col("event_ms") <= F.lit(day_end_ms))
        & (F.col("ingest_ms") > F.lit(export_ms))
    ).select("group_name", "stream_name", "event_ms", "ingest_ms")


def stream_drift(streams: DataFrame, events: DataFrame) -> DataFrame:
    """Each stream's reported last event time against the newest stored event."""
    newest = events.groupBy("group_name", "stream_name").agg(F.max("event_ms").alias("max_event_ms"))
    return streams.select("group_name", "stream_name", "last_event_ms").join(
        newest, on=["group_name", "stream_name"], how="left"
    ).withColumn("drift_ms", F.col("last_event_ms") - F.col("max_event_ms"))
