"""Log archival jobs: find active groups, archive a day, audit it, and size exports.

The archived day is the UTC date before ``as_of``. Archive folders are laid out as
``day=<unpadded date>/group_key=<group with slashes as hyphens>`` and keep the real group
name as a column, because two groups can map to the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import fan_out
from tidewater.functions.time import DAY_MS, day_bounds_ms, day_key_of_ms, epoch_ms_of, previous_day, unpadded_day
from tidewater.operators import logs as ops
from tidewater.operators.transforms import pack_manifest, route_rows
from tidewater.session import list_names, settings, use_utc, work_dir
from tidewater.sources.sinks import write_partitioned
from tidewater.streaming.exports import EXPORT_STATUS_SCHEMA, ExportWatch
from tidewater.streaming.files import run_batches
from tidewater.tables import read_table, stream_table

AS_OF = "2026-03-20T06:00:00Z"

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("group_key", T.StringType()),
])
ARCHIVE_COLUMNS = ["day", "group_key", "group_name", "stream_name", "event_ms", "message"]

# Workflow routes by status code: exact text match, first match wins.
STEP_ROUTES = [("200", "Push to S3"), ("-1", "Fail State")]
STEP_DEFAULT_ROUTE = "DefaultState"


def _day(as_of: str) -> tuple[int, int, str]:
    start, end = day_bounds_ms(as_of)
    return start, end, unpadded_day(previous_day(as_of))


def read_archive(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Archived events; with ``day`` only that day's folders are listed and read.

    One job lists all days side by side, each with its groups in one task. Archives written by a stream
    have a list of their files instead.
    """
    names, reader = list_names(spark, root), spark.read.schema(ARCHIVE_SCHEMA)
    days = [f"{root}/{n}" for n in names if (n.startswith("day=") if day is None else n == f"day={day}")]
    if "_spark_metadata" in names or not days:
        df = reader.parquet(root)
    else:
        with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "0"}):
            df = reader.option("basePath", root).parquet(*days)
    if day is not None:
        df = df.where(F.col("day") == day)
    return df.select(*ARCHIVE_COLUMNS)


def archive_events(spark: SparkSession, events: DataFrame, groups: DataFrame, root: str, as_of: str) -> str:
    """Write one day's events of ``groups`` under ``root``; returns the day key.

    One job covers all groups; re-running replaces the whole day, groups that are no longer active included.
    """
    start, end, key = _day(as_of)
    rows = ops.day_events(events, groups, start, end, key).drop("day").hint("rebalance", "group_key")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("group_key")
     .parquet(f"{root}/day={key}"))
    return key


# --- jobs -----------------------------------------------------------------------------------

def active_log_groups(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Groups whose most recent stream had an event since the start of the previous UTC day."""
    use_utc(spark)
    start, end, _ = _day(as_of)
    return ops.active_groups(read_table(spark, sf_dir, "log_streams"), start, end, "since_start")


def active_log_groups_today(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Groups whose most recent stream had an event after the previous UTC day ended."""
    use_utc(spark)
    start, end, _ = _day(as_of)
    return ops.active_groups(read_table(spark, sf_dir, "log_streams"), start, end, "after_end")


def non_empty_log_groups(spark: SparkSession, sf_dir: str, group_prefix: str = "/app/",
                         stream_prefix: str = "2026/03/1") -> DataFrame:
    """Groups with a name prefix holding a stream with a stream-name prefix."""
    return ops.non_empty_groups(read_table(spark, sf_dir, "log_groups"), read_table(spark, sf_dir, "log_streams"),
                                group_prefix, stream_prefix)


def archive_log_day(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Copy the previous day's events of the active groups into the archive; read it back."""
    use_utc(spark)
    root = root or work_dir(spark, "log-archive")
    groups = active_log_groups(spark, sf_dir, as_of)
    key = archive_events(spark, read_table(spark, sf_dir, "log_events"), groups, root, as_of)
    return read_archive(spark, root, key)


def _audit(spark: SparkSession, sf_dir: str, as_of: str, archive_root: str | None) -> DataFrame:
    groups = active_log_groups(spark, sf_dir, as_of)
    _, _, key = _day(as_of)
    if archive_root is None:
        archive_root = work_dir(spark, "log-archive")
        archive_events(spark, read_table(spark, sf_dir, "log_events"), groups, archive_root, as_of)
    verdict = ops.audit_groups(groups, read_archive(spark, archive_root, key), key)
    table = work_dir(spark, "archive-audit")
    verdict.write.parquet(table)
    return spark.read.parquet(table)


def audit_log_archive(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, archive_root: str | None = None) -> DataFrame:
    """Flag each active group as archived or not for the archived day (a stored verdict).

    ``archive_root`` audits an existing archive; without it the day is archived first.
    """
    use_utc(spark)
    return _audit(spark, sf_dir, as_of, archive_root).select("group_name", "group_key", "day", "copied")


def missing_archive_groups(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                           archive_root: str | None = None) -> DataFrame:
    """Active groups the day's archive does not contain."""
    use_utc(spark)
    return _audit(spark, sf_dir, as_of, archive_root).where(~F.col("copied")).select("group_name", "group_key")


def archive_yesterdays_logs(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The whole archival run: discover active groups, hand them on as a table, archive the
    day by group, then audit the written folders."""
    use_utc(spark)
    handoff = work_dir(spark, "active-groups")
    active_log_groups(spark, sf_dir, as_of).write.parquet(handoff)
    groups = spark.read.parquet(handoff)
    root = work_dir(spark, "log-archive")
    key = archive_events(spark, read_table(spark, sf_dir, "log_events"), groups, root, as_of)
    verdict = ops.audit_groups(groups, read_archive(spark, root, key), key)
    return verdict.select("group_name", "last_event_ms", "stream_name", "events", "copied")


def active_groups_manifest(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The active groups as one JSON manifest of three aligned lists, ordered by name."""
    groups = active_log_groups(spark, sf_dir, as_of)
    return pack_manifest(groups, "group_name", [
        ("LogGroupName", "group_name"), ("LastEventTime", "last_event_ms"), ("StreamName", "stream_name")])


def export_requests(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, root: str = "archive") -> DataFrame:
    """Export requests for the archived day: one per active group, with its ms range and
    destination folder, ready for an export step."""
    use_utc(spark)
    start, end, key = _day(as_of)
    return ops.export_requests(active_log_groups(spark, sf_dir, as_of), start, end, key, root)


def unexported_active_groups(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, root: str = "archive") -> DataFrame:
    """Export requests of the archived day for active groups that have no export task for
    that day yet (any status), so they can be sent."""
    use_utc(spark)
    start, _, _ = _day(as_of)
    tasks = read_table(spark, sf_dir, "export_status").where(F.col("from_ms") == F.lit(start)).select("group_name")
    return export_requests(spark, sf_dir, as_of, root).join(tasks, on="group_name", how="left_anti")


def export_layout_check(spark: SparkSession, sf_dir: str, root: str = "archive") -> DataFrame:
    """Whether each export task covers one whole UTC day and targets that day's folder."""
    use_utc(spark)
    return ops.export_layout_check(read_table(spark, sf_dir, "export_status"), root)


def export_task_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each export task's first end state and outcome."""
    return ops.export_outcomes(read_table(spark, sf_dir, "export_status"))


def groups_needing_reexport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and day pairs whose exports all failed, to export again."""
    use_utc(spark)
    return ops.groups_to_reexport(export_task_outcomes(spark, sf_dir))


def backfill_log_archive(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Archive every past day of every group that no export task covered successfully.

    Returns the recovered groups and days, counted in the archive at ``root`` (by default a new
    one). What it holds of other groups stays, also where they share a folder with a missing one.
    """
    use_utc(spark)
    root = root or work_dir(spark, "log-archive")
    _, last_ms, _ = _day(as_of)
    done = export_task_outcomes(spark, sf_dir).where(F.col("outcome") == "succeeded").select("group_name", "from_ms")
    events = read_table(spark, sf_dir, "log_events").where(F.col("event_ms") <= F.lit(last_ms))
    missing = ops.unexported_events(events, done)
    pairs_path = work_dir(spark, "missing-days")
    ops.archive_layout(missing).select("day", "group_key", "group_name").distinct().write.parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    rows = ops.archive_layout(missing)
    if list_names(spark, root):
        # Folders are replaced whole, so other groups' rows in them are copied first.
        others = read_archive(spark, root).join(pairs.select("day", "group_key").distinct(), ["day", "group_key"], "left_semi").join(
            pairs, ["day", "group_key", "group_name"], "left_anti")
        kept = work_dir(spark, "kept-archive-rows")
        others.write.parquet(kept)
        rows = rows.unionByName(spark.read.schema(others.schema).parquet(kept))
    write_partitioned(rows, root, ["day", "group_key"])
    found = read_archive(spark, root).join(pairs, ["day", "group_key", "group_name"], "left_semi")
    return found.groupBy("group_name", "day", "group_key").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(F.octet_length("message")), F.lit(0)).alias("message_bytes"))


def repair_log_archive(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Add the events that reached the log after their day was exported to the archive at ``root``.

    Returns for each exported group and day with events how many rows the archive held and how many were
    added. Repeated events count as often as they are stored. Files are only ever added, and what to add
    follows from what the archive holds, so a run that stopped half-way can simply be repeated. Without
    ``root``, the archive is first written as the exports left it.
    """
    use_utc(spark)
    days = ops.exported_days(read_table(spark, sf_dir, "export_status"))
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(DAY_MS))
    events = read_table(spark, sf_dir, "log_events").withColumn("from_ms", start).join(days, ["group_name", "from_ms"])
    if root is None:
        root = work_dir(spark, "log-archive")
        in_time = F.col("ingest_ms") * 1000 <= F.unix_micros("exported_at")
        write_partitioned(ops.archive_layout(events.where(in_time)), root, ["day", "group_key"])
    pairs = days.select(day_key_of_ms(F.col("from_ms")).alias("day"), "group_name")
    held = read_archive(spark, root).join(pairs, ["day", "group_name"], "left_semi").select(*ARCHIVE_COLUMNS)
    stored = ops.archive_layout(events)
    found, report = work_dir(spark, "late-events"), work_dir(spark, "archive-repair")
    ops.lacking_copies(stored, held).write.parquet(found)
    late = spark.read.schema(stored.schema).parquet(found)
    parts = [df.select("group_name", "day", *[F.lit(int(i == j)).alias(c) for j, c in enumerate(("stored", "held", "added"))])
             for i, df in enumerate((stored, held, late))]
    parts[0].union(parts[1]).union(parts[2]).groupBy("group_name", "day").agg(
        *[F.sum(c).alias(c) for c in ("stored", "held", "added")]).where("stored > 0").drop("stored").write.parquet(report)
    write_partitioned(late, root, ["day", "group_key"], dynamic=False)
    return spark.read.parquet(report)


def export_task_alerts(spark: SparkSession, sf_dir: str, root: str | None = None, until: str | None = None) -> DataFrame:
    """Follow the polls of export tasks as a stream and report each task once, when its time limit has passed.

    ``until`` is the present; without it all limits count as passed. Pass a stable ``root`` so that later
    runs go on with the polls that are new and report only tasks that were not reported before.
    """
    use_utc(spark)
    root = root or work_dir(spark, "export-watch")
    watch = ExportWatch(spark, root)
    polls = stream_table(spark, sf_dir, "export_status", EXPORT_STATUS_SCHEMA, maxFilesPerTrigger=100)
    run_batches(polls, watch.write_batch, f"{root}/_checkpoint", every=None).awaitTermination()
    watch.report(until)
    return watch.reports.read()


def fan_out_work_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One work row per element of each run's ``logGroups`` list, position kept."""
    runs = read_table(spark, sf_dir, "step_runs")
    return fan_out(runs, "payload", "$.logGroups", keep=["run_id"], pos="pos", value="group_name")


def route_step_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each workflow run by its status code."""
    runs = read_table(spark, sf_dir, "step_runs")
    return runs.select("run_id", "status_code",
                       route_rows(F.col("status_code"), STEP_ROUTES, STEP_DEFAULT_ROUTE).alias("route"))


def log_volume_by_group_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events, message bytes and late arrivals per group and UTC day, to size exports."""
    use_utc(spark)
    return ops.volume_by_group_day(read_table(spark, sf_dir, "log_events"))


def inactive_log_groups(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Catalogued groups that are not active for the archived day, with stream stats."""
    active = active_log_groups(spark, sf_dir, as_of)
    return ops.inactive_groups(read_table(spark, sf_dir, "log_groups"), read_table(spark, sf_dir, "log_streams"), active)


def late_events_after_export(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Events of the archived day that arrived after the export ran at ``as_of``."""
    start, end, _ = _day(as_of)
    return ops.late_after_export(read_table(spark, sf_dir, "log_events"), start, end, epoch_ms_of(as_of))


def dedupe_log_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log events without exact repeats."""
    return read_table(spark, sf_dir, "log_events").distinct()


def stream_last_event_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stream's reported last event time against its newest stored event."""
    return ops.stream_drift(read_table(spark, sf_dir, "log_streams"), read_table(spark, sf_dir, "log_events"))


# --- SQL statement of each result (DuckDB, tables registered as views) --------------------------------------

_TOP_STREAMS_SQL = """
WITH top AS (
  SELECT group_name, last_event_ms, stream_name,
         row_number() OVER (PARTITION BY group_name
                            ORDER BY last_event_ms DESC NULLS LAST, stream_name) AS rn
  FROM log_streams
), active AS (
  SELECT group_name, last_event_ms, stream_name FROM top
  WHERE rn = 1 AND last_event_ms >= epoch_ms(TIMESTAMP '2026-03-19 00:00:00')
)"""

ACTIVE_LOG_GROUPS_SQL = _TOP_STREAMS_SQL + "\nSELECT * FROM active"

ACTIVE_LOG_GROUPS_TODAY_SQL = _TOP_STREAMS_SQL + """
SELECT group_name, last_event_ms, stream_name FROM top
WHERE rn = 1 AND last_event_ms > epoch_ms(TIMESTAMP '2026-03-19 23:59:59.999')"""

NON_EMPTY_LOG_GROUPS_SQL = """
SELECT g.group_name FROM log_groups g
WHERE starts_with(g.group_name, '/app/')
  AND EXISTS (SELECT 1 FROM log_streams s
              WHERE s.group_name = g.group_name AND starts_with(s.stream_name, '2026/03/1'))"""

ARCHIVE_LOG_DAY_SQL = _TOP_STREAMS_SQL + """
SELECT '2026-3-19' AS day, replace(e.group_name, '/', '-') AS group_key, e.group_name,
       e.stream_name, e.event_ms, e.message
FROM log_events e
WHERE e.group_name IN (SELECT group_name FROM active)
  AND e.event_ms BETWEEN epoch_ms(TIMESTAMP '2026-03-19 00:00:00')
                     AND epoch_ms(TIMESTAMP '2026-03-19 23:59:59.999')"""

_ARCHIVE_COUNTS_SQL = _TOP_STREAMS_SQL + """, counts AS (
  SELECT a.group_name, a.last_event_ms, a.stream_name,
         (SELECT count(*) FROM log_events e
          WHERE e.group_name = a.group_name
            AND e.event_ms BETWEEN epoch_ms(TIMESTAMP '2026-03-19 00:00:00')
                               AND epoch_ms(TIMESTAMP '2026-03-19 23:59:59.999'))::BIGINT AS events
  FROM active a
)"""

AUDIT_LOG_ARCHIVE_SQL = _ARCHIVE_COUNTS_SQL + """
SELECT group_name, replace(group_name, '/', '-') AS group_key, '2026-3-19' AS day, events > 0 AS copied
FROM counts"""

MISSING_ARCHIVE_GROUPS_SQL = _ARCHIVE_COUNTS_SQL + """
SELECT group_name, replace(group_name, '/', '-') AS group_key FROM counts WHERE events = 0"""

ARCHIVE_YESTERDAYS_LOGS_SQL = _ARCHIVE_COUNTS_SQL + """
SELECT group_name, last_event_ms, stream_name, events, events > 0 AS copied FROM counts"""

EXPORT_REQUESTS_SQL = _TOP_STREAMS_SQL + """
SELECT group_name, replace(group_name, '/', '-') AS group_key,
       epoch_ms(TIMESTAMP '2026-03-19 00:00:00') AS from_ms, epoch_ms(TIMESTAMP '2026-03-19 23:59:59.999') AS to_ms,
       'archive/2026-3-19/' || replace(group_name, '/', '-') AS destination
FROM active"""

UNEXPORTED_ACTIVE_GROUPS_SQL = EXPORT_REQUESTS_SQL + """
WHERE group_name NOT IN (SELECT group_name FROM export_status
                         WHERE from_ms = epoch_ms(TIMESTAMP '2026-03-19 00:00:00') AND group_name IS NOT NULL)"""

EXPORT_LAYOUT_CHECK_SQL = """
WITH first AS (
  SELECT task_id, arg_min(group_name, observed_at) AS group_name, arg_min(from_ms, observed_at) AS from_ms,
         arg_min(to_ms, observed_at) AS to_ms, arg_min(destination, observed_at) AS destination
  FROM export_status GROUP BY task_id
), e AS (
  SELECT *, 'archive/' || year(make_timestamp(from_ms * 1000)) || '-' || month(make_timestamp(from_ms * 1000))
            || '-' || day(make_timestamp(from_ms * 1000)) || '/' || replace(group_name, '/', '-') AS expected_destination
  FROM first
)
SELECT task_id, group_name, from_ms, to_ms, destination, expected_destination,
       coalesce(from_ms % 86400000 = 0 AND to_ms = from_ms + 86399999 AND destination = expected_destination, false)
         AS layout_ok
FROM e"""

EXPORT_TASK_OUTCOMES_SQL = """
WITH ends AS (
  SELECT task_id, status, observed_at,
         row_number() OVER (PARTITION BY task_id
                            ORDER BY observed_at, (status = 'COMPLETED'), status) AS rn
  FROM export_status
  WHERE status IN ('COMPLETED', 'FAILED', 'CANCELLED', 'PENDING_CANCEL')
), tasks AS (
  SELECT task_id, min(group_name) AS group_name, min(from_ms) AS from_ms, count(status) AS seen
  FROM export_status GROUP BY task_id
)
SELECT t.task_id, t.group_name, t.from_ms, e.status AS terminal_status,
       CASE WHEN e.status = 'COMPLETED' THEN 'succeeded'
            WHEN e.status IS NOT NULL THEN 'failed'
            WHEN t.seen = 0 THEN 'failed'
            ELSE 'pending' END AS outcome
FROM tasks t LEFT JOIN ends e ON e.task_id = t.task_id AND e.rn = 1"""

EXPORT_TASK_ALERTS_SQL = """
WITH polls AS (
  SELECT *, min(observed_at) OVER (PARTITION BY task_id) + INTERVAL 1 HOUR AS time_limit FROM export_status
), p AS (SELECT * FROM polls WHERE observed_at <= time_limit),
ends AS (
  SELECT task_id, status, observed_at,
         row_number() OVER (PARTITION BY task_id ORDER BY observed_at, (status = 'COMPLETED'), status) AS rn
  FROM p WHERE status IN ('COMPLETED', 'FAILED', 'CANCELLED', 'PENDING_CANCEL')
), tasks AS (
  SELECT task_id, min(group_name) AS group_name, min(from_ms) AS from_ms, count(status) AS seen, min(time_limit) AS time_limit
  FROM p GROUP BY task_id
)
SELECT t.task_id, t.group_name, t.from_ms, e.status AS terminal_status,
       CASE WHEN e.status = 'COMPLETED' THEN 'succeeded' WHEN e.status IS NOT NULL OR t.seen = 0 THEN 'failed'
            ELSE 'timed_out' END AS outcome,
       coalesce(e.observed_at, t.time_limit) AS reported_at
FROM tasks t LEFT JOIN ends e ON e.task_id = t.task_id AND e.rn = 1"""

REPAIR_LOG_ARCHIVE_SQL = "WITH outcomes AS (" + EXPORT_TASK_OUTCOMES_SQL + """
), days AS (
  SELECT o.group_name, o.from_ms, min(s.observed_at) AS exported_at
  FROM outcomes o JOIN export_status s ON s.task_id = o.task_id AND s.status = 'COMPLETED'
  WHERE o.outcome = 'succeeded' AND o.from_ms % 86400000 = 0
  GROUP BY ALL
)
SELECT e.group_name, strftime(make_timestamp(e.event_ms * 1000), '%Y-%-m-%-d') AS day,
       count(*) FILTER (WHERE e.ingest_ms * 1000 <= epoch_us(d.exported_at))::BIGINT AS held,
       count(*) FILTER (WHERE e.ingest_ms * 1000 > epoch_us(d.exported_at))::BIGINT AS added
FROM log_events e JOIN days d ON d.group_name = e.group_name AND d.from_ms = e.event_ms - e.event_ms % 86400000
GROUP BY ALL"""

GROUPS_NEEDING_REEXPORT_SQL = "WITH outcomes AS (" + EXPORT_TASK_OUTCOMES_SQL + """
)
SELECT group_name, from_ms, CAST(make_timestamp(from_ms * 1000) AS DATE) AS day, count(*)::BIGINT AS tasks
FROM outcomes GROUP BY group_name, from_ms
HAVING count(*) FILTER (WHERE outcome = 'failed') > 0
   AND count(*) FILTER (WHERE outcome = 'succeeded') = 0"""

BACKFILL_LOG_ARCHIVE_SQL = "WITH outcomes AS (" + EXPORT_TASK_OUTCOMES_SQL + """
)
SELECT group_name, strftime(make_timestamp(event_ms * 1000), '%Y-%-m-%-d') AS day, replace(group_name, '/', '-') AS group_key,
       count(*)::BIGINT AS events, sum(octet_length(encode(message)))::BIGINT AS message_bytes
FROM log_events e
WHERE event_ms < epoch_ms(TIMESTAMP '2026-03-20 00:00:00')
  AND NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.outcome = 'succeeded' AND o.group_name = e.group_name
                                             AND o.from_ms = e.event_ms - e.event_ms % 86400000)
GROUP BY ALL"""

ROUTE_STEP_RUNS_SQL = """
SELECT run_id, status_code,
       CASE WHEN status_code = '200' THEN 'Push to S3'
            WHEN status_code = '-1' THEN 'Fail State'
            ELSE 'DefaultState' END AS route
FROM step_runs"""

LOG_VOLUME_BY_GROUP_DAY_SQL = """
SELECT group_name, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day,
       count(*)::BIGINT AS events,
       coalesce(sum(octet_length(encode(message))), 0)::BIGINT AS message_bytes,
       count(*) FILTER (WHERE ingest_ms >= event_ms - (event_ms % 86400000) + 86400000)::BIGINT AS late_events
FROM log_events GROUP BY ALL"""

INACTIVE_LOG_GROUPS_SQL = _TOP_STREAMS_SQL + """
SELECT g.group_name,
       (SELECT max(s.last_event_ms) FROM log_streams s WHERE s.group_name = g.group_name) AS last_event_ms,
       (SELECT count(*) FROM log_streams s WHERE s.group_name = g.group_name)::BIGINT AS streams
FROM log_groups g WHERE g.group_name NOT IN (SELECT group_name FROM active)"""

LATE_EVENTS_AFTER_EXPORT_SQL = """
SELECT group_name, stream_name, event_ms, ingest_ms FROM log_events
WHERE event_ms BETWEEN epoch_ms(TIMESTAMP '2026-03-19 00:00:00') AND epoch_ms(TIMESTAMP '2026-03-19 23:59:59.999')
  AND ingest_ms > epoch_ms(TIMESTAMP '2026-03-20 06:00:00')"""

DEDUPE_LOG_EVENTS_SQL = "SELECT DISTINCT group_name, stream_name, event_ms, ingest_ms, message FROM log_events"

STREAM_LAST_EVENT_CHECK_SQL = """
SELECT s.group_name, s.stream_name, s.last_event_ms, m.max_event_ms,
       s.last_event_ms - m.max_event_ms AS drift_ms
FROM log_streams s
LEFT JOIN (SELECT group_name, stream_name, max(event_ms) AS max_event_ms
           FROM log_events GROUP BY ALL) m
  ON m.group_name = s.group_name AND m.stream_name = s.stream_name"""

FAN_OUT_WORK_ITEMS_SQL = """
WITH r AS (
  SELECT run_id, json_extract(payload, '$.logGroups') AS arr FROM step_runs
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND json_type(payload::JSON, '$.logGroups') = 'ARRAY'
), i AS (SELECT run_id, arr, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM r)
SELECT run_id, i::INT AS pos, json_extract_string(arr, '$[' || i || ']') AS group_name FROM i"""

LOG_EVENTS_SCHEMA = "group_name string, stream_name string, event_ms bigint, ingest_ms bigint, message string"


def stream_log_events_to_archive(spark: SparkSession, sf_dir: str, every: str | None = None) -> DataFrame:
    """Archive log events continuously by event day and group; returns the archive read back."""
    from tidewater.streaming.files import archive_stream

    use_utc(spark)
    root = work_dir(spark, "log-archive-stream")
    events = stream_table(spark, sf_dir, "log_events", LOG_EVENTS_SCHEMA)
    query = archive_stream(events, f"{root}/archive", f"{root}/_checkpoint", every=every)
    query.awaitTermination()
    return read_archive(spark, f"{root}/archive")


STREAM_LOG_EVENTS_TO_ARCHIVE_SQL = """
SELECT strftime(make_timestamp(event_ms * 1000), '%Y') || '-' || CAST(month(make_timestamp(event_ms * 1000)) AS VARCHAR)
         || '-' || CAST(day(make_timestamp(event_ms * 1000)) AS VARCHAR) AS day,
       replace(group_name, '/', '-') AS group_key, group_name, stream_name, event_ms, message
FROM log_events"""
