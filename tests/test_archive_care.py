"""Jobs that look after stored data: change-log compaction, archive repair and export alerts."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from tidewater.plans.logs import ARCHIVE_COLUMNS, read_archive, repair_log_archive
from tidewater.streaming.exports import EXPORT_STATUS_SCHEMA, ExportWatch


def at(hour, minute=0):
    return dt.datetime(2026, 3, 2, hour, minute)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# Change records made up for these tests: a rename and a type change between the batches.
def record(offset, data=None, operation="insert", old=None, new=None):
    value = {"metadata": {"timestamp": f"2026-03-02T{offset:02d}:00:00Z", "operation": operation}}
    if data:
        value["data"] = data
    if new:
        value["control"] = {"old-table-def": {"columns": {c: {"type": t} for c, t in old.items()}},
                            "table-def": {"columns": {c: {"type": t} for c, t in new.items()}}}
    return ("t", 0, offset, at(offset), None, json.dumps(value))


FIRST, SECOND = {"id": "INT64", "score": "DOUBLE"}, {"id": "INT64", "points": "DOUBLE"}
THIRD = {"id": "STRING", "points": "DOUBLE"}
BATCHES = [
    [record(1, {"id": 1, "score": 1.5}), record(2, {"id": 2, "score": 2.5})],
    [record(3, operation="rename-column", old=FIRST, new=SECOND), record(4, {"id": 3, "points": 3.5})],
    [record(5, operation="column-type-change", old=SECOND, new=THIRD), record(6, {"id": "C-4", "points": 4.5})],
]


def stored_versions(spark, table):
    return [v for v in range(4) if spark.catalog.tableExists(f"care.{table}_v{v}")]


def poll(task, minute, status, group="g", start=0):
    return (task, group, start, start + 86_399_999, "archive", at(8) + dt.timedelta(minutes=minute), status)


POLLS = [
    poll("done", 0, "PENDING"), poll("done", 9, "COMPLETED"), poll("done", 12, "FAILED"),
    poll("tie", 0, "COMPLETED"), poll("tie", 0, "CANCELLED"),
    poll("late", 0, "RUNNING"), poll("late", 61, "COMPLETED"),
    poll("edge", 0, None), poll("edge", 60, "COMPLETED"),
    poll("silent", 5, None), poll("silent", 9, None),
]
REPORTS = [("done", "COMPLETED", "succeeded", at(8, 9)), ("edge", "COMPLETED", "succeeded", at(9)),
           ("late", None, "timed_out", at(9)), ("silent", None, "failed", at(9, 5)), ("tie", "CANCELLED", "failed", at(8))]


def test_each_export_task_is_reported_once_in_any_order(spark, tmp_path):
    for seed in range(2):
        polls = POLLS + POLLS[:3]
        random.Random(seed).shuffle(polls)
        root = f"{tmp_path}/{seed}"
        for start in range(0, len(polls), 5):
            ExportWatch(spark, root, buckets=2).write_batch(spark.createDataFrame(polls[start:start + 5], EXPORT_STATUS_SCHEMA))
        watch = ExportWatch(spark, root, buckets=2)
        watch.report("2026-03-02T09:00:00Z")
        assert {r.task_id for r in watch.reports.read().collect()} == {"done", "edge", "late", "tie"}
        watch.report()
        watch.report()
        assert rows(watch.reports.read().select("task_id", "terminal_status", "outcome", "reported_at")) == REPORTS


def test_repair_adds_only_the_copies_that_an_archive_lacks(spark, tmp_path):
    start = 1_772_409_600_000  # 2026-03-02T00:00:00Z
    hour = 3_600_000
    in_time, late = start + hour, start + 30 * hour
    events = [("/a/b", "s", start, in_time, "x"), ("/a/b", "s", start, late, "x"), ("/a/b", "s", start, late, "x"),
              ("/a/b", None, start + 5, late, None), ("/a/b", "s", start + 9, in_time, "y"),
              ("/a-b", "s", start, in_time, "x"), ("/other", "s", start, late, "z")]
    spark.createDataFrame(events, "group_name string, stream_name string, event_ms long, ingest_ms long, message string"
                          ).write.parquet(f"{tmp_path}/log_events.parquet")
    polls = [("1", "/a/b", start, 0, "", at(23), "COMPLETED"), ("2", "/a-b", start, 0, "", at(23), "COMPLETED"),
             ("3", "/other", start, 0, "", at(23), "FAILED")]
    spark.createDataFrame(polls, EXPORT_STATUS_SCHEMA).write.parquet(f"{tmp_path}/export_status.parquet")
    assert rows(repair_log_archive(spark, str(tmp_path))) == [("/a-b", "2026-3-2", 1, 0), ("/a/b", "2026-3-2", 2, 3)]

    root = f"{tmp_path}/archive"  # one of three copies is there, as after a run that stopped half-way
    kept = spark.createDataFrame([("2026-3-2", "-a-b", "/a/b", "s", start, "x"), ("2026-3-2", "-a-b", "/a-b", "s", start, "x")],
                                 ", ".join(f"{c} {'long' if c == 'event_ms' else 'string'}" for c in ARCHIVE_COLUMNS))
    kept.write.partitionBy("day", "group_key").parquet(root)
    assert rows(repair_log_archive(spark, str(tmp_path), root)) == [("/a-b", "2026-3-2", 1, 0), ("/a/b", "2026-3-2", 1, 4)]
    archived = read_archive(spark, root).groupBy("group_name", "message").agg(F.count(F.lit(1)))
    assert rows(archived) == [("/a-b", "x", 1), ("/a/b", "x", 3), ("/a/b", "y", 1), ("/a/b", None, 1)]
    assert {r.added for r in repair_log_archive(spark, str(tmp_path), root).collect()} == {0}


def many_small_folders(spark):
    return spark.range(240).selectExpr("concat('2026-3-', 1 + id % 3) AS day", "concat('g', id div 3) AS group_key",
                                       "concat('g', id div 3) AS group_name", "'s' AS stream_name", "id AS event_ms", "'x' AS message")


def test_one_job_lists_all_days_of_an_archive(spark, tmp_path):
    root, sc = f"{tmp_path}/archive", spark.sparkContext
    many_small_folders(spark).coalesce(1).write.partitionBy("day", "group_key").parquet(root)
    sc.setJobGroup("listing", "")
    try:
        found, one_day = read_archive(spark, root), read_archive(spark, root, "2026-3-2")
        assert len(sc.statusTracker().getJobIdsForGroup("listing")) == 2
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows(found) == rows(many_small_folders(spark)) and one_day.count() == 80
    assert read_archive(spark, root, "2026-3-9").isEmpty()
