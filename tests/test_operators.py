"""Operators on small tables built here, including NULLs, ties, repeats and odd text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidewater.functions.text import join_text, replace_values, split_uri, make_uri
from tidewater.functions.time import day_bounds_ms, local_clock, parse_instant, unpadded_day, previous_day
from tidewater.operators import inventory as inv
from tidewater.operators import logs as lg
from tidewater.operators.quality import filter_missing, filter_null_or_token, missing_profile
from tidewater.operators.ranking import dense_rank_desc, latest_record, nth_highest, with_sequence
from tidewater.operators.transforms import char_counts, keyed_sample, pack_manifest, route_rows

# People rows made up for the test, with the odd missing spellings.
DIRTY_PEOPLE = [
    ("Ines", "Okafor", "M", 34),
    ("Tomas", "Lindqvist", "", 45),
    ("Priya", "Haddad", None, 27),
    ("Wanda", "Ferreira", "F", None),
    ("Nullable", "Null", "NULL", 1),
    ("NaN", "NA", " ", 2),
]
PEOPLE_DDL = "firstName string, SecondName string, Gender string, Age long"


def test_missing_profile_counts_each_spelling(spark):
    df = spark.createDataFrame(DIRTY_PEOPLE, PEOPLE_DDL)
    row = missing_profile(df).first().asDict()
    # "Nullable" and "NaN" count as missing; "NULL", "NA" and " " do not.
    assert row == {"firstName": 2, "SecondName": 1, "Gender": 2, "Age": 1}


def test_missing_profile_float_nan_and_empty_table(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert missing_profile(df).first()["x"] == 2
    empty = spark.createDataFrame([], "a string, b long")
    assert missing_profile(empty).first().asDict() == {"a": 0, "b": 0}


def test_filter_missing_forms(spark):
    df = spark.createDataFrame(DIRTY_PEOPLE + [("X", "Y", None, None)], PEOPLE_DDL)
    assert filter_missing(df, ["Gender", "Age"], "all").count() == 1
    assert filter_missing(df, ["Gender", "Age"], "any").count() == 3
    got = {r.firstName for r in filter_null_or_token(df, "Gender", "SecondName", "Null").collect()}
    assert got == {"Priya", "Nullable", "X"}


SALARIES = [("a", 81500), ("b", 81500), ("c", 72250), ("d", 72250), ("e", 64000), ("f", 39900), ("g", None)]


def test_nth_highest_and_dense_rank(spark):
    df = spark.createDataFrame(SALARIES, "employee_name string, salary long")
    assert [r.salary for r in nth_highest(df, "salary", 2).collect()] == [72250]
    assert nth_highest(df, "salary", 9).count() == 0
    ranks = {r.employee_name: r.rank for r in dense_rank_desc(df, "salary").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 3, "f": 4, "g": None}
    same = spark.createDataFrame([("x", 5), ("y", 5)], "employee_name string, salary long")
    assert nth_highest(same, "salary", 2).count() == 0


def test_nth_highest_per_group_keeps_null_group(spark):
    df = spark.createDataFrame([("M", 3), ("M", 2), ("M", 2), (None, 9), (None, 8), ("F", 1)], "g string, s long")
    got = {(r.g, r.s) for r in nth_highest(df, "s", 2, by=["g"]).collect()}
    assert got == {("M", 2), (None, 8)}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_with_sequence_is_gap_free_and_partition_independent(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(parts)
    out = with_sequence(df, [F.col("k")], "seq", partitions=parts).orderBy("k").collect()
    assert [r.seq for r in out] == list(range(1, 501))
    assert [r.k for r in out] == list(range(500))


def test_char_counts_and_clean_up(spark):
    df = spark.createDataFrame([("Anna",), ("Anna",), ("",), ("Zoë 😀",)], "firstName string")
    got = {(r.firstName, r.ch): r.n for r in char_counts(df, "firstName").collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "Anna"} == {"A": 1, "n": 2, "a": 1}
    assert got[("Zoë 😀", "😀")] == 1 and got[("Zoë 😀", " ")] == 1
    assert not any(k[0] == "" for k in got)
    rows = spark.createDataFrame([("Anna", "Rose", "F", 41), ("Bo", None, None, None)],
                                 "firstname string, lastname string, gender string, salary long")
    out = rows.select(join_text([F.col("firstname"), F.col("lastname")]).alias("n"), F.lower("gender").alias("g"),
                      replace_values(F.col("salary"), {41: 22}).alias("s")).collect()
    assert [tuple(r) for r in out] == [("Anna,Rose", "f", 22), (None, None, None)]


def test_top_streams_nulls_last_ties_to_smallest_name(spark):
    streams = spark.createDataFrame([
        ("/a/b", "s2", 10), ("/a/b", "s1", 10), ("/a/b", "s0", None),
        ("/a-b", "x", None), ("/c", "z", 5),
    ], "group_name string, stream_name string, last_event_ms long")
    top = {r.group_name: (r.last_event_ms, r.stream_name) for r in lg.top_streams(streams).collect()}
    assert top == {"/a/b": (10, "s1"), "/a-b": (None, "x"), "/c": (5, "z")}
    active = {r.group_name for r in lg.active_groups(streams, 5, 9, "since_start").collect()}
    assert active == {"/a/b", "/c"}
    assert {r.group_name for r in lg.active_groups(streams, 5, 9, "after_end").collect()} == {"/a/b"}


def test_day_bounds_and_keys():
    start, end = day_bounds_ms("2024-01-01T06:00:00Z")
    assert end - start == 86_399_999
    assert dt.datetime.fromtimestamp(start / 1000, dt.timezone.utc) == dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)
    assert unpadded_day(previous_day("2026-03-10T00:00:00Z")) == "2026-3-9"


def test_export_outcomes_rules(spark):
    t = dt.datetime(2026, 3, 1)
    s = [
        ("a", "/g", 1, t, "PENDING"), ("a", "/g", 1, t + dt.timedelta(seconds=1), "COMPLETED"),
        ("a", "/g", 1, t + dt.timedelta(seconds=2), "FAILED"),
        ("b", "/g", 1, t, "COMPLETED"), ("b", "/g", 1, t, "CANCELLED"),   # tie: failing state wins
        ("c", "/h", 2, t, None), ("c", "/h", 2, t, None),                   # nothing ever reported
        ("d", "/h", 2, t, "RUNNING"),
    ]
    df = spark.createDataFrame(s, "task_id string, group_name string, from_ms long, observed_at timestamp, status string")
    got = {r.task_id: (r.terminal_status, r.outcome) for r in lg.export_outcomes(df).collect()}
    assert got == {"a": ("COMPLETED", "succeeded"), "b": ("CANCELLED", "failed"), "c": (None, "failed"),
                   "d": (None, "pending")}
    re = lg.groups_to_reexport(lg.export_outcomes(df)).collect()
    assert [(r.group_name, r.tasks) for r in re] == [("/h", 2)]


@pytest.mark.parametrize("utc,expected", [
    ("2024-01-07 20:40:00", "START"),   # Monday 07:40 in Sydney (summer time)
    ("2024-01-07 20:39:00", None),      # 07:39, before start
    ("2024-07-07 20:40:00", None),      # Monday 06:40 in winter
    ("2024-01-08 08:00:00", "STOP"),    # Monday 19:00, 8x5 stops
    ("2024-01-05 21:00:00", None),      # Saturday 08:00
])
def test_availability_clock(spark, utc, expected):
    res = spark.createDataFrame([
        ("i-1", "instance", "stopped" if expected != "STOP" else "running",
         [("Schedule", '{"availability": "8x5"}')]),
        ("i-2", "instance", "stopped", [("Schedule", '{"availability":"8x5"}')]),   # near miss
        ("i-3", "instance", "stopped", None),
        ("db-1", "db_instance", "stopped", [("availability", "8x5")]),             # wrong key case
    ], "resource_id string, kind string, state string, tags array<struct<key:string,value:string>>")
    now = F.lit(utc).cast("timestamp_ntz")
    got = {(r.resource_id, r.action) for r in inv.availability_actions(res, inv.policy_table(spark), now,
                                                                          "Australia/Sydney").collect()}
    assert got == ({("i-1", expected)} if expected else set())


def test_local_clock_follows_daylight_saving(spark):
    hhmm, day, weekday = local_clock(F.lit("2024-01-07 20:40:00").cast("timestamp_ntz"), "Australia/Sydney")
    r = spark.range(1).select(hhmm.alias("h"), day.alias("d"), weekday.alias("w")).first()
    assert (r.h, r.d, r.w) == ("0740", "monday", True)


def test_parse_instant_and_latest_record(spark):
    rows = [("a", "2026-03-21T21:41:42.000Z"), ("b", "2026-03-22T03:11:42+05:30"), ("c", "March 16 2026"),
            ("d", None), ("e", "2026-03-21")]
    df = spark.createDataFrame(rows, "resource_id string, creation_date string").withColumn(
        "creation_ts", parse_instant(F.col("creation_date")))
    parsed = {r.resource_id: r.creation_ts for r in df.collect()}
    assert parsed["c"] is None and parsed["d"] is None and parsed["e"] is None
    assert parsed["a"] == parsed["b"]
    best = latest_record(df, "creation_ts", "resource_id", cols=["resource_id"]).collect()
    assert [r.resource_id for r in best] == ["a"]   # tie goes to the smallest id


def test_uri_round_trip_keeps_spaces_and_non_ascii(spark):
    df = spark.createDataFrame([("landing/a b/Zoë.csv",), ("x",)], "path string").withColumn(
        "uri", make_uri("raw-landing", F.col("path")))
    b, k = split_uri(F.col("uri"))
    for r in df.select("path", b.alias("b"), k.alias("k")).collect():
        assert (r.b, r.k) == ("raw-landing", r.path)


def test_route_rows_first_match_and_default(spark):
    df = spark.createDataFrame([("200",), ("-1",), (" 200",), ("200.0",), (None,)], "c string")
    got = [r.r for r in df.select(route_rows(F.col("c"), [("200", "ok"), ("-1", "fail")], "other").alias("r")).collect()]
    assert got == ["ok", "fail", "other", "other", "other"]


def test_keyed_sample_is_partition_independent(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 3).alias("v"))
    a = {r.id for r in keyed_sample(df.repartition(1), 0.05, 7, [F.col("id")]).collect()}
    b = {r.id for r in keyed_sample(df.repartition(13), 0.05, 7, [F.col("id")]).collect()}
    assert a == b and 800 < len(a) < 1200


def test_pack_manifest_aligned_lists(spark):
    import json

    df = spark.createDataFrame([("/b", 2, "s2"), ("/a", 1, "s1")], "group_name string, last_event_ms long, stream_name string")
    m = json.loads(pack_manifest(df, "group_name", [("LogGroupName", "group_name"), ("LastEventTime", "last_event_ms")])
                   .first()[0])
    assert m == {"LogGroupName": [{"LogGroupName": "/a"}, {"LogGroupName": "/b"}],
                 "LastEventTime": [{"LastEventTime": 1}, {"LastEventTime": 2}]}


def test_dense_rank_per_group_with_null_group(spark):
    df = spark.createDataFrame([("M", 3), ("M", 3), ("M", 1), (None, 9), (None, 2), ("F", None)], "g string, s long")
    got = sorted(((r.g, r.s, r.rank) for r in dense_rank_desc(df, "s", by=["g"]).collect()), key=str)
    assert got == sorted([("M", 3, 1), ("M", 3, 1), ("M", 1, 2), (None, 9, 1), (None, 2, 2), ("F", None, None)], key=str)


def test_char_count_map(spark):
    from tidewater.operators.transforms import char_count_map

    df = spark.createDataFrame([("Anna",), ("Anna",)], "firstName string")
    assert char_count_map(df, "firstName").first()["counts"] == {"A": 1, "n": 2, "a": 1}


def test_export_layout_check_flags_bad_tasks(spark):
    day = 1772755200000   # 2026-03-06T00:00Z
    t = dt.datetime(2026, 3, 7)
    rows = [
        ("ok", "/app/x", day, day + 86_399_999, "archive/2026-3-6/-app-x", t, "PENDING"),
        ("short", "/app/x", day, day + 1000, "archive/2026-3-6/-app-x", t, None),
        ("padded", "/app/x", day, day + 86_399_999, "archive/2026-03-06/-app-x", t, "RUNNING"),
        ("shift", "/a-b", day + 1, day + 86_400_000, "archive/2026-3-6/-a-b", t, None),
    ]
    df = spark.createDataFrame(rows, "task_id string, group_name string, from_ms long, to_ms long, "
                                     "destination string, observed_at timestamp, status string")
    got = {r.task_id: r.layout_ok for r in lg.export_layout_check(df).collect()}
    assert got == {"ok": True, "short": False, "padded": False, "shift": False}
    req = lg.export_requests(spark.createDataFrame([("/a/b",)], "group_name string"), day, day + 86_399_999, "2026-3-6")
    assert req.first()["destination"] == "archive/2026-3-6/-a-b"


def test_rebalance_keeps_rows(spark):
    from tidewater.operators.transforms import rebalance

    df = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("k"), "id")
    for out in (rebalance(df), rebalance(df, cols=["k"]), rebalance(df, 5), rebalance(df, 5, ["k"])):
        assert sorted(r.id for r in out.collect()) == list(range(1000))
    assert rebalance(df, 5).rdd.getNumPartitions() == 5


def test_map_rows_accepts_dicts_and_drops_none(spark):
    from tidewater.operators.transforms import map_rows

    df = spark.createDataFrame([(1, "a"), (2, None), (3, "Zoë")], "n long, s string")

    def fn(row):
        if row["n"] == 2:
            return None                      # drop this row
        return {"s2": (row["s"] or "") * 2, "n2": row["n"] * 10}

    got = sorted(tuple(r) for r in map_rows(df, fn, "n2 long, s2 string").collect())
    assert got == [(10, "aa"), (30, "ZoëZoë")]
