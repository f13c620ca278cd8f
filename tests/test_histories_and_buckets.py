"""Tables that are kept up to date batch by batch: learner histories and the bucketed ledger."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tidewater.operators.history import with_valid_to
from tidewater.operators.percentiles import exact_percentiles
from tidewater.plans.ledger import ledger_daily_upserts
from tidewater.sources.buckets import BucketedTable


def day(n, hour=0):
    return dt.datetime(2026, 3, n, hour)


def change(offset, at, operation, sent=None, **data):
    """One made-up change record of the topic."""
    value = {"data": data, "metadata": {"timestamp": at.isoformat() + "Z", "operation": operation}}
    return ("t", 0, offset, sent or at, None, json.dumps(value))


RENAME = ("t", 0, 90, day(9), None, json.dumps({
    "metadata": {"timestamp": "2026-03-09T00:00:00Z", "operation": "rename-column"},
    "control": {"old-table-def": {"columns": {"learner_id": {"type": "INT64"}, "score": {"type": "DOUBLE"}}},
                "table-def": {"columns": {"learner_id": {"type": "INT64"}, "points": {"type": "DOUBLE"}}}}}))
RECORDS = [
    change(1, day(1), "insert", learner_id=1, score=1.0),
    change(2, day(5), "update", learner_id=1, score=5.0),
    change(3, day(3), "update", sent=day(8), learner_id=1, score=3.0),   # late: splits the first version
    change(4, day(7), "delete", learner_id=1),
    change(5, day(10), "insert", learner_id=1, points=10.0),
    change(6, day(5), "insert", learner_id=2, score=0.5),
    change(7, day(5), "update", learner_id=2, score=0.6),                # the same instant: the later offset counts
    RENAME,
]
HISTORY = {(1, 1.0, day(1), day(3)), (1, 3.0, day(3), day(5)), (1, 5.0, day(5), day(7)), (1, 10.0, day(10), None),
           (2, 0.6, day(5), None)}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_of_a_busy_learner_follow_each_other(spark):
    instants = spark.range(5000).selectExpr("1 as k", "timestamp_seconds(id * 97) as t")
    found = with_valid_to(instants, "k", "t").select("t", "valid_to").orderBy("t").collect()
    assert [b for _, b in found[:-1]] == [a for a, _ in found[1:]] and found[-1][1] is None


def test_updates_leave_other_buckets_and_readers_alone(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["k"], "k bigint, v bigint", buckets=8)
    take = lambda stored, new: stored.join(new, "k", "left_anti").unionByName(new)
    table.update(spark.range(100).selectExpr("id as k", "0L as v"), take, note=1)
    before, old = table.folders(), table.read()
    touched = table.update(spark.createDataFrame([(5, 7)], "k bigint, v bigint"), take, note=2)
    after = table.folders()
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == set(touched)
    assert table.read().agg(F.sum("v"), F.count("*")).first()[:] == (7, 100) and old.agg(F.sum("v")).first()[0] == 0
    # A version file cut short by a stop is passed over.
    (tmp_path / "_versions" / "0000000009.json").write_text('{"folders": {"0"')
    assert table.note() == 2 and table.read().count() == 100


def test_daily_upserts_by_hand_and_resumed(spark, tmp_path):
    spark.createDataFrame([(1, "a", 10, 1), (2, "b", 20, 2)], "id_no bigint, start_date string, amount bigint, days bigint"
                          ).write.parquet(f"{tmp_path}/ledger.parquet")
    days = [[(1, "a", 11, None, day(1)), (3, "c", None, 3, day(1)), (None, "a", 1, 1, day(1))],
            [(1, "a", None, 5, day(2)), (2, "b", 21, 2, day(2, 1)), (2, "b", 22, 2, day(2, 1))],  # a tie rejects key 2
            [(2, "b", 23, None, day(3)), (2, "b", 23, None, day(3))]]
    for changes in days:
        spark.createDataFrame(changes, "id_no bigint, start_date string, amount bigint, days bigint, changed_at timestamp"
                              ).write.mode("append").parquet(f"{tmp_path}/ledger_changes.parquet")
        found = ledger_daily_upserts(spark, str(tmp_path), root=f"{tmp_path}/work", buckets=2)
    expected = [(1, "a", 11, 5, dt.date(2026, 3, 2)), (2, "b", 23, 2, dt.date(2026, 3, 3)), (3, "c", None, 3, dt.date(2026, 3, 1))]
    assert rows(found) == expected
    assert rows(ledger_daily_upserts(spark, str(tmp_path), root=f"{tmp_path}/work", buckets=2)) == expected


def test_percentiles_equal_sorted_lists(spark):
    draw = random.Random(5)
    groups = {g: [draw.choice([draw.randint(-3000, 9000), 7]) for _ in range(n)] for g, n in enumerate([1, 2, 19, 20, 21, 3000])}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g int, v bigint")
    found = {r["g"]: (r["half"], r["most"]) for r in exact_percentiles(df, "g", "v", {"half": 50, "most": 95}).collect()}
    assert found == {g: tuple(sorted(vs)[-(-len(vs) * p // 100) - 1] for p in (50, 95)) for g, vs in groups.items()}
