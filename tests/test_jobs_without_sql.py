"""Jobs whose result SQL cannot state: checked against brute force, exact values or bounds."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tidewater.plans import  logs, sizing


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_is_repeatable_and_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    n = spark.read.parquet(f"{folder}/log_events.parquet").count()
    a = Counter(tuple(r) for r in sizing.sample_log_events(spark, folder).collect())
    b = Counter(tuple(r) for r in sizing.sample_log_events(spark, folder).collect())
    assert a == b
    mean, sd = 0.01 * n, (0.01 * 0.99 * n) ** 0.5
    assert abs(sum(a.values()) - mean) <= 4 * sd
    everything = Counter(tuple(r) for r in spark.read.parquet(f"{folder}/log_events.parquet").collect())
    assert not (a - everything)   # every sampled row is an input row


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_manifest_lists_the_active_groups_in_order(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    m = json.loads(logs.active_groups_manifest(spark, folder).first()["manifest"])
    rows = sorted((r.group_name, r.last_event_ms, r.stream_name) for r in logs.active_log_groups(spark, folder).collect())
    assert m["LogGroupName"] == [{"LogGroupName": g} for g, _, _ in rows]
    assert m["LastEventTime"] == [{"LastEventTime": t} for _, t, _ in rows]
    assert m["StreamName"] == [{"StreamName": s} for _, _, s in rows]
    empty = json.loads(logs.active_groups_manifest(spark, folder, as_of="2031-01-01T00:00:00Z").first()["manifest"])
    assert empty == {"LogGroupName": [], "LastEventTime": [], "StreamName": []}
