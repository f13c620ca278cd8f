"""Hot keys and properties: results stay whole and exact when one key holds most rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import logs as lg
from tidewater.operators.ranking import dense_rank_desc, latest_record, with_sequence


def test_hot_group_top_stream(spark):
    streams = spark.range(50000).select(F.when(F.col("id") % 3 == 0, "/other").otherwise("/hot").alias("group_name"),
                                        F.format_string("s%05d", F.col("id")).alias("stream_name"),
                                        (F.col("id") % 1000).alias("last_event_ms"))
    top = {r.group_name: (r.last_event_ms, r.stream_name) for r in lg.top_streams(streams).collect()}
    # 999 is reached by ids 999 (in /other, divisible by 3), 1999 (in /hot), ...; the smallest name wins.
    assert top == {"/hot": (999, "s01999"), "/other": (999, "s00999")}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=40))
def test_dense_rank_matches_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    got = {r.i: r.rank for r in dense_rank_desc(df, "v").collect()}
    distinct = {v for v in values if v is not None}
    exp = {i: (None if v is None else 1 + sum(1 for d in distinct if d > v)) for i, v in enumerate(values)}
    assert got == exp


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 400), st.integers(1, 9))
def test_sequence_is_one_to_n(spark, n, parts):
    df = spark.range(n).select((F.col("id") * 37 % n).alias("k"))
    got = sorted((r.k, r.seq) for r in with_sequence(df, [F.col("k")], "seq", partitions=parts).collect())
    assert [s for _, s in got] == list(range(1, n + 1))


def test_latest_record_per_group_ties(spark):
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("o", "b", t), ("o", "a", t), ("o", "c", None), ("p", "z", None)],
                               "owner string, resource_id string, ts timestamp")
    got = {r.owner: r.resource_id for r in latest_record(df, "ts", "resource_id", by=["owner"], cols=["resource_id"]).collect()}
    assert got == {"o": "a"}


_PLAIN = st.text(alphabet=st.sampled_from(list("0123456789-.e xAZé")), max_size=6)
_QUOTED = st.text(alphabet=st.sampled_from(list('0123456789, "xé')), max_size=6)


def _field(plain, quoted_text, use_quotes):
    return '"' + quoted_text.replace('"', '""') + '"' if use_quotes else plain


_OPS = st.lists(st.tuples(st.sampled_from(["add", "rename", "retype"]), st.integers(0, 50)), max_size=12)
