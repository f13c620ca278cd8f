"""Physical plans: no Cartesian products or nested-loop joins, and Python runs only where a
user function or a per-batch text conversion needs it."""

import inspect

import pytest
BAD_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"]


def test_sequence_numbering_reads_one_written_copy(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.ranking import with_sequence

    df = with_sequence(spark.range(1000).select((F.col("id") * 7 % 1000).alias("k")), [F.col("k")], "seq", 4)
    assert sorted(r.seq for r in df.collect()) == list(range(1, 1001))
    # Rows and offsets come from the same ranged copy, so both agree on which rows a partition holds.
    folders = {f.split("/sequence/")[1].split("/")[0] for f in df.inputFiles()}
    assert len(folders) == 1 and "rangepartitioning" not in df._jdf.queryExecution().executedPlan().toString()
