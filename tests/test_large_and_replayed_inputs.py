"""Inputs split over files, replayed batches, re-runs and values that look like markers."""

from pyspark.sql import functions as F
from tidewater.operators.logs import archive_layout
from tidewater.operators.ranking import with_sequence
from tidewater.operators.transforms import sample_rows
from tidewater.plans import inventory, logs
from tidewater.session import work_dir


def split_table(spark, data_dir, name, key):
    """The table as a folder of part files, one for each value of ``key``."""
    folder = work_dir(spark, "split")
    df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    df.repartitionByRange(4, key).write.parquet(f"{folder}/{name}.parquet")
    return folder, df


def test_archive_stream_reads_a_folder_of_part_files(spark, data_dir):
    folder, df = split_table(spark, data_dir, "log_events", "event_ms")
    assert logs.stream_log_events_to_archive(spark, folder).count() == df.count()


def test_sequence_has_no_gaps_with_columns_beside_the_order(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("other"))
    path = work_dir(spark, "numbered")
    with_sequence(df, [F.col("k")]).write.parquet(path)
    found = spark.read.parquet(path)
    ranked = found.orderBy("k").select("seq_no").toPandas()["seq_no"]
    assert list(ranked) == list(range(1, 400_001))


def test_rerunning_a_day_removes_groups_that_are_no_longer_active(spark, data_dir):
    root = work_dir(spark, "rerun")
    events = spark.read.parquet(f"{data_dir}/sf0.01/log_events.parquet")
    groups = logs.active_log_groups(spark, f"{data_dir}/sf0.01").select("group_name")
    day = logs.archive_events(spark, events, groups, root, logs.AS_OF)
    names = sorted(r["group_name"] for r in logs.read_archive(spark, root, day).select("group_name").distinct().collect())
    assert len(names) > 1
    logs.archive_events(spark, events, groups.where(F.col("group_name") == names[0]), root, logs.AS_OF)
    left = logs.read_archive(spark, root, day).select("group_name").distinct().collect()
    assert [r["group_name"] for r in left] == names[:1]


def test_schedule_does_not_depend_on_the_session_time_zone(spark, data_dir):
    want = inventory.availability_actions(spark, f"{data_dir}/sf0.01").count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert inventory.availability_actions(spark, f"{data_dir}/sf0.01").count() == want > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sample_does_not_depend_on_the_files(spark):
    rows = spark.range(40_000).selectExpr("id % 30000 as a", "if(id % 3 = 0, null, cast(id % 30000 as string)) as b").union(
        spark.range(250_000).selectExpr("-1L", "'frequent'"))
    samples = []
    for files in (1, 7):
        path = work_dir(spark, "sampled")
        rows.repartition(files).write.parquet(path)
        samples.append(sorted(map(str, sample_rows(spark.read.parquet(path), 0.01, 5).collect())))
    assert samples[0] == samples[1]
    frequent = sum("frequent" in r for r in samples[0])
    assert abs(frequent - 2500) < 200 and abs(len(samples[0]) - frequent - 400) < 80
