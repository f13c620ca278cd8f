"""Format conversion with sized output files, and repeatable sampling of log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.sizing import TARGET_FILE_BYTES, estimate_output
from tidewater.operators.transforms import sample_rows
from tidewater.session import work_dir
from tidewater.sources.files import read_parquet
from tidewater.sources.sinks import parquet_to_csv, read_csv_back

LOG_EVENTS_SCHEMA = "group_name string, stream_name string, event_ms bigint, ingest_ms bigint, message string"
SAMPLE_SEED = 17


def parquet_to_sized_csv(spark: SparkSession, sf_dir: str, output: str | None = None,
                         target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Convert log events (Parquet only; other files ignored) to headerless CSV in a file
    count derived from the estimated size, appending; returns this run's rows read back."""
    src = read_parquet(spark, f"{sf_dir.rstrip('/')}/log_events.parquet")
    if src is None:
        return spark.createDataFrame([], LOG_EVENTS_SCHEMA)
    dst = output or work_dir(spark, "csv-out")
    files = parquet_to_csv(spark, src, dst, seed=SAMPLE_SEED, target_bytes=target_bytes)
    return read_csv_back(spark, files, LOG_EVENTS_SCHEMA)


def estimate_csv_output_size(spark: SparkSession, sf_dir: str, fraction: float = 0.01,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Estimate log events' CSV size from a 1% keyed sample and derive the file count."""
    src = spark.read.parquet(f"{sf_dir.rstrip('/')}/log_events.parquet")
    return estimate_output(src, fraction=fraction, seed=seed)


def sample_log_events(spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of log events, the same for any files and partitions that hold them."""
    src = spark.read.parquet(f"{sf_dir.rstrip('/')}/log_events.parquet")
    return sample_rows(src, fraction, seed)


PARQUET_TO_SIZED_CSV_SQL = "SELECT group_name, stream_name, event_ms, ingest_ms, message FROM log_events"
