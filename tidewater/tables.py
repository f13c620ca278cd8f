"""Loading the raw tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, folder: str, name: str, schema: str, file_age: str = "36500d",
                 **options) -> DataFrame:
    """Stream table ``name`` from its first file, whether it is one file or a folder of part files.

    ``file_age`` must outlast the table: the file source ignores files that are older than the newest
    one by more than that.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", file_age).options(**options)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
