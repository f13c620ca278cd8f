"""Every dataset of the landing area as a Parquet table in the catalog.

A dataset is a folder under ``landing/`` with CSV files at any depth. Each file's first line names its
columns, so files may order or spell them differently, and a dataset has the columns of all its files.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import use_utc, work_dir
from tidewater.sources import landed
from tidewater.sources.files import ensure_database
from tidewater.tables import read_table

SOURCE_FILE = "_source_file"
REPORT = "dataset string, column_name string, files bigint, records bigint, filled bigint, rejected bigint"


def fields_by_position(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as an array; empty ones are NULL."""
    parsed = landed.csv_fields(line, [f"f{i}" for i in range(width)])
    return F.array(*[landed.empty_as_null(parsed.getField(f"f{i}")) for i in range(width)])


def file_columns(lines: DataFrame) -> DataFrame:
    """What the first line of each CSV file says: path, head_no (its line), width, and names in lower case.

    Fields without a name are called ``_c1``, ``_c2`` and so on.
    """
    heads = lines.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("h")).select(
        "path", F.col("h.line_no").alias("head_no"), F.col("h.line").alias("head"),
        landed.csv_field_count(F.col("h.line")).cast("int").alias("width"))
    widest = heads.agg(F.max("width")).first()[0] or 1
    named = F.transform(F.slice(fields_by_position(F.col("head"), widest), F.lit(1), F.col("width")),
                        lambda name, i: F.lower(F.coalesce(name, F.concat(F.lit("_c"), (i + 1).cast("string")))))
    return heads.select("path", "head_no", "width", named.alias("names"))


def records_by_name(lines: DataFrame, files: DataFrame, columns: list[str], widest: int) -> DataFrame:
    """Records below the first lines of ``files``: path, line_no, line, a text column for each name in
    ``columns`` (NULL where the file lacks it), and ``_fits``: whether the record is as long as the first line."""
    fields = fields_by_position(F.col("line"), widest)
    below = lines.join(files, "path").where((F.col("line_no") > F.col("head_no")) & (F.col("line") != ""))
    parsed = below.withColumn("_fields", fields).withColumn(
        "_fits", landed.csv_field_count(F.col("line")) == F.col("width"))
    return parsed.select(
        F.col("path").alias(SOURCE_FILE), F.col("line_no").alias("_line_no"), F.col("line").alias("_line"), "_fits",
        *[F.get("_fields", (F.array_position("names", F.lit(c)) - 1).cast("int")).alias(c) for c in columns])


def table_name(dataset: str) -> str:
    """A catalog name for a folder; one with other characters gets a number, so no two share a table."""
    plain = re.sub(r"\W", "_", dataset.lower(), flags=re.ASCII)
    return plain if plain == dataset else f"{plain}_{crc32(dataset.encode()):08x}"


def register_dataset(spark: SparkSession, table: str, columns: list[str], folder: str) -> None:
    """Point the table at ``folder``, creating it or adding the columns that it lacks."""
    quoted = ["`" + c.replace("`", "``") + "` string" for c in [SOURCE_FILE, *columns]]
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({', '.join(quoted)}) USING parquet LOCATION '{folder}'")
        return
    have = {c.lower() for c in spark.table(table).columns}
    if new := [q for c, q in zip([SOURCE_FILE, *columns], quoted) if c not in have]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def refine_landing_zone(spark: SparkSession, sf_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Convert every landed dataset to Parquet and register or refresh its table; report what they hold.

    All datasets are written in one pass, to a new folder for each run, and each table then moves to its
    part of it. Records that don't fit their file's first line go to ``rejected`` there. With a stable
    ``database``, tables from earlier runs stay registered and gain new columns.
    """
    use_utc(spark)
    root = f"{root or work_dir(spark, 'landing-zone')}/run-{uuid.uuid4().hex}"
    database = database or f"landing_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, f"{root}/catalog")
    lines = landed.latest_versions(read_table(spark, sf_dir, "landed_lines").where(
        F.col("path").rlike(r"(?s)^landing/[^/]+/.*[.]csv$")))
    file_columns(lines).withColumn("dataset", F.regexp_extract("path", r"^landing/([^/]+)/", 1)).write.parquet(f"{root}/files")
    files = spark.read.parquet(f"{root}/files")

    # As many names as the catalog will hold; they come from first lines alone.
    found = files.groupBy("dataset").agg(F.count(F.lit(1)).alias("files"), F.max("width").alias("width"), F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("names")))).alias("names")).collect()
    if not found:
        return spark.createDataFrame([], REPORT)
    every, widest = sorted({c for d in found for c in d["names"]}), max(d["width"] for d in found)
    tables = F.create_map(*[F.lit(v) for d in found for v in (d["dataset"], table_name(d["dataset"]))])
    records = records_by_name(lines, files.drop("dataset"), every, widest).withColumn(
        "_table", tables[F.regexp_extract(SOURCE_FILE, r"^landing/([^/]+)/", 1)])
    records.where("_fits").drop("_fits", "_line", "_line_no").hint("rebalance", "_table").write.partitionBy(
        "_table").parquet(f"{root}/tables")
    records.where("not _fits").select("_table", SOURCE_FILE, "_line_no", "_line").write.parquet(f"{root}/rejected")
    rejected = spark.read.parquet(f"{root}/rejected").groupBy("_table").agg(F.count(F.lit(1)).alias("rejected"))

    reports = []
    for d in found:
        table = table_name(d["dataset"])
        register_dataset(spark, f"{database}.{table}", d["names"], f"{root}/tables/_table={table}")
        stored = spark.table(f"{database}.{table}")
        filled = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(_column(stored, c)).alias("filled")) for c in d["names"]])
        reports.append(stored.agg(F.count(F.lit(1)).alias("records"), filled.alias("f")).select(
            F.lit(d["dataset"]).alias("dataset"), F.lit(table).alias("_table"), F.lit(d["files"]).alias("files"), "records",
            F.inline("f")))
    return reduce(DataFrame.unionByName, reports).join(rejected, "_table", "left").select(
        "dataset", "column_name", "files", "records", "filled", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


def _column(df: DataFrame, name: str) -> Column:
    return df["`" + name.replace("`", "``") + "`"]
