"""Row-level transforms: mapping, prefixes, day ranges, routing, sampling and packing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import code_points


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]], strict: bool = False) -> DataFrame:
    """Project, rename and cast in one step: ``(src, src_type, dst, dst_type)`` tuples.

    Values that do not fit ``dst_type`` become NULL, unless ``strict`` asks for a failure.
    """
    cols = []
    for src, _src_type, dst, dst_type in mapping:
        c = F.col(src)
        cols.append((c.cast(dst_type) if strict else c.try_cast(dst_type)).alias(dst))
    return df.select(*cols)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with the literal ``prefix`` (case-sensitive)."""
    return df.where(F.col(col).startswith(prefix))


def filter_ms_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows with ``lo <= col <= hi`` on the raw column, so the range reaches the scan."""
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi)))


def route_rows(col: Column, cases: Sequence[tuple[str, str]], default: str) -> Column:
    """Label by the first exact text match; NULL and every other value take ``default``."""
    out = None
    for value, label in cases:
        out = F.when(col == value, F.lit(label)) if out is None else out.when(col == value, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def row_identity(df: DataFrame) -> list[Column]:
    """A per-row identity of a file scan that does not depend on how files are split into
    partitions: file path plus row index in the file."""
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def keyed_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[Column]) -> DataFrame:
    """Bernoulli sample without replacement decided by a seeded hash of ``key``.

    The same seed and rows give the same sample regardless of partitioning; rows with
    distinct keys (even if their values repeat) are decided independently.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(scale))
    return df.where(h < F.lit(int(round(fraction * scale))))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided by each row's values and, for repeated rows, its copy number.

    The same seed and rows give the same sample whatever files or partitions hold them. Counting
    copies takes one shuffle; a very frequent row is one row there, and its copies are then told
    apart in blocks. Columns must be ones that Spark can group by.
    """
    cols, block = df.columns, 100_000
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    blocks = counted.withColumn("__from", F.explode(F.sequence(F.lit(1).cast("bigint"), "__n", F.lit(block).cast("bigint"))))
    copies = blocks.withColumn("__copy", F.explode(F.sequence("__from", F.least("__n", F.col("__from") + block - 1))))
    return keyed_sample(copies, fraction, seed, [*map(F.col, cols), F.col("__copy")]).select(*cols)


def sample_file_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keyed sample of a file-backed DataFrame, keyed by each row's file position.

    It needs no shuffle, which suits estimates; other files with the same rows give another sample.
    """
    cols = df.columns
    return keyed_sample(df.select(*cols, "_metadata"), fraction, seed, row_identity(df)).select(*cols)


def rebalance(df: DataFrame, n: int | None = None, cols: Sequence[str] = ()) -> DataFrame:
    """Spread uneven input evenly; rows unchanged.

    Without ``n`` adaptive execution sizes the partitions (splitting skewed ones and
    merging small ones); with ``n`` the data is shuffled into exactly ``n`` partitions.
    """
    if n is None:
        return df.hint("rebalance", *cols)
    return df.repartition(n, *cols) if cols else df.repartition(n)


def char_counts(df: DataFrame, col: str) -> DataFrame:
    """Per distinct value of ``col``, each distinct code point and how often it occurs.

    Values are de-duplicated first (a partial aggregation), so a very common value costs
    one row, not one per occurrence.
    """
    names = df.select(col).distinct()
    return (
        names.select(col, F.explode(code_points(F.col(col))).alias("ch"))
        .groupBy(col, "ch")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )


def char_count_map(df: DataFrame, col: str, name: str = "counts") -> DataFrame:
    """Per distinct value of ``col``, one map from each code point to its count."""
    pairs = char_counts(df, col)
    return pairs.groupBy(col).agg(F.map_from_entries(F.collect_list(F.struct("ch", "n"))).alias(name))


def map_rows(df: DataFrame, fn: Callable[[dict], tuple | dict | None], schema: T.StructType | str) -> DataFrame:
    """Apply a user's Python function to every row, Arrow batch by batch.

    ``fn`` takes a row as a dict and returns a tuple, a dict keyed by output column, or
    ``None`` to drop the row. This is the escape hatch for logic the built-in functions
    cannot express; prefer column expressions where they can.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()

    def run(batches: Iterable):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                res = fn(rec)
                if res is None:
                    continue
                rows.append(res if isinstance(res, dict) else dict(zip(names, res)))
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def pack_manifest(df: DataFrame, order: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows as aligned lists of one-field objects in ``order``, serialised as one JSON value.

    ``fields`` maps output keys to columns, e.g. ``[("LogGroupName", "group_name")]``.
    The manifest is a single row by nature, so its input should be a bounded list (such as
    catalogue entries), not event data.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("__o"), *[F.col(c).alias(k) for k, c in fields])))
    def one_field(key: str):
        return lambda r: F.struct(r[key].alias(key))

    obj = F.struct(*[F.transform(F.col("__rows"), one_field(k)).alias(k) for k, _ in fields])
    return df.agg(rows.alias("__rows")).select(F.to_json(obj).alias("manifest"))
