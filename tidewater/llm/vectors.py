"""Near-duplicate embeddings by p-stable hashing.

Normalised vectors are projected on random directions and the projections are cut into steps; a
bucket is a run of such steps. Vectors of high cosine are close in Euclidean distance and share a
bucket in at least one of several tables; there they are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import connected_components, staged
from tidewater.tables import read_table

#: At cosine 0.95 (distance 0.316) one step of 2.5 holds both vectors in 9 of 10 draws, so 16 steps
#: in 18 % of tables; all 36 tables miss 1 pair in 1,300. Unrelated vectors meet in 1 of 7,800 buckets.
TABLES, STEPS, WIDTH = 36, 16, 2.5
#: Larger buckets are cut into blocks, and each pair of blocks is a task's unit of work.
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 200_000


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """One bucket number for each table and normalised vector."""
    random = np.random.default_rng(vectors.shape[1])
    steps = np.floor((vectors @ random.standard_normal((vectors.shape[1], TABLES * STEPS))
                      + random.uniform(0, WIDTH, TABLES * STEPS)) / WIDTH).astype(np.int64)
    odd = random.integers(1, 1 << 62, TABLES * STEPS) * 2 + 1
    mixed = (steps * odd).reshape(-1, TABLES, STEPS).sum(axis=2).view(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)).astype(np.int32)


def unit(vectors: list) -> np.ndarray:
    v = np.array([np.asarray(x, np.float64) for x in vectors])
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def block_links(ids: np.ndarray, copies: np.ndarray, v: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray,
                threshold: float) -> pd.DataFrame:
    """Links found in one bucket, or between its blocks (``side`` 0 and 1): for each linked vector
    how many others it links with, and one vector that its links lead to.

    A pair that meets in an earlier table was counted there. No pair leaves this function.
    """
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(ids)),) * 2
    near = v[left] @ v[right].T >= threshold
    if not side.any():
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    a, b = left[a], right[b]
    if table:
        new = [~(keys[a[i:i + PAIRS_AT_ONCE], :table] == keys[b[i:i + PAIRS_AT_ONCE], :table]).any(axis=1)
               for i in range(0, len(a), PAIRS_AT_ONCE)]
        new = np.concatenate([np.zeros(0, bool), *new])
        a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = np.arange(len(ids))
    while len(a) and (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "to": ids[root[linked]]})


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding) whose cosine is ``threshold`` or more.

    Returns vec_id, n_links (other rows linked directly) and component_id (the smallest vec_id that
    links lead to) for each row. Vectors that are NULL, empty, zero or hold NULL or non-finite
    components, and vectors of different lengths, do not link. Equal vectors are compared as one, so
    copies cost nothing; repeated rows count as copies. Other columns are ignored.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, e).alias("embedding"))
    distinct = staged(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")

    @F.pandas_udf("array<int>")
    def hashed(embeddings: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embeddings), dtype=object)
        for _, same in embeddings.groupby(embeddings.map(len)):
            for i, keys in zip(same.index, bucket_keys(unit(list(same)))):
                out[i] = keys
        return out

    keyed = staged(distinct.withColumn("keys", hashed("embedding")), "keys")
    bucket = [F.size("embedding").alias("length"), F.posexplode("keys").alias("table", "bucket")]
    sizes = keyed.select(*bucket).groupBy("length", "table", "bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # In a bucket of several blocks each row goes to every pair of blocks that holds its own.
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = keyed.select("*", *bucket).join(sizes.drop("n"), ["length", "table", "bucket"]).withColumn(
        "block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "copies", "embedding", "keys", "length", "table", "bucket",
        F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))

    unit_of_work = ["length", "table", "bucket", "lo", "hi"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            number = (batch[unit_of_work] != batch[unit_of_work].shift()).any(axis=1).cumsum().to_numpy()
            starts = np.flatnonzero(np.diff(number, prepend=0))
            yield from linked(batch, starts[:-1], starts[1:])
            rest = batch.iloc[starts[-1]:]  # the last one may go on in the next batch
        if rest is not None:
            yield from linked(rest.reset_index(drop=True), np.array([0]), np.array([len(rest)]))

    def linked(batch: pd.DataFrame, starts: np.ndarray, ends: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, copies, side = (batch[c].to_numpy() for c in ("id", "copies", "side"))
        found = []
        for a, b in zip(starts, ends):
            if b - a > 1:
                found.append(block_links(ids[a:b], copies[a:b], unit(list(batch["embedding"].iloc[a:b])),
                                         np.stack(batch["keys"].iloc[a:b]), int(batch["table"].iloc[a]),
                                         side[a:b], threshold))
        if found := [f for f in found if len(f)]:
            yield pd.concat(found)

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = staged(met.repartition(parts, *unit_of_work).sortWithinPartitions(*unit_of_work).mapInPandas(
        link, "id bigint, links bigint, to bigint"), "links")
    classes = connected_components(links.select(F.col("id").alias("src"), F.col("to").alias("dst")))
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(degrees, "id", "left").join(classes, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every embedding; the smallest id of a class is kept."""
    found = similar_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
