"""Similarity join of documents on word shingles by partition enumeration.

The domain of shingles is cut into more partitions than two similar sets of a size band can have
differences. Differences cannot touch them all, so the two sets agree on the content of some
partition; with each partition enumerated as a signature of its own, they share a signature.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.near import PERCENT, mix, set_columns, shared_signatures, similar_classes
from tidewater.llm.shared import staged
from tidewater.tables import read_table

#: Size bands: the numbers of partitions in use, each half as large again as the one before.
BANDS = np.unique(np.ceil(4 * 1.5 ** np.arange(60)).astype(np.int64))


def differences(total: np.ndarray) -> np.ndarray:
    """How many elements at most two similar sets do not share, by the sum of their sizes."""
    return total * (100 - PERCENT) // (100 + PERCENT)


def band(differ: np.ndarray) -> np.ndarray:
    """The band for so many differences. A tenth more partitions and three more than needed leave
    room for empty ones."""
    return np.searchsorted(BANDS, differ + differ // 10 + 4)


def signatures(hashed: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets given as sorted hashes and ends, and the number of the set each belongs to.

    A set signs in the bands of its smallest and its largest possible partner (they are neighbours at
    most). Empty partitions do not sign. A set with so few others that differences could touch them
    all signs with each of its elements too, as does any partner with which it might agree on empty
    partitions only.
    """
    size = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(size)), size)
    smallest = band(differences(size + (size * PERCENT + 99) // 100))
    largest = band(differences(size + size * 100 // PERCENT))
    found, owners = [], []
    for level, signs in ((smallest, size > 0), (largest, largest > smallest)):
        mine = signs[owner]
        own, elements = owner[mine], hashed[mine]
        if not len(own):
            continue
        parts = BANDS[level][own].astype(np.uint64)
        cell = ((elements >> np.uint64(32)) * parts) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (cell[1:] != cell[:-1])]))
        content = np.add.reduceat(mix(elements), start)
        found.append(mix(content ^ mix(cell[start] << np.uint64(32) | parts[start])))
        owners.append(own[start])
        filled = np.bincount(own[start], minlength=len(size))
        most = np.minimum(BANDS[level] - 4, differences(size + size * 100 // PERCENT))
        few = (signs & (filled <= most))[own]
        found.append(mix(elements[few] ^ mix(parts[few])))
        owners.append(own[few])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Join documents (doc_id, text) that share four fifths of their shingles.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id
    that links lead to. Texts without words (NULL, empty, white space) have 0 shingles and link with
    nothing; their component is their own doc_id. Repeated rows stay and share their component.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = staged(docs.select("doc_id", set_columns("text", elements=False).alias("s")).select("doc_id", "s.*"), "shingles")
    groups = staged(shared_signatures(docs, signatures), "signatures")
    first = found.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    shapes = found.join(groups.select("key").distinct(), "key", "left_semi").drop("doc_id").dropDuplicates(["key"])

    def elements_of(keys: DataFrame) -> DataFrame:
        # One document stands for each set; a repeated doc_id may bring its other texts along.
        wanted = staged(first.join(keys, "key").select(F.col("first").alias("doc_id")), "wanted")
        sets = docs.join(wanted, "doc_id", "left_semi").select(set_columns("text", elements=True).alias("s"))
        return sets.select("s.*").dropDuplicates(["key"])

    classes = similar_classes(groups, staged(shapes, "shapes"), elements_of)
    grouped = first.join(classes.withColumnRenamed("id", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_key = grouped.join(least, "component").select("key", "component_id")
    return found.join(by_key, "key", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicate documents for every document."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
