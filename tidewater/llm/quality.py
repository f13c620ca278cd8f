"""Quality classification by nearest-neighbour voting.

A bounded sample of labelled texts is turned into latent-semantic vectors (weighted term counts,
reduced by a singular value decomposition) and sent to every task. Each text's vector is compared
with all of them in blocks, and its most similar neighbours vote, weighted by similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import held_out, use_short_batches
from tidewater.tables import read_table

#: Terms are hashed to so many columns; half hold words, half their shapes.
COLUMNS = 4096
CACHED_WORDS = 500_000
BLOCK = 512
SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "X" if len(m[0]) > 1 and m[0].isupper() else "x"),
          (re.compile(r"\d+"), "9"))


def word_columns(word: str) -> tuple[int, int]:
    """The columns of a word in lower case and of its shape, in which letters and digits are folded
    (``Word.`` is ``x.``, ``WORD!!`` is ``X!!``)."""
    shape = word
    for pattern, to in SHAPES:
        shape = pattern.sub(to, shape)
    half = COLUMNS // 2
    return crc32(word.lower().encode()) % half, half + 1 + crc32(shape.encode()) % (half - 1)


class TermCounter:
    """Term counts of texts, with frequent words' columns remembered within a bound."""

    def __init__(self):
        self.known: dict[str, tuple[int, int]] = {}

    def rows(self, texts: list[str | None]) -> np.ndarray:
        """One row of damped term shares for each text; NULL and empty texts give zeros. The first
        shape column holds the share of words that repeat the word before them."""
        out = np.zeros((len(texts), COLUMNS), np.float32)
        for row, text in zip(out, texts):
            words = (text or "").split()
            if not words:
                continue
            counts = Counter(words)
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for w in counts:
                if w not in self.known:
                    self.known[w] = word_columns(w)
            at = np.array([self.known[w] for w in counts])
            n = np.fromiter(counts.values(), np.float32, len(counts))
            total = n.sum()
            row += np.bincount(at.ravel(), np.repeat(n / total, 2), COLUMNS)
            row[COLUMNS // 2] = sum(map(eq, words, words[1:])) / total
        return np.sqrt(out)


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs; its size is fixed by the sample, not by the corpus."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 25

    def embed(self, rows: np.ndarray) -> np.ndarray:
        v = (rows * self.weights) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of the vote for label 1, each label's votes weighted by its rarity in the sample."""
        share = self.labels.mean()
        if share in (0.0, 1.0):
            return np.full(len(rows), share)
        near = self.embed(rows) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, top, axis=1), 0.01) ** 8
        good = (votes * self.labels[top]).sum(axis=1) / share
        bad = (votes * (1 - self.labels[top])).sum(axis=1) / (1 - share)
        return good / (good + bad)


def learn_quality(texts: DataFrame, text: str = "text", label: str = "quality", sample_docs: int = 4000,
                  axes: int = 64, least_docs: int = 400, labels: DataFrame | None = None,
                  key: str = "doc_id") -> QualityModel | None:
    """Fit on about ``sample_docs`` distinct labelled texts, chosen by their hashes (so the choice
    repeats on any cluster), with about ``least_docs`` of each label if there are so many. How often a
    text is repeated does not change its chance or that of the others. Rows with a NULL text or label
    teach nothing; None if there are none.

    The labels stand beside the texts, or in a table of their own (``labels``: key, label). That one is
    joined with the texts' hashes, so of the texts only the chosen ones travel."""
    texts = texts.where(F.col(text).isNotNull())
    h, y = F.xxhash64(text).alias("h"), F.col(label).cast("double").alias("y")
    labelled = texts.select(h, y) if labels is None else texts.select(F.col(key).alias("key"), h).join(
        labels.select(F.col(key).alias("key"), y), "key")
    pairs = labelled.select("h", "y").where("y is not null").distinct()
    distinct = {r["y"]: r["n"] for r in pairs.groupBy("y").agg(F.count("h").alias("n")).collect()}
    if not distinct:
        return None
    share = F.create_map(*[F.lit(float(v)) for y, n in distinct.items()
                           for v in (y, min(1.0, max(sample_docs / sum(distinct.values()), least_docs / n)))])
    counter = TermCounter()

    @F.pandas_udf("binary")
    def count_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.rows([t])[0].astype(np.float16).tobytes() for t in texts])

    chosen = pairs.where(F.pmod("h", F.lit(1 << 40)) / F.lit(float(1 << 40)) < share[F.col("y")])
    sample = texts.select(F.col(text).alias("t"), h).join(F.broadcast(chosen), "h").distinct().select(count_terms("t").alias("r"), "y", "h")
    found = sorted(sample.collect(), key=lambda r: (r["h"], r["y"]))
    if not found:
        return None
    terms = np.frombuffer(b"".join(r["r"] for r in found), np.float16).reshape(-1, COLUMNS).astype(np.float32)
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.1
    weights[COLUMNS // 2:] *= 3  # shapes say more about quality than the words themselves
    weighted = terms * weights
    # Randomised range finder: the leading right singular vectors from a thin random projection.
    thin = weighted @ np.random.default_rng(0).standard_normal((COLUMNS, min(axes + 16, len(terms))), np.float32)
    for _ in range(3):
        thin = weighted @ (weighted.T @ np.linalg.qr(thin)[0])
    basis = np.linalg.qr(thin)[0]
    right = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:axes].T.astype(np.float32)
    model = QualityModel(weights, right, np.zeros(0), np.array([r["y"] for r in found], np.float32))
    return QualityModel(weights, right, model.embed(terms), model.labels)


def quality_of(text: str | Column, model: QualityModel | None, spark: SparkSession) -> Column:
    """How likely each text is a good one (0 to 1). Without a model every text gets 0.5; NULL and
    empty texts are compared as texts without terms."""
    use_short_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, known = TermCounter(), shared.value
        for texts in batches:
            values = list(texts)
            blocks = [values[i:i + BLOCK] for i in range(0, len(values), BLOCK)]
            yield pd.Series([s for b in blocks for s in (known.score(counter.rows(b)) if known else [0.5] * len(b))],
                            dtype="float64")

    return score(F.col(text) if isinstance(text, str) else text)


#: Texts that score lower count as bad.
GOOD_SCORE = 0.3


def learnable_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents' quality labels, without the fifth that no model learns from."""
    return read_table(spark, sf_dir, "labels").select("doc_id", "quality").where(~held_out("doc_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn_quality(docs, labels=learnable_labels(spark, sf_dir))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_of("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
