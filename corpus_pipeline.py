"""From raw documents to packed training sequences: the stages, and a run of all of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import keep_known_language, learn_languages
from tidewater.llm.packing import pack_documents
from tidewater.llm.paragraphs import without_repeats
from tidewater.llm.quality import GOOD_SCORE, learn_quality, learnable_labels, quality_of
from tidewater.llm.shared import held_out, share_file, staged
from tidewater.llm.shingles import similar_documents
from tidewater.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is clearly in one of the labelled languages."""
    return keep_known_language(docs, learn_languages(docs.where(~held_out("doc_id"))))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good ones."""
    model = learn_quality(docs, labels=learnable_labels(spark, sf_dir))
    return docs.where(quality_of("text", model, spark) >= GOOD_SCORE)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row, by doc_id, of each class of near duplicates. Rows may share a doc_id."""
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    classes = staged(similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("n_shingles > 0").select(
        F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row"), "classes")
    first = classes.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    repeats = classes.join(first, "component_id").where("row <> first.row").select("row")
    return rows.join(repeats, "row", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long passage where it first occurs and cut it out of later documents."""
    cut = without_repeats(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return pack_documents(docs, share_file(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is written to the shared work folder and
    read again by the next one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
