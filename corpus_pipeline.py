"""From raw documents to token ids: five stages, each over all that the one before kept.

Every stage is written as Parquet to the shared folder and read again by the next, so an executor
lost later costs no finished stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.llm import byte_bpe, decontaminate, jaccard_join, personal_data, quality
from rillet.llm.jobs import VOCABULARY
from rillet.session import scratch_path
from rillet.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    copies = jaccard_join.jaccard_components(docs).where("doc_id != component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Items of fewer than five words are common phrases."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), least_words=5)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind.  All rows stay, null texts as they are; ``n_chars``, if there is
    such a column, follows the new text."""
    hidden = personal_data.redact(docs, personal_data.train_number_judge(docs))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_vocabulary(VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
