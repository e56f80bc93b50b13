"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset containing the labels.
Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.llm.corpus import read_corpus, vocabulary_file
from tripyard.llm.discriminant import QualityClassifier
from tripyard.llm.jaccard import JaccardJoin
from tripyard.llm.packing import pack_documents
from tripyard.llm.quality_rules import QualityRules
from tripyard.llm.secret_scan import redact_secrets
from tripyard.llm.text_statistics import build_statistics_table
from tripyard.operators.materialize import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop predicted low-quality ones."""
    labels = read_corpus(spark, sf_dir, "labels")
    return QualityClassifier.fit(build_statistics_table(docs), labels).keep(docs)


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short documents, repetitive documents and isolation forest outliers."""
    labels = read_corpus(spark, sf_dir, "labels")
    return QualityRules.fit(build_statistics_table(docs), labels).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster linked by 5-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into pieces and pack those into 2048-token sequences."""
    pieces = pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_failures),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing the output of each stage."""
    scratch_dir = storage.create_scratch_folder(spark, "pipeline")
    df = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), scratch_dir)
    return df
