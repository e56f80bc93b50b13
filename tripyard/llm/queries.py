"""Queries that run each operator with its standard parameters and return verifiable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.llm import byte_bpe, packing, page_diff, secret_scan, token_shards, warc
from tripyard.llm.corpus import read_corpus, vocabulary_file
from tripyard.llm.discriminant import QualityClassifier
from tripyard.llm.jaccard import JaccardJoin
from tripyard.llm.quality_rules import QualityRules
from tripyard.llm.text_statistics import build_statistics_table
from tripyard.operators.materialize import materialize


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each one's position and checksum."""
    folder = storage.create_scratch_folder(spark, "tokens")
    token_shards.write_token_shards(
        read_corpus(spark, data_dir),
        folder,
        vocabulary_file("byte_bpe_50k.json"),
        end_id=2,
    )
    stored_docs = token_shards.read_token_shards(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back their records with revisits resolved."""
    folder = storage.create_scratch_folder(spark, "warc")
    warc.write_archives(
        warc.pages_to_captures(read_corpus(spark, data_dir, "pages")), folder
    )
    headers = warc.resolve_revisits(warc.read_archives(spark, folder))
    return headers.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, their digest, and all spans.

    The span of an assignment is the whole match, from the name to the end of the value.
    """
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(
        read_corpus(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_diff.extract_main_text(read_corpus(spark, data_dir, "pages"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of its token ids and decoded bytes."""
    ranks_file = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(
        read_corpus(spark, data_dir), ranks_file, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with a third of the labels held out, then score all documents."""
    is_held_out = F.expr("(crc32(string(doc_id)) % 3 = 1) IS TRUE")
    stats_df = materialize(build_statistics_table(read_corpus(spark, data_dir)))
    model = QualityClassifier.fit(
        stats_df, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return stats_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score("statistics").alias("score"),
    ).withColumn("predicted", F.expr("int(score >= 0.5)"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components by 3-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    stats_df = materialize(build_statistics_table(read_corpus(spark, data_dir)))
    scored = QualityRules.fit(stats_df, read_corpus(spark, data_dir, "labels")).judge(
        stats_df
    )
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id",
        *(f"statistics.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "anomaly",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_corpus(spark, data_dir), vocabulary_file("word_bpe_49k.json"), end_id=1
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
