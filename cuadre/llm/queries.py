"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.bpe import Vocabulary, round_trip
from cuadre.llm.corpus import read_table
from cuadre.llm.jaccard import cluster_by_jaccard
from cuadre.llm.language import identify_language, train_language_model
from cuadre.llm.licenses import scan_licenses
from cuadre.llm.line_dedup import remove_repeated_lines
from cuadre.llm.neighbours import VectorIndex
from cuadre.llm.quality import evaluate_quality
from cuadre.llm.sharding import make_shard_names, write_shards
from cuadre.sources.files import Folder
from cuadre.sources.scratch import new_scratch_path


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    clusters = cluster_by_jaccard(
        read_table(spark, source, "documents"), width=4, percent=85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    return evaluate_quality(read_table(spark, source, "documents")).drop(
        "text_hash", "group"
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 vectors by inner product for every twentieth embedding."""
    embeddings = read_table(spark, source, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def license_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find the licence texts and notices in each document."""
    return scan_licenses(read_table(spark, source, "documents"))


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained with 20% of them held out."""
    docs = read_table(spark, source, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.where(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def token_round_trips(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    )
    return round_trip(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 16
) -> DataFrame:
    """Write the documents as shards in the new folder ``target`` and return their assignments."""
    path = target or new_scratch_path(spark, "shards")
    written = write_shards(
        read_table(spark, source, "documents"), path, make_shard_names(shards)
    )
    if not target:
        Folder(spark, path).remove_on_exit()
    return written.select(
        "doc_id", "slot", "shard", F.crc32("text").alias("text_crc32")
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report what was removed."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
