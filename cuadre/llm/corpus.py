"""Shared helpers for reading documents, keying them and materializing intermediate results.

A document's key is its ``doc_id`` plus a hash of its text. Rows that match on both are treated as
one document and get the same result, while rows with different texts stay distinct even if their
ids are equal or null. Null text is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.session import return_freed_memory, setting
from cuadre.sources.scratch import materialize, materialize_measured

DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def clean_text(docs: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(docs["text"], F.lit("")))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, the cleaned ``text`` and ``extra_cols`` to avoid name collisions."""
    return docs.select(
        docs["doc_id"].cast("long"), clean_text(docs).alias("text"), *extra_cols
    )


def text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(clean_text(docs)).alias("text_hash")


def join_results(
    docs: DataFrame, results_df: DataFrame, how: str, *conditions: Column
) -> DataFrame:
    """Join input rows, with any extra columns, to materialized results on the document key.

    Results grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    same_id = docs["doc_id"].cast("long").eqNullSafe(results_df["doc_id"])
    same_text = text_hash(docs) == results_df["text_hash"]
    return docs.join(
        results_df.hint("shuffle_hash"), [same_id, same_text, *conditions], how
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def store(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize rows to the shared scratch folder and clean up the upstream shuffle files."""
    return_freed_memory(rows.sparkSession)
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, label, **options)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``store``, but also return an aggregate metric computed during the write."""
    return_freed_memory(rows.sparkSession)
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_measured(rows, label, metric)
