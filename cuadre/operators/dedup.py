"""Deduplication and upserts: keep the first, latest or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup, not_among


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this filter as a window group limit on both sides of the shuffle. Each map task
    emits at most ``n`` rows per key, so even a heavily skewed key is reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key by ``updated_at``.

    If that column is absent, keep the row that sorts first by the other columns, so the result
    is deterministic.
    """
    columns = [column.lower() for column in df.columns]
    if "updated_at" in columns:
        return first_per_key(df, [key], F.desc("updated_at"))
    return first_per_key(df, [key], *map(F.asc_nulls_last, columns))


def later_states(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming records that are new or updated, with ``is_new`` marking the new ones.

    Both inputs must have one row per key. A record is updated if its ``updated_at`` is later or,
    when that column is absent, if any column differs.
    """
    has_updated_at = "updated_at" in map(str.lower, existing_df.columns)
    compare_cols = ["updated_at"] if has_updated_at else existing_df.columns
    existing_versions = existing_df.select(
        *keys, F.struct(compare_cols).alias("_known")
    )
    incoming = F.struct(compare_cols)
    existing = F.col("_known")
    joined_df = lookup(incoming_df, existing_versions, keys).withColumn(
        "is_new", existing.isNull()
    )
    is_updated = incoming > existing if has_updated_at else incoming != existing
    return joined_df.where(F.col("is_new") | is_updated).drop("_known")


def upsert_rows(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, replacing rows with matching keys.

    Passing ``candidates`` avoids one scan of ``existing_df``; see ``among``.
    """
    return not_among(
        existing_df, updates_df.select(*keys), keys, candidates
    ).unionByName(updates_df)
