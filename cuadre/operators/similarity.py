"""Exact similarity joins that use signature-based blocking to avoid comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import skew_join, tiled_join
from cuadre.operators.keys import SurrogateKey
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.scratch import materialize


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each unordered pair of the distinct ``text`` values at Levenshtein distance 1.

    Uses symmetric deletion: two such strings become equal when a character is deleted from one or
    both, so each string is indexed by its own hash and the hash of each single-character deletion.
    Strings in a bucket are all within one insertion of the same string, so bucket size is bounded
    by alphabet size and string length, regardless of row count. Returns ``text_a`` and ``text_b``.
    """
    keyed_texts = materialize(SurrogateKey("id", ["text"]).assign(texts), "texts")
    text, position = F.col("text"), F.col("place")
    # Each string explodes into one row per character, which its size on disk does not reflect.
    # Repartition for full parallelism, and never broadcast the signatures.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signatures = (
        keyed_texts.repartition(num_partitions, "id")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        # Skip repeated characters, since deleting any one in a run gives the same string.
        # The position past the end deletes nothing and yields the original string.
        .where(
            (position == 1)
            | (F.substring(text, position, 1) != F.substring(text, position - 1, 1))
        )
        .select(
            "id", F.xxhash64(F.overlay(text, F.lit(""), position, 1)).alias("signature")
        )
    )
    candidates = (
        _add_column_suffix(signatures, "a", "id")
        .join(_add_column_suffix(signatures, "b", "id").hint("merge"), "signature")
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            _add_column_suffix(keyed_texts, side, "id", "text"),
            f"id_{side}",
            "inner",
        )
    return candidates.where(F.levenshtein("text_a", "text_b", 1) == 1).select(
        "text_a", "text_b"
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` holds distinct (``owner``, ``item``) pairs. With each set sorted by ascending item
    frequency, similar sets must overlap in their prefixes. Candidates are joined on prefix items
    only, which keeps very frequent items from generating pairs (prefix filtering; Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each candidate's exact
    overlap is then counted without collecting any set into a single row.

    Returns ``owner_a``, ``owner_b``, ``shared`` and ``similarity``, with ``owner_a < owner_b``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    min_similarity = Fraction(str(threshold))
    members = materialize(members, "members")
    candidates = _find_candidate_pairs(
        _order_items_by_frequency(members, min_size), min_similarity
    )

    items_a = skew_join(
        candidates, _add_column_suffix(members, "a", "owner"), "owner_a", "inner"
    )
    intersection = skew_join(
        items_a,
        _add_column_suffix(members, "b", "owner"),
        ["owner_b", "item"],
        "left_semi",
    )
    overlap = F.col("shared")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        intersection.groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .where(overlap >= _ceil_fraction(union_size, min_similarity))
        .select(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
            overlap,
            (overlap / union_size).alias("similarity"),
        )
    )


def _order_items_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's shared items, with the set ``size`` and a ``following`` count.

    ``following`` is the number of items after this one in ascending frequency order.
    """
    set_sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    item_counts = members.groupBy("item").agg(F.count("*").alias("holders"))
    shared_items = skew_join(
        members, item_counts.where(F.col("holders") > 1), "item", "inner"
    )
    shared_items = skew_join(
        shared_items, set_sizes.where(F.col("size") >= min_size), "owner", "inner"
    )
    by_frequency_desc = OrderedGroups.of(
        shared_items, ["owner"], F.desc("holders"), "item"
    )
    return by_frequency_desc.with_earlier(
        following=PrecedingAggregate.count()
    ).rows.drop("holders")


def _find_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of a smaller set ``a`` and a larger set ``b`` that may meet the threshold.

    A pair that requires an overlap of k has at least k - 2 items after its second match. Requiring
    two prefix matches rather than one prunes nearly all false positives before verification.
    """
    size = F.col("size")
    suffix_length = F.col("following")
    columns = ("owner", "size", "following")
    prefix_a = items.where(
        suffix_length + 2 >= _ceil_fraction(size, 2 * threshold / (1 + threshold))
    )
    prefix_b = items.where(suffix_length + 2 >= _ceil_fraction(size, threshold))
    min_overlap = _ceil_fraction(
        F.col("size_a") + F.col("size_b"), threshold / (1 + threshold)
    )
    return (
        tiled_join(
            _add_column_suffix(prefix_b, "b", *columns),
            _add_column_suffix(prefix_a, "a", *columns),
            ["item"],
        )
        .where(F.struct("size_a", "owner_a") < F.struct("size_b", "owner_b"))
        .where(F.col("size_a") >= min_overlap)
        .where(F.least("following_a", "following_b") + 2 >= min_overlap)
        .groupBy("owner_a", "size_a", "owner_b", "size_b")
        .agg(F.count("*").alias("early"))
        .where(F.col("early") >= F.least(min_overlap, F.lit(2)))
        .drop("early")
    )


def _ceil_fraction(value: Column, fraction: Fraction) -> Column:
    """Return ``value * fraction`` rounded up to an integer."""
    return F.ceil(value * fraction.numerator / fraction.denominator)


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})
