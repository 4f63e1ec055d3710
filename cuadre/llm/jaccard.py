"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import DOCUMENT_KEY, join_results, store
from cuadre.llm.regions import metric_join
from cuadre.llm.shingles import compute_shingles
from cuadre.operators.dedup import first_per_key
from cuadre.operators.graph import connected_components
from cuadre.operators.joins import skew_join
from cuadre.sources.scratch import release


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, percent: int = 80, leaf_shingles: int = 1 << 18
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` for each row.

    Each document is represented by its set of ``width``-word shingles, after lowercasing A-Z and
    splitting on ASCII whitespace. Two documents are linked if their Jaccard similarity is at least
    ``percent`` percent (inclusive). ``n_links`` is the number of rows linked to a row, and
    ``component_id`` is the minimum ``doc_id`` in its connected component. Identical sets are
    deduplicated before the join, and each task compares two groups of sets with about
    ``leaf_shingles`` shingles per group.

    A text shorter than ``width`` words forms a single shingle, and a text that is null or has no
    words is never linked. Long texts are not truncated. Duplicate rows each produce an output row
    and are linked to each other. Null ids sort last, so ``component_id`` is null only if every id
    in the cluster is null. Other columns are not read, and empty input produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    shingles_df = compute_shingles(docs, width, percent)
    sort_key = F.struct(F.col("doc_id").isNull().alias("last"), *DOCUMENT_KEY)
    sets_df = (
        shingles_df.where(F.col("shingles").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("place"),
            F.first("shingles").alias("shingles"),
        )
    )
    sets_df = store(
        sets_df.withColumn("set_id", F.monotonically_increasing_id()), "distinct-sets"
    )
    links_df = metric_join(
        sets_df.select("set_id", "copies", "shingles"), percent, leaf_shingles
    )

    first_key = F.coalesce("first", sort_key)
    joined_df = skew_join(
        shingles_df.drop("shingles"),
        _cluster_shingle_sets(sets_df, links_df),
        "fingerprint",
    )
    clusters_df = joined_df.select(
        *DOCUMENT_KEY,
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (first_key == sort_key).alias("is_first"),
    )
    clusters_df = store(clusters_df, "classes")
    release(shingles_df, sets_df, links_df)
    return clusters_df


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, plus all unlinked rows, unmodified."""
    linked_df = cluster_by_jaccard(docs, width, percent).where("n_links > 0")
    linked_df = store(linked_df.select(*DOCUMENT_KEY, "is_first").distinct(), "linked")
    flagged_df = join_results(docs, linked_df, "left").select(
        F.struct(docs["*"]).alias("row"), linked_df["*"]
    )
    representatives_df = first_per_key(
        flagged_df.where("is_first"), DOCUMENT_KEY, F.to_json("row")
    )
    return (
        flagged_df.where("is_first IS NULL").union(representatives_df).select("row.*")
    )


def _cluster_shingle_sets(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the cluster's ``first`` document and ``n_links`` for each ``fingerprint``."""
    components_df = connected_components(
        links_df.selectExpr("set_id AS source", "root AS target")
    )
    link_counts_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    labeled_df = skew_join(
        sets_df.drop("shingles"), components_df.toDF("set_id", "component"), "set_id"
    )
    labeled_df = labeled_df.withColumn("component", F.coalesce("component", "set_id"))
    representatives_df = labeled_df.groupBy("component").agg(
        F.min("place").alias("first")
    )
    labeled_df = skew_join(
        skew_join(labeled_df, link_counts_df, "set_id"),
        representatives_df,
        "component",
        "inner",
    )
    return labeled_df.selectExpr(
        "fingerprint", "first", "copies - 1 + ifnull(links, 0) AS n_links"
    )
