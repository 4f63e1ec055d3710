"""Supplier entity resolution: match tax ids likely to be the same supplier by recorded name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import plain_name
from cuadre.operators.dedup import first_per_key, top_n_per_key
from cuadre.operators.graph import connected_components
from cuadre.operators.joins import lookup, skew_join
from cuadre.operators.similarity import find_one_edit_pairs
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize

# Shorter normalized names collide too often to identify a supplier.
MIN_NAME_LENGTH = 8

# Approximate number of tax ids per salt bucket when joining on a shared name.
_BLOCK_SIZE = 256


def supplier_names(mentions: DataFrame) -> DataFrame:
    """Return distinct pairs of ``nit`` and normalized ``name`` (null if missing or too short)."""
    raw_names = mentions.where(F.isnotnull("nitprov")).distinct()
    normalized_df = raw_names.select(
        F.col("nitprov").alias("nit"),
        plain_name(F.col("razonsocialprov")).alias("name"),
    )
    valid_name = F.when(F.length("name") >= MIN_NAME_LENGTH, F.col("name"))
    return materialize(
        normalized_df.withColumn("name", valid_name).distinct(), "supplier-names"
    )


def find_fuzzy_name_matches(suppliers: DataFrame) -> DataFrame:
    """Return all pairs of records with different tax ids and names within edit distance 1.

    Distinct names are matched before tax ids are joined back, so no non-matching pairs are
    generated. The join is salted to handle skew from names shared by many tax ids.
    """
    suppliers = suppliers.dropna(subset="name")
    name_counts = suppliers.groupBy("name").agg(F.count("*").alias("holders"))
    bucket_counts = name_counts.select(
        F.col("name").alias("name_b"),
        F.ceil(F.col("holders") / _BLOCK_SIZE).alias("blocks"),
    )
    name_pairs = _find_similar_name_pairs(name_counts).join(bucket_counts, "name_b")

    replicated_df = skew_join(
        suppliers.toDF("nit_a", "name_a"), name_pairs, "name_a", "inner"
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    salted_df = skew_join(
        suppliers.toDF("nit_b", "name_b"), bucket_counts, "name_b", "inner"
    ).select("nit_b", "name_b", F.pmod(F.xxhash64("nit_b"), "blocks").alias("block"))
    return (
        replicated_df.join(salted_df.hint("merge"), ["name_b", "block"])
        .where(F.col("nit_a") < F.col("nit_b"))
        .select("nit_a", "name_a", "nit_b", "name_b", "distance")
    )


def find_lowest_id_matches(suppliers: DataFrame) -> DataFrame:
    """Match each tax id to the lowest other id with a similar name, with their closest name pair.

    The match is always one of the two lowest ids for its name, so each name contributes at most
    two candidates, regardless of how many tax ids share it.
    """
    suppliers = suppliers.dropna(subset="name")
    name_counts = suppliers.groupBy("name").agg(F.count("*").alias("holders"))
    lowest_ids = top_n_per_key(suppliers, ["name"], ["nit"], 2, "place").toDF(
        "nit_b", "name_b", "place"
    )
    candidates = lookup(
        _find_similar_name_pairs(name_counts), lowest_ids, "name_b", "inner"
    )
    candidates = first_per_key(candidates, ["name_a", "nit_b"], "distance", "name_b")
    candidates = top_n_per_key(candidates, ["name_a"], ["nit_b"], 2, "place")
    pairs = skew_join(suppliers.toDF("nit_a", "name_a"), candidates, "name_a", "inner")
    best_matches = first_per_key(
        pairs.where("nit_a <> nit_b"),
        ["nit_a"],
        "nit_b",
        "distance",
        "name_a",
        "name_b",
    )
    return best_matches.select("nit_a", "name_a", "nit_b", "name_b", "distance").toDF(
        "nitprov", "name", "candidate_nit", "candidate_name", "distance"
    )


def _find_similar_name_pairs(name_counts: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1 in both directions, plus self-pairs for shared names."""
    fuzzy_pairs = find_one_edit_pairs(
        name_counts.select(F.col("name").alias("text"))
    ).selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (name_a, name_b)", "1 AS distance"
    )
    return fuzzy_pairs.union(
        name_counts.where(F.col("holders") > 1).selectExpr("name", "name", "0")
    )


def build_identity_groups(suppliers: DataFrame) -> DataFrame:
    """Group tax ids transitively by shared name, returning each with its group's min id and size.

    Each tax id is linked only to the lowest id with the same name, which yields the same
    connected components as linking all pairs.
    """
    named_df = suppliers.dropna(subset="name")
    min_ids = named_df.groupBy("name").agg(F.min("nit").alias("target"))
    edges = skew_join(named_df, min_ids, "name", "inner").where(
        F.col("nit") != F.col("target")
    )
    components = connected_components(
        edges.select(F.col("nit").alias("source"), "target")
    )
    group_stats = components.groupBy("component").agg(
        F.min("vertex").alias("group_nit"), F.count("*").alias("group_size")
    )
    memberships = skew_join(components, group_stats, "component").withColumnRenamed(
        "vertex", "nitprov"
    )
    return (
        suppliers.select(F.col("nit").alias("nitprov"))
        .distinct()
        .join(memberships, "nitprov", "left")
        .select(
            "nitprov",
            F.coalesce("group_nit", "nitprov").alias("group_nit"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def supplier_name_near_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find different tax ids with the same or nearly the same name, as candidates for merging."""
    return find_fuzzy_name_matches(
        supplier_names(Books.open(spark, source).supplier_mentions)
    )


def supplier_merge_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return one merge candidate per tax id: the lowest other id with an equal or similar name."""
    return find_lowest_id_matches(
        supplier_names(Books.open(spark, source).supplier_mentions)
    )


def supplier_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group a supplier's tax ids by shared name to resolve typos and re-registrations."""
    return build_identity_groups(
        supplier_names(Books.open(spark, source).supplier_mentions)
    )
