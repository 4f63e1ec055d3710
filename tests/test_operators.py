"""Test deduplication, lookups, surrogate keys and constraints, including under data skew."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY
from cuadre.operators import constraints, joins
from cuadre.operators.constraints import Field, Table
from cuadre.operators.dedup import get_latest_records
from cuadre.operators.joins import lookup, skew_join, with_default_row
from cuadre.operators.keys import SurrogateKey
from cuadre.sources.schemas import LONG, TEXT
from tests.support.compare import get_executed_plan, collect_sorted_rows

PARENT = Table("parent", (Field("id", LONG),))
CHILD = Table(
    "child",
    (
        Field("id", LONG),
        Field("parent_id", LONG, parent=PARENT),
        Field("name", TEXT, required=True, max_length=3),
        Field("amount", MONEY, default=0),
    ),
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(40_000, numPartitions=8).select(
        "id", key.alias("key"), F.rand(1).alias("x")
    )


def test_duplicates_are_dropped_before_shuffle(skewed):
    latest_df = get_latest_records(skewed.withColumnRenamed("id", "updated_at"), "key")
    plan = get_executed_plan(latest_df)
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")
    assert latest_df.where("key = 0").first()["updated_at"] == 39_998


def test_dedup_without_updated_at_keeps_first_sorted_row(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 20), (1, 10), (None, 5), (None, 4)], "id int, n int"
    )
    assert collect_sorted_rows(get_latest_records(df, "id")) == [(None, 4), (1, 10)]


@pytest.mark.parametrize("kind", ["bigint", "string", "double"])
def test_skew_join_splits_hot_key_when_joining_aggregates(skewed, configure, kind):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = skewed.withColumn("key", F.col("key").cast(kind))
    joined_df = skew_join(df, df.groupBy("key").count(), "key")
    agg_df = joined_df.groupBy("key").agg(
        F.sum("count").alias("pairs"), F.sum("x"), F.sum("id")
    )
    assert "skew=true" in get_executed_plan(agg_df)
    assert agg_df.agg(F.max("pairs")).first()[0] == 20_000**2


@pytest.mark.parametrize("kind", ["int", "string", "double"])
def test_null_keys_match_only_with_match_nulls(spark, kind):
    df = spark.createDataFrame([(1,), (None,)], "key int").select(
        F.col("key").cast(kind)
    )
    lookup_df = df.withColumn("found", F.lit(True))
    for join in (lookup, skew_join):
        assert join(df, lookup_df, "key", "inner").count() == 1
        assert join(df, lookup_df, "key", "inner", match_nulls=True).count() == 2


def test_lookup_key_filter_is_pushed_down_to_both_scans(spark, lake):
    df, lookup_df = (lake.replace(name, spark.range(9)) for name in ("rows", "table"))
    joined_df = lookup(df, lookup_df.where("id = 4"), "id", "inner")
    assert get_executed_plan(joined_df).count("EqualTo(id,4)") == 2


def test_default_row_is_added_only_if_key_is_absent(spark):
    df = spark.createDataFrame([(1, "real")], "id int, name string")
    assert collect_sorted_rows(
        with_default_row(df, "id", {"id": 1, "name": "default"})
    ) == [(1, "real")]
    assert with_default_row(df, "id", {"id": 2, "name": "default"}).count() == 2


@pytest.mark.parametrize("spare_bits", [8, 58], ids=["hashes differ", "hashes collide"])
def test_surrogate_keys_are_unique_deterministic_and_resolvable(spark, spare_bits):
    key = SurrogateKey("key", ["id"], spare_bits)
    dim_df = key.assign(spark.range(500))
    assert dim_df.select("key").distinct().count() == 500
    assert collect_sorted_rows(
        key.assign(spark.range(500).repartition(7))
    ) == collect_sorted_rows(dim_df)
    assert collect_sorted_rows(
        key.resolve(spark.range(500), dim_df)
    ) == collect_sorted_rows(dim_df)


def test_extend_preserves_existing_keys_and_avoids_reuse_on_hash_collision(spark):
    key = SurrogateKey("key", ["id"], spare_bits=58)
    existing_df = key.assign(spark.range(100, 300))
    extended_df = key.extend(
        spark.range(200), known=existing_df.where("id < 200"), taken=existing_df
    )
    assert collect_sorted_rows(extended_df.where("id >= 100")) == collect_sorted_rows(
        existing_df.where("id < 200")
    )
    assert extended_df.union(existing_df).select("key").distinct().count() == 300


def test_coerce_defaults_missing_columns_and_preserves_nulls_and_long_strings(spark):
    no_amount_df = spark.createDataFrame([("too long", 1)], "name string, id int")
    assert collect_sorted_rows(CHILD.coerce(no_amount_df)) == [
        (1, None, "too long", Decimal(0))
    ]
    with_amount_df = spark.createDataFrame(
        [(1, None), (2, 1e20)], "id int, amount double"
    )
    assert collect_sorted_rows(CHILD.coerce(with_amount_df), "amount") == [
        (None,),
        (None,),
    ]


def test_reports_each_constraint_violation_type(spark):
    parents = {PARENT: spark.range(2)}
    df = spark.createDataFrame(
        [(1, 1, "ñño"), (1, None, None), (2, 9, "four"), (3, 9, "")],
        "id bigint, parent_id bigint, name string",
    )
    usage_df = constraints.with_orphan_flag(
        constraints.count_foreign_key_usage(CHILD, df), parents
    )
    reports = [
        constraints.find_value_violations(CHILD, df),
        constraints.find_primary_key_violations({CHILD: df, **parents}),
        constraints.find_orphan_violations(CHILD, df, "parent_id", usage_df),
    ]
    assert [
        collect_sorted_rows(report, "column_name", "problem", "value")
        for report in reports
    ] == [
        [("name", "missing", None), ("name", "too_long", "four")],
        [("id", "repeated", "1")],
        [("parent_id", "orphan", "9")] * 2,
    ]


@pytest.mark.parametrize("words", [1, 1 << 19], ids=["full filter", "sparse filter"])
def test_bloom_filtered_joins_match_plain_joins(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    keys = [(n, name) for n in (None, *range(-50, 50)) for name in ("a", None)]
    df = spark.createDataFrame(keys * 2, "id int, name string")
    lookup_df = spark.createDataFrame(keys[::3] * 2, "id bigint, name string")
    for join, how in ((joins.among, "left_semi"), (joins.not_among, "left_anti")):
        expected = collect_sorted_rows(lookup(df, lookup_df, df.columns, how))
        assert collect_sorted_rows(join(df, lookup_df, df.columns)) == expected
    assert set(
        collect_sorted_rows(joins.bloom_prefilter(df, lookup_df, df.columns))
    ) >= set(keys[::3])

    candidates_df = joins.bloom_prefilter(df, lookup_df, df.columns)
    subset_df = lookup_df.where("id > 0")
    expected = collect_sorted_rows(lookup(df, subset_df, df.columns, "left_anti"))
    assert (
        collect_sorted_rows(joins.not_among(df, subset_df, df.columns, candidates_df))
        == expected
    )
