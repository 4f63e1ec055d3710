"""Approximate distinct supplier counts and amount quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY
from cuadre.operators.joins import union_by_name
from cuadre.sources.books import Books, Source

# 2**14 HyperLogLog registers give a standard error under 1%. Small sets are counted exactly.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of about 0.02%.
_KLL_K = 16384

# Maximum number of tasks in the first stage of merging one account's sketches.
_MERGE_BUCKETS = 256

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_suppliers(purchases: DataFrame) -> DataFrame:
    """Count purchases and estimate distinct suppliers over a cube of company and year.

    Purchases are scanned once: subtotals and the grand total union the company-year sketches.
    """
    sketches = purchases.groupBy("idempresa", F.year("fechaprov").alias("anio")).agg(
        F.count("*").alias("facturas"),
        F.hll_sketch_agg("nitprov", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    # A placeholder row keeps the grand total in the result when there are no purchases.
    placeholder_row = purchases.sparkSession.sql("SELECT 0 AS facturas")
    return (
        union_by_name([sketches, placeholder_row])
        .cube("idempresa", "anio")
        .agg(
            F.sum("facturas").alias("facturas"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("suppliers"),
        )
        .where((F.col("facturas") > 0) | (F.grouping_id() == 0b11))
    )


def estimate_quantiles(purchases: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of non-null amounts per account.

    Amounts are sketched as integer cents, so each quantile is an actual input value. There are
    few accounts, so sketches are merged in two stages to spread each account across tasks.
    """
    cents = (F.col("totalfact") * 100).cast("bigint")
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_K)
    account_stats = (
        purchases.where(F.isnotnull("totalfact"))
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("idcuenta", "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint(cents, _KLL_K).alias("sketch"),
        )
        .groupBy("idcuenta")
        .agg(
            F.sum("n").alias("facturas"),
            F.kll_sketch_get_quantile_bigint(
                merged_sketch, F.lit([*_QUANTILES.values()])
            ).alias("cents"),
        )
    )
    return account_stats.select(
        "idcuenta",
        "facturas",
        *(
            (F.col("cents")[i].cast("decimal(18,0)") / 100).cast(MONEY).alias(name)
            for i, name in enumerate(_QUANTILES)
        ),
    )


def approx_distinct_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct suppliers per company, per year and overall."""
    books = Books.open(spark, source)
    valid_purchases = books.purchases.dropna(subset=["fechaprov", "nitprov"])
    return estimate_suppliers(books.of_known_company(valid_purchases))


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per account, to set review thresholds."""
    return estimate_quantiles(Books.open(spark, source).purchases)
