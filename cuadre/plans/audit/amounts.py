"""Statistical tests and sampling over purchase amounts."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY_TOTAL
from cuadre.operators.joins import skew_join
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.books import Books, Source

# Critical value at the 1% significance level with 8 degrees of freedom (nine leading digits).
_CHI_SQUARE_CRITICAL_VALUE = 20.09


def find_amount_outliers(purchases: DataFrame, min_invoices: int) -> DataFrame:
    """Return purchases more than three interquartile ranges above their supplier's third quartile.

    Quartiles are exact and are computed without loading all of a supplier's amounts in one task.
    """
    amount = F.col("totalfact")
    invoice_count = F.col("supplier_invoices")
    valid_purchases = purchases.where(F.isnotnull("nitprov") & (amount > 0))
    ordered = OrderedGroups.of(
        valid_purchases.select("idcompra", "nitprov", amount),
        ["nitprov"],
        amount,
        "idcompra",
    )
    supplier_counts = ordered.rows.groupBy("nitprov").agg(
        F.count("*").alias("supplier_invoices")
    )
    ranked = ordered.with_earlier(below=PrecedingAggregate.count()).rows

    def quartile(n: int) -> Column:
        return F.max(
            F.when(F.col("below") + 1 == F.ceil(invoice_count * n / 4), amount)
        )

    quartiles = (
        skew_join(
            ranked,
            supplier_counts.where(invoice_count >= min_invoices),
            "nitprov",
            "inner",
        )
        .groupBy("nitprov")
        .agg(
            quartile(1).alias("q1"),
            quartile(3).alias("q3"),
            F.max(invoice_count).alias("supplier_invoices"),
        )
    )
    upper_bound = F.col("q3") + 3 * (F.col("q3") - F.col("q1"))
    return skew_join(ordered.rows, quartiles, "nitprov", "inner").where(
        amount > upper_bound
    )


def compute_benford_fit(purchases: DataFrame, min_invoices: int) -> DataFrame:
    """Run a chi-square test of each company's leading digits against Benford's law."""
    digits = range(1, 10)
    leading_digit = F.substring(F.col("totalfact").cast("string"), 1, 1)
    digit_counts = (
        purchases.where(F.col("totalfact") >= 1)
        .select("idempresa", leading_digit.alias("digit"))
        .groupBy("idempresa")
        .agg(
            F.count("*").alias("facturas"),
            *(
                F.count_if(F.col("digit") == str(digit)).alias(f"seen_{digit}")
                for digit in digits
            ),
        )
        .where(F.col("facturas") >= min_invoices)
    )
    expected = {
        digit: F.col("facturas") * math.log10(1 + 1 / digit) for digit in digits
    }
    residuals = {digit: F.col(f"seen_{digit}") - expected[digit] for digit in digits}
    residual_array = F.array(*residuals.values())
    return digit_counts.select(
        "idempresa",
        "facturas",
        sum(residuals[digit] ** 2 / expected[digit] for digit in digits).alias(
            "chi_square"
        ),
        F.array_position(residual_array, F.array_max(residual_array))
        .cast("int")
        .alias("top_digit"),
    ).withColumn("suspicious", F.col("chi_square") > _CHI_SQUARE_CRITICAL_VALUE)


def monetary_unit_sample(purchases: DataFrame, interval: Decimal) -> DataFrame:
    """Select purchases that take the running total, by id, to or past a multiple of ``interval``."""
    amount = F.col("totalfact")
    population = purchases.where(amount > 0).select("idcompra", "nitprov", amount)
    running_totals = (
        OrderedGroups.of(population, [], "idcompra")
        .with_earlier(start=PrecedingAggregate.total(amount))
        .rows
    )
    start = F.col("start")
    end = (F.col("start") + amount).cast(MONEY_TOTAL)
    # Decimal division is slow, so prefilter in floating point to drop rows that clearly fall
    # between two sampling points.
    scaled_start, scaled_end = (
        bound.cast("double") / float(interval) for bound in (start, end)
    )
    is_candidate = F.floor(scaled_end * (1 + 1e-12)) > F.floor(
        scaled_start * (1 - 1e-12)
    )
    hits = F.expr(f"cumulative DIV {interval:f} - start DIV {interval:f}")
    return (
        running_totals.where(is_candidate)
        .withColumn("cumulative", end)
        .select(*population.columns, "cumulative", hits.alias("hits"))
        .where(F.col("hits") > 0)
    )


def purchase_amount_outliers(
    spark: SparkSession, source: Source, min_invoices: int = 20
) -> DataFrame:
    """Flag unusually large purchases for each supplier, e.g. from a misplaced decimal point."""
    return find_amount_outliers(Books.open(spark, source).purchases, min_invoices)


def first_digit_test(
    spark: SparkSession, source: Source, min_invoices: int = 50
) -> DataFrame:
    """Screen companies for fabricated purchase amounts using the leading-digit distribution."""
    books = Books.open(spark, source)
    return compute_benford_fit(books.of_known_company(books.purchases), min_invoices)


def audit_sample_by_amount(
    spark: SparkSession, source: Source, interval: Decimal = Decimal("500000.00")
) -> DataFrame:
    """Draw a deterministic sample of purchases, weighted by invoice amount."""
    return monetary_unit_sample(Books.open(spark, source).purchases, interval)
