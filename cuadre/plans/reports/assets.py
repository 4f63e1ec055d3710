"""Straight-line depreciation of fixed assets, in whole months from the month after acquisition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import month_index
from cuadre.functions.money import MONEY, MONEY_TOTAL, total
from cuadre.operators.joins import lookup
from cuadre.plans.warehouse import dimensions
from cuadre.sources.books import Books, Source

MAX_USEFUL_LIFE_MONTHS = 1200


def get_assets_with_useful_life(books: Books) -> DataFrame:
    """Return assets with ``life``, the account's useful life in months (null if unset or invalid)."""
    life_months = F.round(F.col("vida_util") * 12)
    useful_lives = dimensions.accounts(books).select(
        F.col("id_cuenta").alias("idcuenta"),
        F.when(life_months.between(1, MAX_USEFUL_LIFE_MONTHS), life_months)
        .cast("int")
        .alias("life"),
    )
    return lookup(books.assets, useful_lives, "idcuenta")


def _months_depreciated(as_of_month: Column) -> Column:
    """Return months depreciated at month end, or null without a useful life or acquisition date."""
    age = as_of_month - month_index("fecha_alta")
    useful_life = F.col("life")
    return F.when(age >= useful_life, useful_life).when(
        age < useful_life, F.greatest(age, F.lit(0))
    )


def _accumulated_depreciation(months_used: Column) -> Column:
    return F.round(F.col("costo") * months_used / F.col("life"), 2).cast(MONEY)


def summarize_asset_values(assets: DataFrame, as_of: date) -> DataFrame:
    """Sum cost, accumulated depreciation and net cost by unit, account and physical condition."""
    acquired_assets = assets.where(
        F.isnull("fecha_alta") | (F.col("fecha_alta") <= as_of)
    )
    cost = total("costo")
    depreciation = total(
        _accumulated_depreciation(_months_depreciated(month_index(F.lit(as_of))))
    )
    return acquired_assets.groupBy("unidad", "idcuenta", "estado_fisico").agg(
        F.count("*").alias("activos"),
        cost.alias("valor_total"),
        depreciation.alias("depreciacion_acumulada"),
        (cost - depreciation).cast(MONEY_TOTAL).alias("costo_neto"),
    )


def compute_yearly_depreciation(assets: DataFrame) -> DataFrame:
    """Return one row per depreciable asset and year of its useful life.

    Each year's charge is the difference between two rounded running totals, so the charges sum
    exactly to the cost.
    """
    acquisition_date = F.col("fecha_alta")
    years = F.sequence(
        F.year(F.add_months(acquisition_date, 1)),
        F.year(F.add_months(acquisition_date, F.col("life"))),
    )
    year_end_month = F.col("anio") * 12 + 11
    months_used = _months_depreciated(year_end_month)
    prior_months_used = _months_depreciated(year_end_month - 12)
    accumulated = _accumulated_depreciation(months_used)
    return (
        assets.dropna(subset=["costo", "fecha_alta", "life"])
        .withColumn("anio", F.explode(years))
        .select(
            "idactivo",
            "anio",
            (months_used - prior_months_used).alias("meses"),
            (accumulated - _accumulated_depreciation(prior_months_used))
            .cast(MONEY)
            .alias("depreciacion"),
            accumulated.alias("acumulada"),
            (F.col("costo") - accumulated).cast(MONEY).alias("valor_neto"),
        )
    )


def report_fixed_assets(
    spark: SparkSession, source: Source, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Report asset value, accumulated depreciation and net cost by unit, account and condition."""
    return summarize_asset_values(
        get_assets_with_useful_life(Books.open(spark, source)), as_of
    )


def depreciation_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Build each fixed asset's annual depreciation schedule over its useful life."""
    return compute_yearly_depreciation(
        get_assets_with_useful_life(Books.open(spark, source))
    )
