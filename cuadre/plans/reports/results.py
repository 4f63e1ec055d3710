"""Fiscal year results per company and aggregates for the fiscal control dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import named_month
from cuadre.functions.money import FISCAL_TOTAL, MONEY_TOTAL, safe_ratio, total
from cuadre.operators.joins import union_by_name
from cuadre.plans.tax.months import aggregate_monthly_invoices
from cuadre.plans.warehouse.views import build_fiscal_control_view_rows
from cuadre.sources.books import Books, Source

_DASHBOARD_LEVELS = ["anio", "actividad_economica", "estado_registro"]
_DASHBOARD_AMOUNTS = [
    "total_ventas",
    "total_compras",
    "monto_iva",
    "monto_it",
    "total_impuestos_apagar",
]


def compute_fiscal_year_results(
    monthly_totals: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute sales, purchases, margin and sales growth per company and fiscal year (``gestion``).

    A fiscal year is labeled with the calendar year in which it ends. The closing month defaults
    to December unless the company specifies another.
    """
    closing_months = companies.select(
        "idempresa",
        F.coalesce(named_month(F.col("mescierre")), F.lit(12)).alias("mes_cierre"),
    )
    fiscal_year = F.year("periodo") + (F.month("periodo") > F.col("mes_cierre")).cast(
        "int"
    )
    yearly_totals = (
        monthly_totals.join(closing_months, "idempresa")
        .groupBy("idempresa", fiscal_year.alias("gestion"), "mes_cierre")
        .agg(total("ventas").alias("ventas"), total("compras").alias("compras"))
    )
    prior_year_window = (
        Window.partitionBy("idempresa").orderBy("gestion").rangeBetween(-1, -1)
    )
    prior_sales = F.max("ventas").over(prior_year_window)
    return yearly_totals.withColumns(
        {
            "margen": (F.col("ventas") - F.col("compras")).cast(MONEY_TOTAL),
            "growth": safe_ratio(F.col("ventas") - prior_sales, prior_sales),
        }
    )


def compute_dashboard_totals(view_df: DataFrame) -> DataFrame:
    """Roll up the fiscal control view. ``level`` is the number of grouping columns."""
    sum_exprs = [
        total(amount, FISCAL_TOTAL).alias(amount) for amount in _DASHBOARD_AMOUNTS
    ]
    base_totals = view_df.groupBy(_DASHBOARD_LEVELS).agg(
        F.count("*").alias("registros"), *sum_exprs
    )
    # A placeholder row keeps the grand total in the report when the view is empty.
    placeholder_df = view_df.sparkSession.sql("SELECT 0 AS registros")
    level = len(_DASHBOARD_LEVELS) - F.bit_count(F.grouping_id())
    return (
        union_by_name([base_totals, placeholder_df])
        .rollup(_DASHBOARD_LEVELS)
        .agg(level.alias("level"), F.sum("registros").alias("registros"), *sum_exprs)
        .where((F.col("registros") > 0) | (F.col("level") == 0))
        .select("level", *_DASHBOARD_LEVELS, "registros", *_DASHBOARD_AMOUNTS)
    )


def fiscal_year_results(spark: SparkSession, source: Source) -> DataFrame:
    """Report each company's sales, purchases, margin and sales growth by its own fiscal year."""
    books = Books.open(spark, source)
    return compute_fiscal_year_results(
        aggregate_monthly_invoices(books), books.companies
    )


def fiscal_dashboard_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report fiscal control totals and subtotals by year, economic activity and status."""
    return compute_dashboard_totals(
        build_fiscal_control_view_rows(spark, Books.open(spark, source))
    )
