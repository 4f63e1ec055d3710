"""Tax compliance checks: missing or late filings, declaration mismatches and unpaid tax."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import month_index, month_index_to_date
from cuadre.functions.money import FISCAL_TOTAL, coalesce_zero, total
from cuadre.plans.tax.months import (
    COMPANY_MONTH_KEY,
    get_filings,
    get_latest_filings,
    aggregate_monthly_invoices,
)
from cuadre.sources.books import Books, Source


def compare_declarations(
    declared: DataFrame, invoiced: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Reconcile declared and invoiced sales and purchases: 'agrees', 'differs' or 'undeclared'."""
    declared_totals = declared.select(
        *COMPANY_MONTH_KEY,
        coalesce_zero("ventas").alias("ventas_declaradas"),
        coalesce_zero("compras").alias("compras_declaradas"),
    )
    sales = coalesce_zero("ventas")
    purchases = coalesce_zero("compras")
    diff = F.greatest(
        F.abs(F.col("ventas_declaradas") - sales),
        F.abs(F.col("compras_declaradas") - purchases),
    )
    status = (
        F.when(diff.isNull(), "undeclared")
        .when(diff > tolerance, "differs")
        .otherwise("agrees")
    )
    return declared_totals.join(invoiced, COMPANY_MONTH_KEY, "full").select(
        *declared_totals.columns,
        sales.alias("ventas_facturadas"),
        purchases.alias("compras_facturadas"),
        status.alias("status"),
    )


def find_filing_gaps(filings: DataFrame, through: date) -> DataFrame:
    """Find ranges of months with no follow-up, from each company's first filing to ``through``."""
    end_month = month_index(F.lit(through))
    filed_months = filings.select(
        "idempresa", month_index("periodo").alias("month")
    ).distinct()
    next_filed_month = F.lead("month").over(
        Window.partitionBy("idempresa").orderBy("month")
    )
    month, gap_end = F.col("month"), F.col("last")
    return (
        filed_months.where(month <= end_month)
        .withColumn("last", F.coalesce(next_filed_month - 1, end_month))
        .where(gap_end > month)
        .select(
            "idempresa",
            month_index_to_date(month + 1).alias("desde"),
            month_index_to_date(gap_end).alias("hasta"),
            (gap_end - month).alias("meses"),
            (gap_end == end_month).alias("still_open"),
        )
    )


def compute_debt_aging(filings: DataFrame, as_of: date) -> DataFrame:
    """Bucket each company's debt on follow-ups not marked as paid by months since their period."""
    debts = filings.where(~F.col("cancelado").eqNullSafe(1)).select(
        *COMPANY_MONTH_KEY,
        (coalesce_zero("total") - coalesce_zero("pago")).alias("debt"),
        (month_index(F.lit(as_of)) - month_index("periodo")).alias("age"),
    )
    debt, age = F.col("debt"), F.col("age")
    aging_buckets = {
        "owed_0_3": age <= 3,
        "owed_4_6": age.between(4, 6),
        "owed_7_12": age.between(7, 12),
        "owed_over_12": age > 12,
    }
    return (
        debts.where((debt > 0) & (age >= 0))
        .groupBy("idempresa")
        .agg(
            F.count("*").alias("open_count"),
            F.min("periodo").alias("oldest"),
            *(
                total(F.when(in_bucket, debt), FISCAL_TOTAL).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
            total(debt, FISCAL_TOTAL).alias("owed"),
        )
    )


def find_late_filings(
    filings: DataFrame, companies: DataFrame, first_due_day: int
) -> DataFrame:
    """Find the months first filed after the company's due date in the following month."""
    first_filings = filings.groupBy(COMPANY_MONTH_KEY).agg(
        F.to_date(F.min("created_at")).alias("filed_on")
    )
    due_day = first_due_day + F.pmod("nit", 10).cast("int")
    return (
        first_filings.join(companies.select("idempresa", "nit"), "idempresa")
        .withColumn("due_on", F.date_add(F.last_day("periodo"), due_day))
        .select(*COMPANY_MONTH_KEY, "due_on", "filed_on")
        .withColumn("days_late", F.datediff("filed_on", "due_on"))
        .where(F.col("days_late") > 0)
    )


def declared_vs_invoiced(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Reconcile each company's declared monthly sales and purchases against its invoices."""
    books = Books.open(spark, source)
    return compare_declarations(
        get_latest_filings(books), aggregate_monthly_invoices(books), tolerance
    )


def missing_followup_runs(
    spark: SparkSession, source: Source, through: date = date(2025, 12, 1)
) -> DataFrame:
    """Find the ranges of consecutive months for which a company has no tax follow-up."""
    return find_filing_gaps(get_filings(Books.open(spark, source)), through)


def unpaid_tax_aging(
    spark: SparkSession, source: Source, as_of: date = date(2026, 3, 1)
) -> DataFrame:
    """Build an aging report of each company's unpaid tax follow-ups, for collections."""
    return compute_debt_aging(get_latest_filings(Books.open(spark, source)), as_of)


def late_filings(
    spark: SparkSession, source: Source, first_due_day: int = 13
) -> DataFrame:
    """List the months that were filed after their due date, with the number of days late.

    The due day in the following month is ``first_due_day`` plus the last digit of the company's
    tax id. Due dates are not adjusted for weekends or holidays.
    """
    books = Books.open(spark, source)
    return find_late_filings(get_filings(books), books.companies, first_due_day)
