"""Monthly VAT settlement from invoices, and detection of changes made after filing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.money import (
    FISCAL_TOTAL,
    MONEY_TOTAL,
    TRANSACTION_TAX_RATE,
    coalesce_zero,
    total,
)
from cuadre.operators.joins import skew_join
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.plans.tax.months import (
    COMPANY_MONTH_KEY,
    get_filings,
    aggregate_monthly_invoices,
)
from cuadre.sources.books import Books, Source


def settle_vat(
    monthly_totals: DataFrame, tax_rate: Decimal = TRANSACTION_TAX_RATE
) -> DataFrame:
    """Compute VAT due, carry-forward credit (``saldo``) and transaction tax per company and month.

    The carry-forward looks recursive but needs no loop. Cumulative VAT paid is the running maximum
    of cumulative net VAT (output minus input), floored at zero. The credit is that maximum minus
    the current cumulative net VAT.
    """
    window = Window.partitionBy("idempresa").orderBy("periodo")
    zero = F.lit(0)
    net_vat = F.col("debito") - F.col("credito")
    cumulative_paid = F.greatest(F.max("net_so_far").over(window), zero)
    balances = (
        monthly_totals.withColumn("net_so_far", F.sum(net_vat).over(window))
        .withColumn("saldo", (cumulative_paid - F.col("net_so_far")).cast(MONEY_TOTAL))
        .withColumn("saldo_anterior", coalesce_zero(F.lag("saldo").over(window)))
    )
    return balances.select(
        *COMPANY_MONTH_KEY,
        "debito",
        "credito",
        "saldo_anterior",
        F.greatest(net_vat - F.col("saldo_anterior"), zero)
        .cast(MONEY_TOTAL)
        .alias("iva_a_pagar"),
        "saldo",
        (F.col("ventas") * F.lit(tax_rate)).cast(FISCAL_TOTAL).alias("monto_it"),
    )


def with_replaced_at(versions: DataFrame) -> DataFrame:
    """Deduplicate purchase versions and add ``replaced_at``, which is null for the latest one."""
    newest_first = OrderedGroups.of(
        versions.distinct(), ["idcompra"], F.desc("updated_at")
    )
    return newest_first.with_earlier(
        replaced_at=PrecedingAggregate.latest(F.col("updated_at"))
    ).rows


def find_changes_since_filing(versions: DataFrame, filings: DataFrame) -> DataFrame:
    """Find filed months whose current purchase count or input VAT differs from ``filed_at``."""
    is_current = F.isnull("replaced_at")
    valid_at_filing = (F.col("updated_at") <= F.col("filed_at")) & (
        is_current | (F.col("replaced_at") > F.col("filed_at"))
    )
    credit = F.col("creditofiscal")
    return (
        skew_join(versions, filings, COMPANY_MONTH_KEY, "inner")
        .groupBy(*COMPANY_MONTH_KEY, "filed_at")
        .agg(
            F.count_if(valid_at_filing).alias("count_then"),
            total(F.when(valid_at_filing, credit)).alias("credit_then"),
            F.count_if(is_current).alias("count_now"),
            total(F.when(is_current, credit)).alias("credit_now"),
        )
        .where("count_then <> count_now OR credit_then <> credit_now")
    )


def vat_monthly_settlement(
    spark: SparkSession, source: Source, tax_rate: Decimal = TRANSACTION_TAX_RATE
) -> DataFrame:
    """Settle each company's monthly VAT from its invoices, carrying unused credit forward."""
    return settle_vat(aggregate_monthly_invoices(Books.open(spark, source)), tax_rate)


def closed_period_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find months whose input VAT changed after filing and that need an amended return."""
    books = Books.open(spark, source)
    filings = (
        get_filings(books)
        .groupBy(COMPANY_MONTH_KEY)
        .agg(F.min("created_at").alias("filed_at"))
    )
    versions = books.table("compra").select(
        "idcompra",
        "idpuntoventa",
        "creditofiscal",
        "updated_at",
        F.trunc("fechaprov", "month").alias("periodo"),
    )
    purchase_history = books.of_known_company(with_replaced_at(versions))
    return find_changes_since_filing(
        purchase_history, filings.dropna(subset="filed_at")
    )
