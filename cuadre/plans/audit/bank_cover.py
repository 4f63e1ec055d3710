"""Checks on invoices that must be paid through a bank, and on attempts to avoid that rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.money import BANK_THRESHOLD, MONEY_TOTAL, coalesce_zero, total
from cuadre.operators.joins import skew_join
from cuadre.sources.books import Books, Source

# Identifies a company's payable or receivable account with one counterparty.
ACCOUNT_KEY = ["idempresa", "kind", "nit_contraparte"]

# Join key between a payment and the invoice it references.
_INVOICE_REFERENCE_KEY = [*ACCOUNT_KEY, "numfact"]
_INVOICE_KINDS = ("compra", "venta")


def get_all_invoices(books: Books) -> DataFrame:
    """Union purchases (``kind`` 'compra') and sales ('venta') in one schema, with their company."""
    purchases = books.purchases.selectExpr(
        "'compra' AS kind",
        "idcompra AS invoice_id",
        "idpuntoventa",
        "nitprov AS nit_contraparte",
        "numfact",
        "fechaprov AS day",
        "totalfact AS amount",
    )
    sales = books.sales.selectExpr(
        "'venta' AS kind",
        "idventa AS invoice_id",
        "idpuntoventa",
        "nitcliente AS nit_contraparte",
        "numfact",
        "fechacliente AS day",
        "importetotal AS amount",
    )
    return books.with_company(purchases.unionByName(sales)).drop("idpuntoventa")


def with_invoice_kind(payments: DataFrame) -> DataFrame:
    """Add the ``kind`` of invoice that each payment references."""
    return payments.withColumn("kind", F.lower("tipo_transaccion"))


def _aggregate_payments_by_invoice(payments: DataFrame) -> DataFrame:
    return (
        with_invoice_kind(payments)
        .groupBy(_INVOICE_REFERENCE_KEY)
        .agg(
            F.count("*").alias("payments"),
            total("monto_percibido").alias("paid"),
            F.max(F.to_date("fecha")).alias("last_paid_on"),
        )
    )


def with_payment_totals(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each invoice's payment count (``payments``), total ``paid`` and last payment date."""
    return skew_join(
        invoices, _aggregate_payments_by_invoice(payments), _INVOICE_REFERENCE_KEY
    ).withColumns(
        {"payments": coalesce_zero("payments"), "paid": coalesce_zero("paid")}
    )


def find_windows_over_threshold(
    purchases: DataFrame, threshold: Decimal, days: int
) -> DataFrame:
    """Return dates on which the rolling total of sub-threshold purchases reaches ``threshold``.

    Totals are per company and supplier, over a trailing window of ``days`` days.
    """
    keys = ["idempresa", "nitprov"]
    below_threshold = purchases.where(
        (F.col("totalfact") > 0) & (F.col("totalfact") < threshold)
    )
    daily_totals = below_threshold.groupBy(
        *keys, F.col("fechaprov").alias("fecha")
    ).agg(F.count("*").alias("facturas"), total("totalfact").alias("total"))
    rolling_window = (
        Window.partitionBy(keys).orderBy(F.unix_date("fecha")).rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        *keys,
        "fecha",
        F.min("fecha").over(rolling_window).alias("desde"),
        F.sum("facturas").over(rolling_window).alias("facturas"),
        F.sum("total").over(rolling_window).cast(MONEY_TOTAL).alias("total"),
    ).where(F.col("total") >= threshold)


def large_invoice_bank_cover(
    spark: SparkSession, source: Source, threshold: Decimal = BANK_THRESHOLD
) -> DataFrame:
    """Check that each purchase and sale at or above the bank threshold is covered by payments."""
    books = Books.open(spark, source)
    large_invoices = get_all_invoices(books).where(F.col("amount") >= threshold)
    status = (
        F.when(F.col("payments") == 0, "unbanked")
        .when(F.col("paid") >= F.col("amount"), "covered")
        .otherwise("partial")
    )
    return with_payment_totals(large_invoices, books.payments).select(
        "kind",
        "invoice_id",
        "idempresa",
        "amount",
        "payments",
        "paid",
        status.alias("status"),
    )


def split_purchase_alerts(
    spark: SparkSession,
    source: Source,
    threshold: Decimal = BANK_THRESHOLD,
    days: int = 7,
) -> DataFrame:
    """Flag purchases that may have been split into smaller invoices to stay under the threshold."""
    books = Books.open(spark, source)
    valid_purchases = books.purchases.dropna(subset=["fechaprov", "nitprov"])
    return find_windows_over_threshold(
        books.of_known_company(valid_purchases), threshold, days
    )


def days_to_settle(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days taken to pay purchases and collect sales, per company and year.

    Only invoices fully settled by bank payments are included. ``mean_days`` is the
    amount-weighted mean time from the invoice date to the last payment.
    """
    books = Books.open(spark, source)
    days = F.datediff("last_paid_on", "day")
    amount = F.col("amount")
    return (
        with_payment_totals(get_all_invoices(books), books.payments)
        .where((amount > 0) & (F.col("paid") >= amount) & days.isNotNull())
        .groupBy("idempresa", "kind", F.year("day").alias("anio"))
        .agg(
            F.count("*").alias("invoices"),
            total(amount).alias("settled"),
            (F.sum(amount * days).cast("double") / F.sum(amount).cast("double")).alias(
                "mean_days"
            ),
            F.max(days).alias("longest_days"),
        )
    )


def unbacked_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find bank payments that reference a missing invoice or exceed the invoice amount.

    Returns one row per invoice reference, with ``problem`` set to 'no_invoice', 'overpaid', or
    'incomplete_citation' if the company or counterparty is null. A payment not marked as a
    purchase or a sale is matched against both and assigned to the larger invoice. Duplicate
    invoices use their maximum amount.
    """
    books = Books.open(spark, source)
    join_keys = ["idempresa", "nit_contraparte", "numfact"]
    invoice_amounts = (
        get_all_invoices(books)
        .groupBy(join_keys)
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, coalesce_zero("amount"))).alias(
                    kind
                )
                for kind in _INVOICE_KINDS
            )
        )
    )
    payment_totals = _aggregate_payments_by_invoice(
        books.payments.where(F.isnotnull("numfact"))
    )
    fallback_kind = F.coalesce(
        *(
            F.when(F.col(kind) == F.greatest(*_INVOICE_KINDS), kind)
            for kind in _INVOICE_KINDS
        )
    )
    resolved_kind = F.coalesce(
        F.when(F.col("kind").isin(*_INVOICE_KINDS), F.col("kind")),
        fallback_kind,
        "kind",
    )
    amount = F.coalesce(
        *(F.when(resolved_kind == kind, F.col(kind)) for kind in _INVOICE_KINDS)
    )
    problem = (
        F.when(
            F.isnull("idempresa") | F.isnull("nit_contraparte"), "incomplete_citation"
        )
        .when(F.isnull("amount"), "no_invoice")
        .when(F.expr("paid > amount"), "overpaid")
    )
    return (
        payment_totals.join(invoice_amounts, join_keys, "left")
        .withColumns({"kind": resolved_kind, "amount": amount})
        .groupBy(*_INVOICE_REFERENCE_KEY, "amount")
        .agg(F.sum("payments").alias("payments"), total("paid").alias("paid"))
        .select(
            *_INVOICE_REFERENCE_KEY,
            "payments",
            "paid",
            "amount",
            problem.alias("problem"),
        )
        .where(F.isnotnull("problem"))
    )
