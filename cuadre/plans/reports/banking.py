"""Compliance with the requirement to make large payments through a registered bank."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import BANK_THRESHOLD, total
from cuadre.plans.warehouse import dimensions
from cuadre.plans.warehouse.facts import with_bank
from cuadre.sources.books import Books, Source


def summarize_compliance_by_bank(
    payments: DataFrame, banks: DataFrame, *group_cols: Column
) -> DataFrame:
    """Aggregate payments by bank, document type and status (excluded, compliant or unregistered).

    If several banks share a tax id, the payment is assigned to the first to avoid double counting.
    """
    status = (
        F.when(F.col("excluido") == 1, "excluded")
        .when(F.isnotnull("id_entidad"), "compliant")
        .otherwise("unregistered")
    )
    return (
        with_bank(payments, banks)
        .where(F.col("bank_number") == 0)
        .groupBy(
            *group_cols,
            "id_entidad",
            F.coalesce("nombre", F.lit("Sin Banco Registrado")).alias("banco"),
            "forma_pago",
            status.alias("estado"),
        )
        .agg(F.count("*").alias("operaciones"), total("monto_percibido").alias("monto"))
    )


def report_bank_compliance(
    spark: SparkSession, source: Source, threshold: Decimal = BANK_THRESHOLD
) -> DataFrame:
    """Report payments at or above the threshold by bank, document type and compliance status."""
    books = Books.open(spark, source)
    large_payments = books.payments.where(F.col("monto_percibido") >= threshold)
    return summarize_compliance_by_bank(large_payments, dimensions.banks(books))


def report_bank_compliance_by_kind(
    spark: SparkSession, source: Source, threshold: Decimal = BANK_THRESHOLD
) -> DataFrame:
    """Report bank compliance broken down by transaction type: purchase, sale or unclassified."""
    books = Books.open(spark, source)
    large_payments = books.payments.where(F.col("monto_percibido") >= threshold)
    transaction_type = F.lower("tipo_transaccion")
    kind = (
        F.when(transaction_type.isin("compra", "venta"), transaction_type)
        .otherwise("sin_tipo")
        .alias("kind")
    )
    return summarize_compliance_by_bank(large_payments, dimensions.banks(books), kind)
