"""Reconcile purchases against a second record of the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.operators.joins import lookup, skew_join, union_by_name
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize


def find_book_differences(
    purchases: DataFrame, standard_purchases: DataFrame
) -> DataFrame:
    """Return invoices that differ between the two books, for points of sale that use both."""
    invoice_key = ["idpuntoventa", "nitprov", "numfact"]
    standard_outlets = standard_purchases.select("idpuntoventa").distinct()
    books = {
        "compra": skew_join(purchases, standard_outlets, "idpuntoventa", "left_semi"),
        "estandar": standard_purchases,
    }
    entries = union_by_name(
        df.dropna(subset=invoice_key).select(
            *invoice_key, coalesce_zero("totalfact").alias(book)
        )
        for book, df in books.items()
    )
    mismatch_type = (
        F.when(F.col("rows_estandar") == 0, "only_compra")
        .when(F.col("rows_compra") == 0, "only_estandar")
        .when(F.col("rows_compra") != F.col("rows_estandar"), "count_differs")
        .when(F.col("total_compra") != F.col("total_estandar"), "amount_differs")
    )
    return (
        entries.groupBy(invoice_key)
        .agg(
            *(F.count(book).alias(f"rows_{book}") for book in books),
            *(F.sum(book).alias(f"total_{book}") for book in books),
        )
        .withColumn("problem", mismatch_type)
        .where(F.isnotnull("problem"))
    )


def reconcile_with_supplier_sales(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each purchase to sales with the same supplier (``nitprov``) and invoice number.

    The status is 'confirmed', 'amount_differs' or 'no_sale'. Sales are pre-aggregated by number,
    and by number and amount, so a heavily reused invoice number causes no join fan-out.
    """
    invoice_key = ["nitprov", "numfact"]
    purchases = materialize(
        purchases.select("idcompra", *invoice_key, "totalfact", "creditofiscal"),
        "client-purchases",
    )
    referenced_sales = skew_join(
        sales, purchases.select(invoice_key).distinct(), invoice_key, "left_semi"
    )
    sales_by_amount = referenced_sales.groupBy(
        *invoice_key, F.col("importetotal").alias("totalfact")
    ).agg(F.count("*").alias("sales"), F.min("idventa").alias("confirming_sale"))
    sales_by_amount = materialize(sales_by_amount, "cited-sales")
    sales_by_number = sales_by_amount.groupBy(invoice_key).agg(
        F.sum("sales").alias("matches"), F.min("confirming_sale").alias("first_sale")
    )
    joined = skew_join(
        skew_join(purchases, sales_by_number, invoice_key),
        sales_by_amount,
        [*invoice_key, "totalfact"],
    )
    status = (
        F.when(F.isnotnull("confirming_sale"), "confirmed")
        .when(F.isnotnull("first_sale"), "amount_differs")
        .otherwise("no_sale")
    )
    return joined.select(
        "idcompra",
        *invoice_key,
        "creditofiscal",
        coalesce_zero("matches").alias("matches"),
        status.alias("status"),
        F.coalesce("confirming_sale", "first_sale").alias("idventa"),
    )


def purchase_books_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the two purchase books and return the mismatched invoices."""
    books = Books.open(spark, source)
    return find_book_differences(books.purchases, books.standard_purchases)


def client_invoice_cross_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check purchases from other clients against their sales to find unsupported input VAT."""
    books = Books.open(spark, source)
    sellers = books.companies.select("idempresa", F.col("nit").alias("nitprov"))
    outlets = skew_join(books.outlets, sellers, "idempresa", "inner")
    sales = lookup(books.sales, outlets, "idpuntoventa", "inner")
    client_purchases = skew_join(
        books.purchases, sellers.select("nitprov").distinct(), "nitprov", "inner"
    )
    return reconcile_with_supplier_sales(client_purchases, sales)
