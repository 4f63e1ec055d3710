"""Export the purchase book as delimited text for the tax office and tools without Parquet support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero, total
from cuadre.sources.books import Books, Source
from cuadre.sources.delimited import read_delimited, write_delimited
from cuadre.sources.lake import Lake


def build_purchase_book(books: Books) -> DataFrame:
    """Return each purchase with its company and ``period`` (yyyy-MM, or 'sin_fecha' if undated)."""
    period = F.coalesce(F.date_format("fechaprov", "yyyy-MM"), F.lit("sin_fecha"))
    return books.with_company(books.purchases).select(
        "idcompra",
        "idempresa",
        "nitprov",
        "razonsocialprov",
        "numfact",
        "fechaprov",
        "totalfact",
        "creditofiscal",
        period.alias("period"),
    )


def compute_period_totals(purchase_book: DataFrame) -> DataFrame:
    """Compute control totals per period to detect lost rows, lost amounts or truncated names."""
    return purchase_book.groupBy("period").agg(
        F.count("*").alias("invoices"),
        F.count_distinct("idempresa").alias("companies"),
        F.count_if(F.isnull("razonsocialprov")).alias("unnamed"),
        coalesce_zero(F.sum(F.length("razonsocialprov"))).alias("name_chars"),
        total("totalfact").alias("total"),
        total("creditofiscal").alias("credit"),
    )


def purchase_book_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the purchase book as CSV partitioned by month and return the files' control totals."""
    purchase_book = build_purchase_book(Books.open(spark, source))
    path = Lake.at(spark, target).path("libro_compras")
    write_delimited(purchase_book, path, "period")
    return compute_period_totals(read_delimited(spark, path, purchase_book.schema))
