"""Monthly invoice totals and tax filings per company, the shared inputs of the tax jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.followups import followup_period
from cuadre.functions.money import total
from cuadre.operators.dedup import first_per_key
from cuadre.operators.joins import union_by_name
from cuadre.sources.books import Books

COMPANY_MONTH_KEY = ["idempresa", "periodo"]


def aggregate_monthly_invoices(books: Books) -> DataFrame:
    """Sum gross ``ventas`` and ``compras``, and their VAT, per company and month with invoices."""
    sales = books.sales.selectExpr(
        "idpuntoventa",
        "fechacliente AS day",
        "importetotal AS ventas",
        "debitofiscal AS debito",
    )
    purchases = books.purchases.selectExpr(
        "idpuntoventa",
        "fechaprov AS day",
        "totalfact AS compras",
        "creditofiscal AS credito",
    )
    return (
        books.of_known_company(
            union_by_name([sales, purchases]).where(F.isnotnull("day"))
        )
        .groupBy("idempresa", F.trunc("day", "month").alias("periodo"))
        .agg(
            *(
                total(name).alias(name)
                for name in ("ventas", "debito", "compras", "credito")
            )
        )
    )


def get_filings(books: Books) -> DataFrame:
    """Return follow-ups with a company and a parseable month, adding its start as ``periodo``."""
    return books.followups.withColumn("periodo", followup_period()).dropna(
        subset=COMPANY_MONTH_KEY
    )


def get_latest_filings(books: Books) -> DataFrame:
    """Return the latest follow-up per company and month. Refiling supersedes earlier records."""
    return first_per_key(get_filings(books), COMPANY_MONTH_KEY, F.desc("idsgto"))
