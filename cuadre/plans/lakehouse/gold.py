"""The gold layer: summaries by supplier, by bank and by company.

Unlike in the warehouse, string keys are compared exactly. Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import FISCAL, MONEY, sum_as_decimal
from cuadre.operators.joins import skew_join
from cuadre.plans.lakehouse import silver
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake

BY_SUPPLIER = "gold/compras_por_proveedor"
BY_BANK = "gold/bancarizacion_por_banco"
BY_COMPANY = "gold/control_por_empresa"

# Mappings from source amount columns to output total columns.
SUPPLIER_TOTALS = {
    "totalfact": "total_compras_facturadas",
    "importeneto": "total_importe_neto",
    "creditofiscal": "total_credito_fiscal",
}
COMPANY_TOTALS = {
    "ventas": "total_ventas",
    "compras": "total_compras",
    "iva": "total_iva",
    "it": "total_it",
    "total": "monto_total_impuestos",
}


@dataclass(frozen=True)
class Summary:
    """A gold table definition: sums of ``amounts`` and optional ``counts``, grouped by ``keys``.

    ``combine`` builds the aggregation input from the silver tables in ``sources``.
    """

    sources: tuple[silver.SilverTable, ...]
    keys: list[str]
    amounts: Mapping[str, str]
    decimals: int
    counts: Mapping[str, str]
    combine: Callable[..., DataFrame] = lambda df: df

    def rows(self, tables: Mapping[silver.SilverTable, DataFrame]) -> DataFrame:
        return self.combine(*(tables[source] for source in self.sources))

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(
            *(
                sum_as_decimal(column, self.decimals).alias(alias)
                for column, alias in self.amounts.items()
            ),
            *(F.count(column).alias(alias) for column, alias in self.counts.items()),
        )


def _with_company_name(followups: DataFrame, companies: DataFrame) -> DataFrame:
    company_names = companies.select("idempresa", F.col("razonsocial").alias("empresa"))
    return skew_join(followups, company_names, "idempresa")


# Payments are included regardless of amount or exclusion flag. Companies with the same name are
# grouped together, follow-ups with no matching company get a null name, and months are not normalized.
SUMMARIES = {
    BY_SUPPLIER: Summary(
        (silver.PURCHASES,),
        ["nitprov", "razonsocialprov"],
        SUPPLIER_TOTALS,
        MONEY.scale,
        {"idcompra": "cantidad_facturas"},
    ),
    BY_BANK: Summary(
        (silver.BANK_PAYMENTS,),
        ["nit_entidad_financiera"],
        {"monto_percibido": "total_monto_bancarizado"},
        MONEY.scale,
        {"iddetalle": "total_operaciones"},
    ),
    BY_COMPANY: Summary(
        (silver.FOLLOWUPS, silver.COMPANIES),
        ["empresa", "ano", "mes"],
        COMPANY_TOTALS,
        FISCAL.scale,
        {},
        _with_company_name,
    ),
}


def _load(name: str, source: Source, lake: Lake) -> DataFrame:
    books = Books.open(lake.spark, source)
    summary = SUMMARIES[name]
    input_df = summary.rows(
        {table: books.latest(table.source) for table in summary.sources}
    )
    return lake.replace(name, summary.totals(input_df))


def gold_purchases_by_supplier(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write total purchases, net amount and input VAT per supplier."""
    return _load(BY_SUPPLIER, source, Lake.at(spark, target, table_format))


def gold_payments_by_bank(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write the total amount and number of payments per bank tax ID."""
    return _load(BY_BANK, source, Lake.at(spark, target, table_format))


def gold_control_by_company(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write declared sales, purchases and taxes per company name, year and month."""
    return _load(BY_COMPANY, source, Lake.at(spark, target, table_format))
