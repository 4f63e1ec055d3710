"""Silver layer: deduplicated records, with nulls in the main amount columns filled with zero."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.operators.dedup import get_latest_records
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import id_column


@dataclass(frozen=True, eq=False)
class SilverTable:
    """A cleaned copy of a source table. ``zero_filled`` maps column names to target types."""

    name: str
    source: str
    zero_filled: Mapping[str, str]

    @property
    def path(self) -> str:
        return f"silver/{self.name}"

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Keep the latest record per id, cast ``zero_filled`` columns and fill nulls with zero."""
        filled_cols = {
            name: coalesce_zero(F.col(name).cast(dtype))
            for name, dtype in self.zero_filled.items()
        }
        return get_latest_records(raw_df, id_column(self.source)).withColumns(
            filled_cols
        )

    def write(self, lake: Lake, raw_df: DataFrame) -> DataFrame:
        """Clean ``raw_df`` and overwrite the table's data and schema with the result."""
        return lake.replace(self.path, self.clean(raw_df))


PURCHASES = SilverTable(
    "compras",
    "compra",
    dict.fromkeys(["totalfact", "importeneto", "creditofiscal"], "double"),
)
BANK_PAYMENTS = SilverTable(
    "bancarizacion",
    "bancarizacion_detalle",
    {"monto_percibido": "double", "excluido": "int"},
)
FOLLOWUPS = SilverTable(
    "control_registros",
    "seguimiento",
    dict.fromkeys(["ventas", "compras", "iva", "it", "total"], "double"),
)
COMPANIES = SilverTable("empresa", "empresa", {})

SILVER_TABLES = (PURCHASES, BANK_PAYMENTS, FOLLOWUPS, COMPANIES)


def _load(table: SilverTable, source: Source, lake: Lake) -> DataFrame:
    return table.write(lake, Books.open(lake.spark, source).raw(table.source))


def silver_purchases(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write deduplicated purchases, filling null gross, net and input VAT amounts with zero."""
    return _load(PURCHASES, source, Lake.at(spark, target, table_format))


def silver_bank_payments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write deduplicated bank payments, filling null amounts and exclusion flags with zero."""
    return _load(BANK_PAYMENTS, source, Lake.at(spark, target, table_format))


def silver_followups(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write deduplicated tax follow-ups, filling null sales, purchases and taxes with zero."""
    return _load(FOLLOWUPS, source, Lake.at(spark, target, table_format))


def silver_companies(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Write deduplicated client companies."""
    return _load(COMPANIES, source, Lake.at(spark, target, table_format))
