"""Full lakehouse refresh, building each layer from the persisted upstream layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import FISCAL, MONEY, sum_as_decimal
from cuadre.operators.joins import union_by_name
from cuadre.plans.lakehouse import gold, silver
from cuadre.plans.lakehouse.bronze import BRONZE_TABLES, write_bronze
from cuadre.session import run_concurrently
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake

ALL_TABLES = (
    *(f"bronze/{name}" for name in BRONZE_TABLES),
    *(table.path for table in silver.SILVER_TABLES),
    *gold.SUMMARIES,
)

# Amount column and decimal scale for each table's control total, used to reconcile the layers.
_CONTROL_AMOUNTS = {
    "bronze/compra": ("totalfact", MONEY.scale),
    "silver/compras": ("totalfact", MONEY.scale),
    gold.BY_SUPPLIER: ("total_compras_facturadas", MONEY.scale),
    "bronze/bancarizacion_detalle": ("monto_percibido", MONEY.scale),
    "silver/bancarizacion": ("monto_percibido", MONEY.scale),
    gold.BY_BANK: ("total_monto_bancarizado", MONEY.scale),
    "bronze/seguimiento": ("total", FISCAL.scale),
    "silver/control_registros": ("total", FISCAL.scale),
    gold.BY_COMPANY: ("monto_total_impuestos", FISCAL.scale),
}


def refresh_lakehouse(books: Books, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite all twelve tables and return them keyed by ``layer/name``.

    Every write is an idempotent overwrite, so an interrupted refresh can safely be rerun.
    """
    bronze_dfs = write_bronze(books, lake)
    silver_dfs = run_concurrently(
        lake.spark,
        {
            table: partial(table.write, lake, bronze_dfs[table.source])
            for table in silver.SILVER_TABLES
        },
    )
    gold_dfs = {
        name: spec.totals(spec.rows(silver_dfs))
        for name, spec in gold.SUMMARIES.items()
    }
    return {
        **{f"bronze/{name}": df for name, df in bronze_dfs.items()},
        **{table.path: df for table, df in silver_dfs.items()},
        **run_concurrently(
            lake.spark,
            {name: partial(lake.replace, name, df) for name, df in gold_dfs.items()},
        ),
    }


def get_top_rows(summary: DataFrame, amount_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``amount_col``, breaking ties deterministically."""
    return summary.orderBy(F.desc(amount_col), *summary.columns).limit(n)


def compute_table_totals(path: str, df: DataFrame) -> DataFrame:
    layer, name = path.split("/")
    amount = (
        sum_as_decimal(*_CONTROL_AMOUNTS[path])
        if path in _CONTROL_AMOUNTS
        else F.lit(None)
    )
    return df.agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("name"),
        F.count("*").alias("row_count"),
        amount.alias("amount"),
    )


def lakehouse_full_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
    preview_rows: int = 5,
) -> DataFrame:
    """Refresh bronze, silver and gold, and return each table's row count and control total.

    Also prints the top ``preview_rows`` rows of the supplier and company summaries by amount.
    """
    tables = refresh_lakehouse(
        Books.open(spark, source), Lake.at(spark, target, table_format)
    )
    if preview_rows:
        for name in (gold.BY_SUPPLIER, gold.BY_COMPANY):
            get_top_rows(tables[name], _CONTROL_AMOUNTS[name][0], preview_rows).show(
                preview_rows
            )
    return union_by_name(compute_table_totals(path, df) for path, df in tables.items())
