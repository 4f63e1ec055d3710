"""Incremental, insert-only dimension loads that leave existing rows unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import date_key, start_of_day
from cuadre.functions.text import folded
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.plans.warehouse.dimensions import (
    SUPPLIER_KEY,
    deduplicate_suppliers,
    get_distinct_dates,
)
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.merged import MergedTable, keep_all
from cuadre.sources.schemas import INT, LONG, TEXT, build_schema


def insert_new_dates(lake: Lake, dates_df: DataFrame, load_number: int) -> DataFrame:
    """Insert missing dates into the stored calendar and return the updated calendar.

    ``dates_df`` has a single date or timestamp column and may contain duplicates and nulls.
    """
    distinct_df = (
        dates_df.select(dates_df[0].cast("date").alias("fecha")).dropna().distinct()
    )
    incoming_df = distinct_df.select(
        date_key("fecha").alias("id_fecha"),
        "fecha",
        F.lit(load_number).alias("load_number"),
    )
    return lake.insert_missing("calendar_by_load", incoming_df, ["id_fecha", "fecha"])


def open_supplier_dimension(lake: Lake) -> MergedTable:
    """Open the incremental supplier dimension, whose surrogate keys are consecutive from 1."""
    schema = build_schema(
        id_proveedor=LONG, nit_proveedor=LONG, razon_social=TEXT, load_number=INT
    )
    return MergedTable(lake, "suppliers_by_load", schema, keep_all)


def insert_new_suppliers(
    table: MergedTable, invoices_df: DataFrame, load_number: int
) -> None:
    """Insert the invoices' suppliers that are not yet in the table, with the next sequential keys.

    Each load is atomic, so an interrupted load leaves no gaps in the key sequence.
    """
    existing_df = table.read().withColumn("name_key", folded(F.col("razon_social")))
    max_key = existing_df.agg(F.max("id_proveedor")).first()[0] or 0
    new_df = deduplicate_suppliers(invoices_df).join(
        existing_df, list(SUPPLIER_KEY.natural_key), "left_anti"
    )
    ranked = OrderedGroups.of(new_df, [], *SUPPLIER_KEY.natural_key).with_earlier(
        ahead=PrecedingAggregate.count()
    )
    inserts_df = ranked.rows.select(
        (F.col("ahead") + max_key + 1).alias("id_proveedor"),
        "nit_proveedor",
        "razon_social",
        F.lit(load_number).alias("load_number"),
    )
    table.merge(inserts_df, mark=str(load_number))


def extend_calendar(
    spark: SparkSession, source: Source, target: str | None = None, load_number: int = 1
) -> DataFrame:
    """Insert an extract's dates into the stored calendar, skipping those already present."""
    dates_df = get_distinct_dates(Books.open(spark, source))
    return insert_new_dates(Lake.at(spark, target), dates_df, load_number)


def supplier_keys_extend(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_load_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Assign keys to suppliers seen before a cutoff date, then add the rest without renumbering."""
    invoices_df = Books.open(spark, source).table("compra")
    table = open_supplier_dimension(Lake.at(spark, target))
    if table.mark is None:
        initial_load_df = invoices_df.where(
            F.col("updated_at") < start_of_day(first_load_before)
        )
        insert_new_suppliers(table, initial_load_df, 1)
    insert_new_suppliers(table, invoices_df, 2)
    return table.read()
