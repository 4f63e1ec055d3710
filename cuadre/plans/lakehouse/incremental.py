"""Update silver and gold tables incrementally from change batches, without a full rebuild."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import start_of_day
from cuadre.functions.money import MONEY_TOTAL, coalesce_zero, total
from cuadre.operators.dedup import get_latest_records
from cuadre.operators.joins import lookup
from cuadre.plans.lakehouse import silver
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake, create_empty_df
from cuadre.sources.merged import MergedTable
from cuadre.sources.schemas import LONG, SOURCE_SCHEMAS, TEXT, build_schema

_SUPPLIER_KEY = ["nitprov", "razonsocialprov"]


def _get_latest_purchases(states: DataFrame) -> DataFrame:
    return get_latest_records(states, "idcompra")


def _prepare_inserts(states: DataFrame, batch_number: int) -> DataFrame:
    audit_columns = {"first_batch": F.lit(batch_number), "updates": F.lit(0)}
    return silver.PURCHASES.clean(states).withColumns(audit_columns)


def get_merged_purchases_table(lake: Lake) -> MergedTable:
    """Return the silver purchases table that batches are merged into.

    ``first_batch`` is the batch that inserted a purchase, and ``updates`` is the number of times
    it has been updated.
    """
    schema = _prepare_inserts(
        create_empty_df(lake.spark, SOURCE_SCHEMAS["compra"]), 0
    ).schema
    return MergedTable(
        lake, "silver/compras_merged", schema, _get_latest_purchases, "idcompra"
    )


def merge_purchases(table: MergedTable, batch: DataFrame, batch_number: int) -> None:
    """Upsert a batch of ``compra`` rows into the table from ``get_merged_purchases_table``.

    New purchases are inserted. Existing ones are updated only if ``updated_at`` is strictly
    later, so late and replayed batches are safe.
    """
    incoming = _prepare_inserts(batch, batch_number)
    existing = table.read_matching(batch).select(
        "idcompra", F.struct("updated_at", "first_batch", "updates").alias("known")
    )
    audit_columns = {
        "first_batch": F.coalesce("known.first_batch", "first_batch"),
        "updates": F.coalesce(F.col("known.updates") + 1, "updates"),
    }
    table.merge(
        incoming.join(existing, "idcompra", "left")
        .where(F.isnull("known") | (F.col("updated_at") > F.col("known.updated_at")))
        .withColumns(audit_columns)
    )


def get_supplier_summary_table(lake: Lake) -> MergedTable:
    """Return the gold table of purchase counts and gross totals per supplier tax ID and name."""
    schema = build_schema(
        nitprov=LONG, razonsocialprov=TEXT, invoices=LONG, total=MONEY_TOTAL
    )
    return MergedTable(lake, "gold/compras_merged", schema, _aggregate_deltas)


def summarize_suppliers(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases into supplier summary rows."""
    return _aggregate_deltas(_to_signed_deltas(purchases, 1))


def _to_signed_deltas(purchases: DataFrame, sign: int) -> DataFrame:
    return purchases.select(
        *_SUPPLIER_KEY,
        F.lit(sign).alias("invoices"),
        (F.col("totalfact") * sign).alias("total"),
    )


def _aggregate_deltas(figures: DataFrame) -> DataFrame:
    """Sum the deltas per supplier, dropping suppliers whose count and total both net to zero."""
    return (
        figures.groupBy(_SUPPLIER_KEY)
        .agg(F.sum("invoices").alias("invoices"), total("total").alias("total"))
        .where("invoices <> 0 OR total <> 0")
    )


def update_summary(
    table: MergedTable, retracted: DataFrame, added: DataFrame, mark: str | None = None
) -> DataFrame:
    """Update the stored summary by subtracting ``retracted`` purchases and adding ``added`` ones.

    Returns one 'insert', 'update' or 'delete' per affected supplier, with its old and new values.
    """
    old_summary = table.read().toDF(*_SUPPLIER_KEY, "old_count", "old_total")
    net_deltas = table.stage(
        _aggregate_deltas(
            _to_signed_deltas(added, 1).unionByName(_to_signed_deltas(retracted, -1))
        )
    )
    table.commit(net_deltas, mark)

    new_count = coalesce_zero("old_count") + F.col("invoices")
    new_total = (coalesce_zero("old_total") + F.col("total")).cast(MONEY_TOTAL)
    change_type = F.when(F.isnull("old_count"), "insert").when(new_count == 0, "delete")
    return lookup(net_deltas.rows, old_summary, _SUPPLIER_KEY, match_nulls=True).select(
        *_SUPPLIER_KEY,
        change_type.otherwise("update").alias("change"),
        "old_count",
        "old_total",
        F.when(new_count > 0, new_count).alias("new_count"),
        F.when(new_count > 0, new_total).alias("new_total"),
    )


def merge_purchase_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batch_number: int = 1,
) -> DataFrame:
    """Upsert an extract of new and updated purchases into the silver table."""
    table = get_merged_purchases_table(Lake.at(spark, target))
    merge_purchases(table, Books.open(spark, source).table("compra"), batch_number)
    return table.read()


def update_gold_suppliers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: date = date(2025, 10, 1),
) -> DataFrame:
    """Incrementally update the supplier summary and return the suppliers that changed.

    A state table tracks which version of each purchase was aggregated, so late and duplicate rows
    are safe and the source can be a full or incremental extract. The first run initializes the
    summary from the rows updated before ``since``.
    """
    purchases = Books.open(spark, source).table("compra")
    purchases = purchases.select("idcompra", *_SUPPLIER_KEY, "totalfact", "updated_at")
    lake = Lake.at(spark, target)
    summary_table = get_supplier_summary_table(lake)
    state_table = MergedTable(
        lake,
        "silver/compras_resumidas",
        purchases.schema,
        _get_latest_purchases,
        "idcompra",
    )

    def apply_batch(batch: DataFrame) -> DataFrame:
        existing = state_table.read_matching(batch)
        incoming = lookup(
            _get_latest_purchases(batch),
            existing.selectExpr("idcompra", "updated_at AS known_at"),
            "idcompra",
        )
        upserts = state_table.stage(
            incoming.where("known_at IS NULL OR updated_at > known_at")
        )
        retracted = existing.join(upserts.rows, "idcompra", "left_semi")
        changes = update_summary(
            summary_table, retracted, upserts.rows, mark=upserts.name
        )
        state_table.commit(upserts, mark=upserts.name)
        return changes

    if summary_table.mark is None:
        apply_batch(purchases.where(F.col("updated_at") < start_of_day(since)))
    elif summary_table.mark != state_table.mark:
        # Recover from a run that committed the summary but stopped before committing the state table.
        state_table.commit(state_table.staged(summary_table.mark), summary_table.mark)
    return apply_batch(purchases)
