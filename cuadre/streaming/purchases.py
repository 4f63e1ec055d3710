"""Incrementally maintain the latest state of each purchase and the supplier totals from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import iso_day
from cuadre.functions.money import coalesce_zero
from cuadre.sources.merged import MergedTable
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MESSAGE_ID_COLUMNS,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from cuadre.streaming.topic import (
    FIELD_NAMES,
    SEND_ORDER_COLUMNS,
    decode,
    latest_per_purchase,
)
from cuadre.streaming.totals import RunningTotals

SUPPLIER_COLUMNS = ["nitProv", "razonSocialProv"]

# Maps each message amount column to its supplier total column.
AMOUNT_ALIASES = {
    "totalFact": "total_compras_facturadas",
    "importeNeto": "total_importe_neto",
    "creditoFiscal": "total_credito_fiscal",
}

_SUPPLIER_TOTALS = RunningTotals(
    SUPPLIER_COLUMNS, ["cantidad_facturas"], list(AMOUNT_ALIASES.values())
)


def clean_purchases(messages_df: DataFrame) -> DataFrame:
    """Decode messages into silver purchases, setting missing amounts to zero and invalid dates to null."""
    cleaned_columns = {amount: coalesce_zero(amount) for amount in AMOUNT_ALIASES}
    cleaned_columns["fechaProv"] = iso_day(F.col("fechaProv"))
    return (
        decode(messages_df)
        .select(*FIELD_NAMES, *SEND_ORDER_COLUMNS)
        .withColumns(cleaned_columns)
    )


def compute_supplier_deltas(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return a delta row for each new or newer purchase, and a retraction for any version it replaces."""

    def to_signed_delta(df: DataFrame, name: str, sign: int) -> DataFrame:
        delta = F.struct(
            *SUPPLIER_COLUMNS,
            F.lit(sign).alias("cantidad_facturas"),
            *(
                (F.col(amount) * sign).alias(total)
                for amount, total in AMOUNT_ALIASES.items()
            ),
        )
        return df.select(
            "idcompra",
            F.struct(*SEND_ORDER_COLUMNS).alias(f"{name}_at"),
            delta.alias(name),
        )

    return (
        to_signed_delta(incoming_df, "new", 1)
        .join(to_signed_delta(stored_df, "old", -1), "idcompra", "left")
        .where(F.isnull("old_at") | (F.col("new_at") > F.col("old_at")))
        .select(F.inline(F.array("new", "old")))
        .where(F.isnotnull("cantidad_facturas"))
    )


def stream_upsert_purchases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a silver table of purchases, applying resends and corrections as upserts.

    An upsert replaces the entire row, and only if the incoming message was sent later.
    """
    purchases_df = StreamJob(spark, source, target, options).merge_into(
        "silver/compras_stream",
        summarize=lambda batch_df: latest_per_purchase(clean_purchases(batch_df)),
        combine=latest_per_purchase,
    )
    return purchases_df.drop(*MESSAGE_ID_COLUMNS)


def stream_supplier_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain per-supplier totals without double-counting resent or corrected invoices.

    A state table stores each purchase's latest contribution so that a correction can retract it.
    """
    job = StreamJob(spark, source, target, options)
    purchases_df = clean_purchases(job.messages()).select(
        "idcompra", *SUPPLIER_COLUMNS, *AMOUNT_ALIASES, *SEND_ORDER_COLUMNS
    )
    state_table = MergedTable(
        job.lake,
        "silver/compras_sumadas",
        purchases_df.schema,
        latest_per_purchase,
        "idcompra",
    )

    def aggregate_deltas(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return _SUPPLIER_TOTALS.summarize(
            compute_supplier_deltas(stored_df, incoming_df)
        )

    schema = aggregate_deltas(state_table.read(), state_table.read()).schema
    totals_table = MergedTable(
        job.lake, "gold/compras_stream", schema, _SUPPLIER_TOTALS.combine
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(state_table):
            return
        staged = state_table.stage(latest_per_purchase(batch.rows))
        # Update the totals first, since the deltas can only be computed before the upsert.
        if not batch.is_in(totals_table):
            stored_df = state_table.read_matching(staged.rows)
            totals_table.merge(aggregate_deltas(stored_df, staged.rows), batch.mark)
        state_table.commit(staged, batch.mark)

    job.for_each_batch(totals_table.name, purchases_df, process_batch)
    report_df = _SUPPLIER_TOTALS.report(totals_table.read())
    return report_df.select(
        *SUPPLIER_COLUMNS, *AMOUNT_ALIASES.values(), "cantidad_facturas"
    )
