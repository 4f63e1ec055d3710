"""Match large streamed invoices with the stream of bank payments.

Either side can arrive arbitrarily late, so a stream-stream join could never evict its state.
Instead, incoming rows are stored in a table sorted by day, and each batch is joined only to the
rows within its time range.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import BANK_THRESHOLD
from cuadre.operators.joins import union_by_name, tiled_join
from cuadre.sources.merged import MergedTable, keep_all
from cuadre.sources.schemas import LONG, build_schema
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MESSAGE_ID_COLUMNS,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from cuadre.streaming.topic import decode

_ARRIVALS_TABLE = "silver/facturas_y_pagos"
_MATCHES_TABLE = "gold/pagos_conciliados"
_INVOICE_KEY = ["nitProv", "numfact"]
_MATCH_SCHEMA = build_schema(particion=LONG, posicion=LONG, iddetalle=LONG)


def arrivals(
    decoded_df: DataFrame, payments_df: DataFrame, threshold: Decimal
) -> DataFrame:
    """Union large invoices and purchase payments into one schema. Only payments have ``iddetalle``."""
    invoices_df = decoded_df.where(F.col("totalFact") >= threshold).select(
        *MESSAGE_ID_COLUMNS,
        "idcompra",
        "totalFact",
        *_INVOICE_KEY,
        F.col("enviado").alias("moment"),
    )
    purchase_payments_df = payments_df.where(
        F.lower("tipo_transaccion") == "compra"
    ).selectExpr(
        "iddetalle", "nit_contraparte AS nitProv", "numfact", "fecha AS moment"
    )
    epoch_day = F.unix_date(F.to_date("moment"))
    return union_by_name([invoices_df, purchase_payments_df.dropna()]).withColumn(
        "day", epoch_day
    )


def join_invoices_to_payments(
    invoice_side_df: DataFrame, payment_side_df: DataFrame, days: int
) -> DataFrame:
    """Join one side's invoices to the other side's payments on the invoice key, within ``days``.

    The range join uses time buckets as wide as a payment's match window, so each payment overlaps
    at most two buckets.
    """

    def time_bucket(offset_days: int) -> Column:
        return F.floor((F.col("day") + offset_days) / (2 * days + 1))

    invoices_df = invoice_side_df.where(F.isnull("iddetalle")).select(
        *MESSAGE_ID_COLUMNS, *_INVOICE_KEY, "moment", time_bucket(0).alias("period")
    )
    payment_buckets = F.explode(
        F.sequence(time_bucket(-days), time_bucket(days))
    ).alias("period")
    payments_df = payment_side_df.where(F.isnotnull("iddetalle")).select(
        "iddetalle", *_INVOICE_KEY, F.col("moment").alias("paid_at"), payment_buckets
    )
    sent_at = F.col("moment")
    tolerance = F.lit(timedelta(days=days))
    return (
        tiled_join(invoices_df, payments_df.distinct(), [*_INVOICE_KEY, "period"])
        .where(F.col("paid_at").between(sent_at - tolerance, sent_at + tolerance))
        .select(_MATCH_SCHEMA.names)
    )


def stream_invoice_payment_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold: Decimal = BANK_THRESHOLD,
    within_days: int = 60,
) -> DataFrame:
    """Match large streamed invoices with bank payments. Unpaid invoices have a null ``iddetalle``."""
    job = StreamJob(spark, source, target, options)
    decoded_df = decode(job.messages(), ["idcompra", "totalFact", *_INVOICE_KEY])
    arrivals_df = arrivals(
        decoded_df, job.table_stream("bancarizacion_detalle"), threshold
    )
    arrivals_table = MergedTable(
        job.lake, _ARRIVALS_TABLE, arrivals_df.schema, keep_all, "day"
    )

    def match_batch(batch: MicroBatch) -> None:
        if batch.is_in(arrivals_table):
            return
        staged = arrivals_table.stage(batch.rows)
        window_days = F.explode(
            F.sequence(F.col("day") - within_days, F.col("day") + within_days)
        )
        existing_df = arrivals_table.read_matching(
            staged.rows.select("day").distinct().withColumn("day", window_days)
        )
        match_dfs = [
            join_invoices_to_payments(
                staged.rows, union_by_name([existing_df, staged.rows]), within_days
            ),
            join_invoices_to_payments(existing_df, staged.rows, within_days),
        ]
        job.lake.replace(
            f"{_MATCHES_TABLE}/batch={batch.number}", union_by_name(match_dfs)
        )
        arrivals_table.commit(staged, batch.mark)

    job.for_each_batch(_MATCHES_TABLE, arrivals_df, match_batch)
    invoices_df = arrivals_table.read().where(F.isnull("iddetalle"))
    # Deduplicate: an updated payment reappears in a later batch and matches the same invoice.
    matches_df = job.lake.read_or_empty(_MATCHES_TABLE, _MATCH_SCHEMA).distinct()
    return (
        invoices_df.drop("iddetalle")
        .join(matches_df, MESSAGE_ID_COLUMNS, "left")
        .select(*MESSAGE_ID_COLUMNS, "iddetalle", "idcompra", "totalFact")
    )
