"""Reconcile and combine streamed purchases with the source purchases table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.operators.dedup import first_per_key
from cuadre.operators.joins import union_by_name
from cuadre.plans.lakehouse.gold import SUPPLIER_TOTALS
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MESSAGE_ID_COLUMNS,
    StreamJob,
    StreamOptions,
)
from cuadre.streaming.topic import (
    FIELD_NAMES,
    SEND_ORDER_COLUMNS,
    decode,
    latest_per_purchase,
)

_AMOUNT_TOLERANCE = 0.005


def ingest_messages(job: StreamJob) -> DataFrame:
    """Append each decoded message to bronze with its send time, partition and offset."""
    decoded_df = decode(job.messages()).select(*FIELD_NAMES, *SEND_ORDER_COLUMNS)
    return job.append("bronze/mensajes_stream", decoded_df)


def find_discrepancies(ingested_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Return mismatches between stream and source, labeled 'not_booked', 'not_sent' or 'differs'.

    'not_sent' only applies to purchases updated at or after the topic's first message.
    """
    sent_df = latest_per_purchase(ingested_df).select(
        "idcompra",
        F.struct(F.col("nitProv").alias("nitprov"), "numfact").alias("sent"),
        F.col("totalFact").alias("stream_total"),
    )
    booked_df = purchases_df.select(
        "idcompra",
        F.struct("nitprov", "numfact").alias("booked"),
        F.col("totalfact").alias("source_total"),
        "updated_at",
    )
    topic_start_time = ingested_df.agg(F.min("enviado")).scalar()
    totals_match = F.coalesce(
        F.abs(F.col("stream_total") - F.col("source_total")) < _AMOUNT_TOLERANCE,
        F.isnull("stream_total") & F.isnull("source_total"),
    )
    discrepancy_type = (
        F.when(F.isnull("booked"), "not_booked")
        .when(
            F.isnull("sent"),
            F.when(F.col("updated_at") >= topic_start_time, "not_sent"),
        )
        .when((F.col("sent") != F.col("booked")) | ~totals_match, "differs")
    )
    return (
        sent_df.join(booked_df, "idcompra", "full")
        .select(
            "idcompra",
            discrepancy_type.alias("problem"),
            "stream_total",
            "source_total",
        )
        .where(F.isnotnull("problem"))
    )


def compute_combined_supplier_totals(
    ingested_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Compute supplier totals from each purchase's latest version in the stream or the source.

    The source record takes precedence when timestamps tie.
    """
    supplier_columns = ["nitprov", "razonsocialprov"]
    common_columns = [
        "idcompra",
        *(F.col(name).alias(name) for name in supplier_columns),
        *(F.col(amount).cast("double").alias(amount) for amount in SUPPLIER_TOTALS),
    ]
    streamed_df = ingested_df.toDF(*map(str.lower, ingested_df.columns)).where(
        F.isnotnull("idcompra")
    )
    combined_df = union_by_name(
        [
            source_df.select(*common_columns, F.col("updated_at").alias("enviado")),
            streamed_df.select(*common_columns, *SEND_ORDER_COLUMNS),
        ]
    )
    sort_order = [F.desc("enviado"), *map(F.desc_nulls_first, MESSAGE_ID_COLUMNS)]
    return (
        first_per_key(combined_df, ["idcompra"], *sort_order)
        .groupBy(supplier_columns)
        .agg(
            *(
                coalesce_zero(F.sum(amount)).alias(name)
                for amount, name in SUPPLIER_TOTALS.items()
            ),
            F.count("*").alias("cantidad_facturas"),
            F.count("particion").alias("from_stream"),
        )
    )


def stream_source_reconcile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Reconcile streamed purchases with the source, reporting missing or mismatched records."""
    job = StreamJob(spark, source, target, options.drained())
    return find_discrepancies(ingest_messages(job), job.books.purchases)


def stream_and_batch_supplier_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write supplier totals across the source table and the stream, counting each invoice once."""
    job = StreamJob(spark, source, target, options.drained())
    summary_df = compute_combined_supplier_totals(
        ingest_messages(job), job.books.table("compra")
    )
    return (
        summary_df
        if options.read_only
        else job.lake.replace("gold/compras_combinadas", summary_df)
    )
