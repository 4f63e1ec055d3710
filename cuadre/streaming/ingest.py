"""Ingest the topic into bronze, with optional validation, and verify the ingested data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import iso_day
from cuadre.functions.money import coalesce_zero
from cuadre.operators.joins import lookup, union_by_name
from cuadre.sources.schemas import LONG, TEXT, build_schema
from cuadre.sources.scratch import cached
from cuadre.sources.staged import finish_changes
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from cuadre.streaming.topic import FIELD_NAMES, SEND_ORDER_COLUMNS, decode

BRONZE_TABLE = "bronze/compras_stream"
ACCEPTED_TABLE = "bronze/compras_aceptadas"
QUARANTINE_TABLE = "bronze/compras_cuarentena"


def ingest_purchases(job: StreamJob) -> DataFrame:
    """Append one row per message to bronze, including late, duplicate and malformed messages."""
    return job.append(BRONZE_TABLE, decode(job.messages()).select(FIELD_NAMES))


def compare_sent_and_ingested(sent_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Compare two DataFrames of decoded messages as multisets and return a one-row summary.

    A single aggregation over their union finds both missing and surplus rows.
    """
    combined_df = union_by_name(
        df.select(*FIELD_NAMES, F.lit(1).alias(side))
        for side, df in [("sent", sent_df), ("landed", ingested_df)]
    )
    counts_df = combined_df.groupBy(FIELD_NAMES).agg(
        F.count("sent").alias("s"), F.count("landed").alias("l")
    )
    sent_count = F.col("s")
    ingested_count = F.col("l")

    def sum_or_zero(value: Column) -> Column:
        return coalesce_zero(F.sum(value))

    return counts_df.agg(
        sum_or_zero(sent_count).alias("sent"),
        sum_or_zero(ingested_count).alias("landed"),
        sum_or_zero(F.greatest(sent_count - ingested_count, F.lit(0))).alias("missing"),
        sum_or_zero(F.greatest(ingested_count - sent_count, F.lit(0))).alias("surplus"),
        sum_or_zero(F.when(F.least(*map(F.isnull, FIELD_NAMES)), ingested_count)).alias(
            "empty_rows"
        ),
        F.count_distinct(F.when(ingested_count > 0, F.col("idcompra"))).alias(
            "invoices"
        ),
        sum_or_zero(
            F.when(ingested_count > 0, F.col("totalFact") * ingested_count)
        ).alias("total"),
    )


def with_verdict(decoded_df: DataFrame, outlets_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each message's first validation error, or 'ok'."""
    known_outlets_df = outlets_df.select(
        F.col("idpuntoventa").alias("idPuntoVenta"), F.lit(True).alias("known")
    )
    amount_sum = F.col("totalFact") + F.col("importeNeto") + F.col("creditoFiscal")
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.isnull("idcompra"), "no_id")
        .when(F.isnull("nitProv") | F.isnull("razonSocialProv"), "no_supplier")
        .when(iso_day(F.col("fechaProv")).isNull(), "bad_date")
        .when(amount_sum.isNull(), "no_amount")
        .when(F.isnull("known"), "unknown_point_of_sale")
        .otherwise("ok")
    )
    return (
        lookup(decoded_df, known_outlets_df, "idPuntoVenta")
        .withColumn("verdict", verdict)
        .drop("known")
    )


def route_messages(job: StreamJob) -> None:
    """Validate each message and write it to the accepted table or the quarantine table.

    Each batch overwrites its own partition in both tables, so replays are idempotent.
    """

    def route_batch(batch: MicroBatch) -> None:
        # Reload the points of sale for each batch to pick up new ones without a restart.
        with cached(
            with_verdict(decode(batch.rows), job.books.table("puntoventa"))
        ) as validated_df:
            is_valid = F.col("verdict") == "ok"
            accepted_df = validated_df.where(is_valid).select(
                *SEND_ORDER_COLUMNS, *FIELD_NAMES, "verdict"
            )
            rejected_df = validated_df.where(~is_valid).select(
                *SEND_ORDER_COLUMNS, "idcompra", "payload", "verdict"
            )
            job.lake.replace(f"{ACCEPTED_TABLE}/batch={batch.number}", accepted_df)
            job.lake.replace(f"{QUARANTINE_TABLE}/batch={batch.number}", rejected_df)

    finish_changes(job.lake)
    job.for_each_batch(ACCEPTED_TABLE, job.messages(), route_batch)


def purchase_stream_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    table_format: str = "parquet",
) -> DataFrame:
    """Ingest the topic of JSON purchase invoices into a bronze table, and return the table.

    ``options`` sets the checkpoint directory and whether to stop once the topic is drained.
    """
    return ingest_purchases(StreamJob(spark, source, target, options, table_format))


def purchase_stream_verify(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    table_format: str = "parquet",
) -> DataFrame:
    """Update the bronze table and verify that every message was ingested exactly once."""
    job = StreamJob(spark, source, target, options.drained(), table_format)
    ingested_df = ingest_purchases(job)
    return compare_sent_and_ingested(decode(job.messages_so_far()), ingested_df)


def stream_validate_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Accept valid messages, quarantine invalid ones with a reason, and return all verdicts."""
    job = StreamJob(spark, source, target, options)
    route_messages(job)
    verdict_schema = build_schema(
        particion=LONG, posicion=LONG, idcompra=LONG, verdict=TEXT
    )
    return union_by_name(
        job.lake.read_or_empty(name, verdict_schema)
        for name in (ACCEPTED_TABLE, QUARANTINE_TABLE)
    )
