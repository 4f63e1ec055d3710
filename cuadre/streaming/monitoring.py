"""Stream monitoring: daily intake, large invoices, inactive outlets and frequent suppliers."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import iso_day
from cuadre.functions.money import BANK_THRESHOLD
from cuadre.operators.joins import lookup
from cuadre.sources.merged import MergedTable, keep_all
from cuadre.sources.scratch import cached
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from cuadre.streaming.topic import decode
from cuadre.streaming.totals import RunningTotals

_INTAKE_TOTALS = RunningTotals(
    ["idempresa", "dia"], ["messages", "late_messages"], ["total"]
)

# A frequent-items sketch of this size has a count error of at most 0.03% of all messages.
_MAX_TRACKED_SUPPLIERS = 10_000
_SKETCH_ERROR = 0.0003


def aggregate_daily_intake(
    decoded_df: DataFrame, outlets_df: DataFrame, late_after_days: int
) -> DataFrame:
    """Aggregate messages into running totals per company and send date."""
    sent_date = F.to_date("enviado")
    is_late = F.datediff(sent_date, iso_day(F.col("fechaProv"))) > late_after_days
    intake_df = decoded_df.select(
        F.col("idPuntoVenta").alias("idpuntoventa"),
        sent_date.alias("dia"),
        F.lit(1).alias("messages"),
        F.when(is_late, 1).otherwise(0).alias("late_messages"),
        F.col("totalFact").alias("total"),
    )
    return _INTAKE_TOTALS.summarize(lookup(intake_df, outlets_df, "idpuntoventa"))


def bucket_outlet_activity(decoded_df: DataFrame, silence_days: int) -> DataFrame:
    """Aggregate each outlet's messages into ``silence_days`` buckets, too short to span two sessions."""
    bucket = F.floor(F.unix_date(F.to_date("enviado")) / silence_days).alias("slot")
    return (
        decoded_df.where(F.isnotnull("idPuntoVenta"))
        .groupBy("idPuntoVenta", bucket)
        .agg(
            F.min("enviado").alias("first_sent"),
            F.max("enviado").alias("last_sent"),
            F.count("*").alias("messages"),
        )
        .drop("slot")
    )


def join_spells(stretches: DataFrame, silence_days: int) -> DataFrame:
    """Merge each outlet's activity intervals into sessions, splitting on gaps over ``silence_days``.

    The number of intervals per outlet is bounded by the date range, regardless of message volume.
    """
    outlet_window = Window.partitionBy("idPuntoVenta").orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        outlet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_sent") > previous_end + F.lit(
        timedelta(days=silence_days)
    )
    return (
        stretches.withColumn("opens", is_new_session)
        .withColumn("spell", F.count_if("opens").over(outlet_window))
        .groupBy("idPuntoVenta", "spell")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("messages").alias("messages"),
        )
        .drop("spell")
    )


def build_supplier_sketch(decoded_df: DataFrame) -> DataFrame:
    """Return one row with a frequent-items sketch of suppliers and its exact message count."""
    return decoded_df.where(F.isnotnull("nitProv")).agg(
        F.expr(f"approx_top_k_accumulate(nitProv, {_MAX_TRACKED_SUPPLIERS})").alias(
            "sketch"
        ),
        F.count("*").alias("total_messages"),
    )


def join_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the few partial sketches stored in a table's parts into a single sketch."""
    # Group by a constant: a global aggregate would also combine empty partitions, and fail.
    merged_df = sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_SUPPLIERS})").alias(
            "sketch"
        ),
        F.sum("total_messages").alias("total_messages"),
    )
    return merged_df.drop("scope")


def find_frequent_suppliers(sketch_df: DataFrame, min_share: float) -> DataFrame:
    """Return all suppliers with at least ``min_share`` of the messages, and possibly some just below."""
    if min_share <= 2 * _SKETCH_ERROR:
        raise ValueError(
            f"the sketch cannot tell shares of {2 * _SKETCH_ERROR} or less from noise"
        )
    estimated_counts = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_SUPPLIERS})")
    )
    return sketch_df.select(
        estimated_counts.alias("nitProv", "messages"), "total_messages"
    ).where(F.col("messages") >= (min_share - _SKETCH_ERROR) * F.col("total_messages"))


def stream_company_daily_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    late_after_days: int = 30,
) -> DataFrame:
    """Aggregate message counts, amounts and late-reported invoices per company and send date."""
    job = StreamJob(spark, source, target, options)

    def summarize(batch_df: DataFrame) -> DataFrame:
        decoded_df = decode(batch_df, ["idPuntoVenta", "fechaProv", "totalFact"])
        return aggregate_daily_intake(
            decoded_df, job.books.table("puntoventa"), late_after_days
        )

    return _INTAKE_TOTALS.report(
        job.merge_into("gold/recepcion_diaria", summarize, _INTAKE_TOTALS.combine)
    )


def stream_threshold_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold: Decimal = BANK_THRESHOLD,
) -> DataFrame:
    """Raise one alert for each purchase that reaches the bank threshold.

    A resend never raises a new alert, however late; a correction to another large amount or
    supplier does. Each batch is therefore deduplicated against the stored alerts before appending.
    """
    job = StreamJob(spark, source, target, options)
    alert_columns = ["idcompra", "nitProv", "totalFact"]
    invoices_df = decode(job.messages(), alert_columns).select(alert_columns)
    large_invoices_df = invoices_df.where(
        F.isnotnull("idcompra") & (F.col("totalFact") >= threshold)
    )
    alerts_table = MergedTable(
        job.lake, "gold/alertas", large_invoices_df.schema, keep_all, "idcompra"
    )

    def append_new_alerts(batch: MicroBatch) -> None:
        with cached(batch.rows) as candidates_df:
            alerts_table.merge(
                candidates_df.distinct().subtract(
                    alerts_table.read_matching(candidates_df)
                )
            )

    job.for_each_batch(alerts_table.name, large_invoices_df, append_new_alerts)
    return alerts_table.read()


def stream_outlet_activity_spells(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    silence_days: int = 7,
) -> DataFrame:
    """Sessionize each point of sale's invoice activity so that inactive ones can be followed up."""
    sessionize = partial(join_spells, silence_days=silence_days)
    return StreamJob(spark, source, target, options).merge_into(
        "gold/rachas",
        summarize=lambda batch_df: sessionize(
            bucket_outlet_activity(decode(batch_df, ["idPuntoVenta"]), silence_days)
        ),
        combine=sessionize,
    )


def approx_frequent_suppliers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find the most frequent suppliers (heavy hitters) in the stream using a fixed-size sketch."""
    sketch_df = StreamJob(spark, source, target, options).merge_into(
        "gold/proveedores_frecuentes",
        summarize=lambda batch_df: build_supplier_sketch(decode(batch_df, ["nitProv"])),
        combine=join_sketches,
    )
    return find_frequent_suppliers(sketch_df, min_share)
