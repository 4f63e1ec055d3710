"""Decode messages into purchase rows, and publish purchases as messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.messages import (
    MESSAGE_FIELDS,
    encode_purchase,
    parse_payload,
    extract_purchase,
)
from cuadre.operators.dedup import first_per_key
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MESSAGE_ID_COLUMNS,
    MESSAGES_TABLE,
    StreamJob,
    StreamOptions,
)

FIELD_NAMES = list(MESSAGE_FIELDS)
SEND_ORDER_COLUMNS = ["enviado", *MESSAGE_ID_COLUMNS]


def decode(messages_df: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Add the parsed payload fields and a ``readable`` flag to a batch or streaming DataFrame."""
    # The generator blocks predicate pushdown, which would reparse the payload for every filter.
    parsed = F.explode(F.array(parse_payload(F.col("payload"), fields)))
    field_paths = [f"purchase.{name}" for name in fields]
    return (
        messages_df.withColumn("parsed", parsed)
        .withColumn("purchase", extract_purchase(F.col("parsed")))
        .select(
            *messages_df.columns,
            *field_paths,
            F.isnotnull("purchase").alias("readable"),
        )
    )


def latest_per_purchase(decoded: DataFrame) -> DataFrame:
    """Return the most recently sent message for each purchase, regardless of arrival order."""
    keyed_df = decoded.where(F.isnotnull("idcompra"))
    return first_per_key(keyed_df, ["idcompra"], *map(F.desc, SEND_ORDER_COLUMNS))


def publish(
    purchases_df: DataFrame, lake: Lake, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> None:
    """Publish one unkeyed message per purchase, blocking until all are written.

    Messages go to Kafka if ``options.kafka_servers`` is set. Otherwise they overwrite the topic
    table in the lake, whose root can then be used as the source of any streaming job.
    """
    payload = encode_purchase().cast("binary")
    if options.kafka_servers:
        kafka_options = {
            "kafka.bootstrap.servers": options.kafka_servers,
            "topic": options.kafka_topic,
        }
        purchases_df.select(payload.alias("value")).write.format("kafka").options(
            **kafka_options
        ).save()
        return
    messages_df = purchases_df.select(
        F.monotonically_increasing_id().alias("posicion"),
        F.spark_partition_id().cast("bigint").alias("particion"),
        F.localtimestamp().alias("enviado"),
        payload.alias("payload"),
    )
    lake.replace(f"{MESSAGES_TABLE}.parquet", messages_df)


def compute_partition_health(messages_df: DataFrame) -> DataFrame:
    """Compute the offset range, missing offset count and message lateness for each partition.

    Lateness is how far a message's send time lags the maximum send time at earlier offsets.
    """
    envelopes_df = messages_df.select(SEND_ORDER_COLUMNS)
    ordered_partitions = OrderedGroups.of(envelopes_df, ["particion"], "posicion")
    running_max_df = ordered_partitions.with_earlier(
        newest=PrecedingAggregate.maximum(F.col("enviado"))
    ).rows
    lateness = F.greatest(F.timestamp_diff("SECOND", "enviado", "newest"), F.lit(0))
    return running_max_df.groupBy("particion").agg(
        F.count("*").alias("messages"),
        F.min("posicion").alias("first_position"),
        F.max("posicion").alias("last_position"),
        (F.max("posicion") - F.min("posicion") + 1 - F.count("*")).alias("missing"),
        F.count_if(F.col("enviado") < F.col("newest")).alias("late"),
        F.max(lateness).alias("most_seconds_late"),
    )


def topic_partition_health(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Check each topic partition for offset gaps and out-of-order messages."""
    return compute_partition_health(
        StreamJob(spark, source, None, options).messages_so_far()
    )


def purchase_messages_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish the purchases as JSON messages to backfill the stream, and read the topic back."""
    lake = Lake.at(spark, target)
    if not options.read_only:
        publish(Books.open(spark, source).purchases, lake, options)
    published_df = StreamJob(spark, lake.root, lake.root, options).messages_so_far()
    return decode(published_df).select(*FIELD_NAMES, F.col("payload").cast("string"))
