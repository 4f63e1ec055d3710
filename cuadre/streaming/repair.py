"""Repair quarantined messages that only have formatting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.messages import payload_members, repair_payload
from cuadre.sources.schemas import INT, SOURCE_SCHEMAS, build_schema
from cuadre.sources.scratch import materialize
from cuadre.sources.staged import StagedChanges
from cuadre.streaming.ingest import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    route_messages,
    with_verdict,
)
from cuadre.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    MESSAGE_ID_COLUMNS,
    MESSAGES_TABLE,
    StreamJob,
    StreamOptions,
)
from cuadre.streaming.topic import FIELD_NAMES, SEND_ORDER_COLUMNS, decode

RELEASED = "bronze/compras_reparadas"

# Released messages go to a partition of the accepted table that no micro-batch ID can collide with.
_RELEASED_BATCH_PATH = f"{ACCEPTED_TABLE}/batch=-1"
_REPORT_COLUMNS = [*MESSAGE_ID_COLUMNS, "old_verdict", "new_verdict", *FIELD_NAMES]


def repair_and_revalidate(messages_df: DataFrame, outlets_df: DataFrame) -> DataFrame:
    """Add ``old_verdict`` for the original payload, plus the repaired fields and their ``new_verdict``."""
    validated_df = with_verdict(decode(messages_df), outlets_df)
    validated_df = validated_df.select(
        *messages_df.columns, F.col("verdict").alias("old_verdict"), "readable"
    )
    members = F.when(F.col("readable"), payload_members(F.col("payload")))
    repaired_df = validated_df.withColumns(
        {"original": F.col("payload"), "members": members}
    ).withColumn("payload", F.when(F.col("readable"), repair_payload(F.col("members"))))
    revalidated_df = with_verdict(
        decode(repaired_df.drop("members", "readable")), outlets_df
    ).drop("payload")
    return revalidated_df.withColumnsRenamed(
        {"original": "payload", "verdict": "new_verdict"}
    )


def quarantine_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Repair and revalidate quarantined messages, and release those that now pass.

    New messages are validated first. Those that still fail stay in quarantine with their original
    payload and new verdict. Returns every message ever quarantined, with both verdicts.
    """
    job = StreamJob(spark, source, target, options.drained())
    route_messages(job)
    envelope_types = {
        field.name: field.dataType for field in SOURCE_SCHEMAS[MESSAGES_TABLE]
    }
    quarantined_df = job.lake.read_or_empty(
        QUARANTINE_TABLE, build_schema(**envelope_types, batch=INT)
    )
    revalidated_df = materialize(
        repair_and_revalidate(quarantined_df, job.books.outlets), "repaired"
    )
    valid_df = revalidated_df.where("new_verdict = 'ok'")
    invalid_df = revalidated_df.where("new_verdict <> 'ok'")

    if not options.read_only:
        verdict = F.col("new_verdict").alias("verdict")
        changes = StagedChanges(job.lake)
        still_quarantined_df = invalid_df.select(
            *SEND_ORDER_COLUMNS, "idcompra", "payload", verdict, "batch"
        )
        changes.replace(QUARANTINE_TABLE, still_quarantined_df, ["batch"])
        changes.append(
            _RELEASED_BATCH_PATH,
            valid_df.select(*SEND_ORDER_COLUMNS, *FIELD_NAMES, verdict),
        )
        changes.append(RELEASED, valid_df.select(_REPORT_COLUMNS))
        changes.commit()
    pending_df = (revalidated_df if options.read_only else invalid_df).select(
        _REPORT_COLUMNS
    )
    return job.lake.read_or_empty(RELEASED, pending_df.schema).union(pending_df)
