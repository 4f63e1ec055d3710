"""Sources, sinks and query execution for streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cuadre.sources.books import Books, table_path
from cuadre.sources.lake import Lake, create_empty_df
from cuadre.sources.merged import CombineFn, MergedTable
from cuadre.sources.schemas import SOURCE_SCHEMAS

MESSAGES_TABLE = "mensajes_compra"
MESSAGE_ID_COLUMNS = ["particion", "posicion"]

_TYPICAL_MESSAGE_BYTES = 256


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    progress: the checkpoint directory; defaults to ``progress`` under the job's target.
    follow: keep running until stopped, instead of terminating when the input is drained.
    read_only: return current results without starting a query, e.g. while another application runs it.
    batch_bytes: approximate input size per micro-batch, so that a backlog is processed incrementally.
    kafka_servers, kafka_topic: read the messages from Kafka instead of the source directory.
    """

    progress: str | None = None
    follow: bool = False
    read_only: bool = False
    batch_bytes: int = 64 * 2**30
    kafka_servers: str | None = None
    kafka_topic: str = "compras"

    def drained(self) -> StreamOptions:
        """Return a copy with ``follow`` disabled, for jobs that run a batch step after the stream."""
        return replace(self, follow=False)


DEFAULT_STREAM_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, batch ID and streaming query ID, which is stable across restarts."""

    rows: DataFrame
    number: int
    stream: str

    @property
    def mark(self) -> str:
        """The commit marker that a table records when this batch is merged into it."""
        return f"{self.stream}/{self.number}"

    def is_in(self, table: MergedTable) -> bool:
        """Return whether this batch is already committed to the table, as can happen on replay."""
        if table.mark is not None and not table.mark.startswith(self.stream):
            raise ValueError(
                f"{table.name} was filled by a stream with another progress folder; "
                "reading the topic again would count its messages twice"
            )
        return table.mark == self.mark


class StreamJob:
    """A single run of a streaming job, with its source directory, target lake and options."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        options: StreamOptions,
        table_format: str = "parquet",
    ):
        self.books = Books.open(spark, source)
        self.lake = Lake.at(spark, target, table_format)
        self._spark = spark
        self._source = str(source)
        self._options = options

    def messages(self) -> DataFrame:
        """Stream the topic from the earliest offset, with partition, offset, timestamp and payload."""
        if not self._options.kafka_servers:
            return self.table_stream(MESSAGES_TABLE)
        max_offsets = max(1, self._options.batch_bytes // _TYPICAL_MESSAGE_BYTES)
        return self._from_kafka(
            self._spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )

    def messages_so_far(self) -> DataFrame:
        """Read the topic as a batch DataFrame with the same columns as ``messages``."""
        if not self._options.kafka_servers:
            return self.books.table(MESSAGES_TABLE)
        return self._from_kafka(self._spark.read)

    def table_stream(self, name: str) -> DataFrame:
        """Read a source table as a file stream."""
        # The file source needs a directory or a glob. A glob also handles single-file tables.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._source)
        return (
            self._spark.readStream.schema(SOURCE_SCHEMAS[name])
            .option("maxBytesPerTrigger", self._options.batch_bytes)
            .option("maxFileAge", "36500d")
            .parquet(table_path(escaped_dir, f"{{{name}}}"))
        )

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append a stream to a lake table with exactly-once semantics, and return the table."""
        writer = stream_df.writeStream.format(self.lake.table_format)
        self._run(name, writer.option("path", self.lake.path(name)))
        return self.lake.read_or_empty(name, stream_df.schema)

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
    ) -> None:
        """Call ``process_batch`` on each micro-batch. The last batch is replayed after a failure."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self._spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(MicroBatch(batch_df, batch_id, query_id))

        self._run(name, stream_df.writeStream.foreachBatch(handle_batch))

    def merge_into(
        self, name: str, summarize: Callable[[DataFrame], DataFrame], combine: CombineFn
    ) -> DataFrame:
        """Merge a summary of each micro-batch into a table exactly once, and return the table."""
        schema = summarize(
            create_empty_df(self._spark, SOURCE_SCHEMAS[MESSAGES_TABLE])
        ).schema
        table = MergedTable(self.lake, name, schema, combine)

        def merge_batch(batch: MicroBatch) -> None:
            if not batch.is_in(table):
                table.merge(summarize(batch.rows), batch.mark)

        self.for_each_batch(name, self.messages(), merge_batch)
        return table.read()

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        if self._options.read_only:
            return
        checkpoint_dir = self._options.progress or self.lake.path("progress")
        if not self._options.follow:
            writer = writer.trigger(availableNow=True)
        query = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _from_kafka(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        kafka_options = {
            "kafka.bootstrap.servers": self._options.kafka_servers,
            "subscribe": self._options.kafka_topic,
            "startingOffsets": "earliest",
            "minPartitions": self._spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            reader.format("kafka").options(**kafka_options).load()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the topic table's schema, with timestamps in the session time zone."""
    return records_df.select(
        F.col("offset").alias("posicion"),
        F.col("partition").cast("bigint").alias("particion"),
        F.col("timestamp").cast("timestamp_ntz").alias("enviado"),
        F.col("value").alias("payload"),
    )
