"""Path-based data lake tables under a common root directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.sources.files import Folder
from cuadre.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """A directory of tables in one format: Parquet or any other installed on the cluster."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, table_format: str = "parquet"
    ) -> Lake:
        """Return the lake at ``root``, defaulting to a new path in the checkpoint directory."""
        return cls(
            spark,
            str(root or new_scratch_path(spark, "lake")).rstrip("/"),
            table_format,
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` skips schema inference."""
        reader = self.spark.read.format(self.table_format)
        if schema is None:
            return reader.load(self.path(name))
        if self.table_format != "delta":
            reader = reader.schema(schema)
        return reader.load(self.path(name)).select(
            *(f"`{column}`" for column in schema.names)
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if Folder(self.spark, self.path(name)).exists():
            return self.read(name, schema)
        return create_empty_df(self.spark, schema)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table."""
        (
            self._writer(df)
            .partitionBy(*partition_by)
            .options(overwriteSchema="true", partitionOverwriteMode="static")
            .save(self.path(name), mode="overwrite")
        )
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, and return the stored table."""
        self._writer(df).save(self.path(name), mode="append")
        return self.read(name, df.schema)

    def insert_missing(self, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        """Insert one row for each key not already in the table, and return the stored table."""
        existing_df = self.read_or_empty(name, df.schema)
        missing_df = df.dropDuplicates(keys).join(existing_df, keys, "left_anti")
        return self.append(name, missing_df.select(df.columns))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer. Parquet defaults to zstd because loads retain earlier versions."""
        writer = df.write.format(self.table_format)
        if self.table_format != "parquet":
            return writer
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return writer.option("compression", codec)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).where(F.lit(False))
