"""CSV reader and writer that round-trip text losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task per file), so cap the rows per file.
_ROWS_PER_FILE = 1_000_000


def write_delimited(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the CSV export at ``path``, partitioned by ``partition_column``.

    Nulls are written as empty fields and empty strings as ``""``. Large partitions are written
    by multiple tasks.
    """
    (
        df.hint("rebalance", partition_column)
        .write.partitionBy(partition_column)
        .options(
            **_CSV_OPTIONS,
            maxRecordsPerFile=_ROWS_PER_FILE,
            partitionOverwriteMode="static",
        )
        .csv(path, mode="overwrite")
    )


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any record that does not match the schema."""
    # By default Spark also reads "" as null. With a null sentinel that matches no value, only
    # unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
