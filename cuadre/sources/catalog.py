"""Helpers for creating databases and external tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cuadre.session import setting
from cuadre.sources.files import Folder

# Table creation temporarily overrides a session config, which other threads must not reset.
_CREATE_LOCK = Lock()


def quote_qualified_name(*parts: str) -> str:
    """Return a dot-separated SQL identifier with every part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with an absolute path.

    The catalog would resolve a relative path against its own directory, not the working directory.
    """
    escaped_path = (
        Folder(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(database)} {_location_clause(spark, location)}"
    )


def attach_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace an external table over the Parquet files at ``path``.

    Only catalog metadata changes; existing data files are left in place. If the schema and
    partitioning are unchanged, the location is updated atomically, so the table stays available
    to readers. A managed table of the same name is rejected, since dropping it would delete its
    data.
    """
    table_name = quote_qualified_name(database, table)
    location = _location_clause(spark, path)
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    fingerprint = (
        f"layout {sha256(f'{columns} {partition_clause}'.encode()).hexdigest()[:16]}"
    )
    if spark.catalog.tableExists(table_name):
        existing_table = spark.catalog.getTable(table_name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        if existing_table.description == fingerprint:
            spark.sql(f"ALTER TABLE {table_name} SET {location}")
            return
        spark.sql(f"DROP TABLE {table_name}")
    # Use partition discovery instead of catalog metadata, so partitions follow the table location.
    with _CREATE_LOCK, setting(
        spark, "spark.sql.hive.manageFilesourcePartitions", "false"
    ):
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {partition_clause} "
            f"COMMENT '{fingerprint}' {location}"
        )
