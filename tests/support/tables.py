"""Helpers for writing source tables from dicts that specify only the columns a test needs."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre.sources.schemas import SOURCE_SCHEMAS

NON_NULL_DEFAULTS = {
    "updated_at": "2025-01-01",
    "enviado": "2025-06-01",
    "particion": 0,
}


def write_table(path, table_name, rows):
    """Write one Parquet file. IDs default to 1, 2, ...; dates and amounts may be strings."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table_name])
    filled_rows = [
        {schema.names[0]: n, **NON_NULL_DEFAULTS, **row}
        for n, row in enumerate(rows, start=1)
    ]
    columns = [
        [_cast_value(row.get(field.name), field.type) for row in filled_rows]
        for field in schema
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_books(source_dir, tables):
    """Write each source table as a single-file directory and return the source directory."""
    for name in SOURCE_SCHEMAS:
        write_table(
            Path(source_dir, f"{name}.parquet", "first.parquet"),
            name,
            tables.get(name, []),
        )
    return str(source_dir)


def _cast_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_binary(arrow_type) and not isinstance(value, bytes):
        return (value if isinstance(value, str) else json.dumps(value)).encode()
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value
