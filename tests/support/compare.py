"""Helpers for comparing Spark results with independently computed reference rows."""

import math
from pathlib import Path

import duckdb

from cuadre.sources.schemas import SOURCE_SCHEMAS
from cuadre.statements import build_statement

# Hashed surrogate keys, which the reference SQL omits. They only have to be unique and non-null.
NONDETERMINISTIC_KEYS = ("id_fact_bancarizacion", "id_fact_control", "id_transaccion")


def run_sql(source_dir, sql):
    """Run a DuckDB query over the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    def sort_key(row):
        return [(value is not None, _to_sortable(value)) for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df, statement_name, source_dir):
    """Assert that the DataFrame matches the named SQL statement's result on the source tables."""
    columns, expected = run_sql(source_dir, build_statement(statement_name))
    rows = df.collect()
    if df.columns[0] in NONDETERMINISTIC_KEYS:
        assert len({row[0] for row in rows} - {None}) == len(rows)
        rows, columns = [row[1:] for row in rows], [df.columns[0], *columns]
    assert df.columns == columns
    assert_same_rows(rows, expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_sortable(value):
    if isinstance(value, float):
        return round(value, 4)
    return str(value) if isinstance(value, list) else value


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-7)
    return got == wanted
