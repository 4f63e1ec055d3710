"""Table definitions and checks for the constraints a relational database would enforce on insert.

All checks return violations with the same schema, so they can be unioned and stored together:
``table_name``, ``column_name``, ``problem``, the offending ``value`` as a string, and the full
``record`` as JSON.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cuadre.operators.joins import lookup, union_by_name
from cuadre.sources.schemas import TEXT, build_schema

VIOLATION_SCHEMA = build_schema(
    table_name=TEXT, column_name=TEXT, problem=TEXT, value=TEXT, record=TEXT
)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` is the referenced table."""

    name: str
    kind: DataType
    required: bool = False
    max_length: int | None = None
    default: int | str | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def coerce(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema, as an insert would.

        Missing columns get their default, while explicit nulls stay null. Numbers that overflow
        their type become null. Strings are never truncated; ``find_value_violations`` reports
        those that are too long.
        """
        input_columns = set(df.columns)
        defaults = {
            field.name: F.lit(field.default)
            for field in self.fields
            if field.name not in input_columns
        }
        return df.withColumns(defaults).selectExpr(
            *(
                f"TRY_CAST({field.name} AS {field.kind.simpleString()}) AS {field.name}"
                for field in self.fields
            )
        )


def find_value_violations(table: Table, df: DataFrame) -> DataFrame:
    """Find not-null ('missing') and maximum length ('too_long') violations in a single pass.

    Columns absent from ``df``, such as keys that have not been assigned yet, are skipped.
    """
    return _evaluate_rules(table, df, _build_value_rules(table, df), df.columns)


def _build_value_rules(table: Table, df: DataFrame) -> dict[tuple[str, str], str]:
    rules = {}
    for field in (field for field in table.fields if field.name in df.columns):
        if field.required or field.name == table.key:
            rules[field.name, "missing"] = f"{field.name} IS NULL"
        if field.max_length is not None:
            rules[field.name, "too_long"] = f"length({field.name}) > {field.max_length}"
    return rules


def get_primary_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name`` and the primary ``key`` for every row of the given tables."""
    return union_by_name(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"CAST({table.key} AS BIGINT) AS key"
        )
        for table, df in tables.items()
    )


def find_primary_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one 'repeated' violation per duplicate primary key, with its row count."""
    key_names = F.create_map(
        *(F.lit(name) for table in tables for name in (table.name, table.key))
    )
    key_counts = (
        get_primary_keys(tables)
        .groupBy("table_name", "key")
        .agg(F.count("*").alias("rows"))
    )
    return key_counts.where(F.col("rows") > 1).select(
        "table_name",
        key_names[F.col("table_name")].alias("column_name"),
        F.lit("repeated").alias("problem"),
        F.col("key").cast("string").alias("value"),
        F.to_json(F.struct("key", "rows")).alias("record"),
    )


def count_foreign_key_usage(table: Table, df: DataFrame) -> DataFrame:
    """Count the rows for each value of each foreign key in a single pass."""
    fk_columns = [field.name for field in table.foreign_keys]
    parent_names = [field.parent.name for field in table.foreign_keys]
    fk_values = df.select(
        F.posexplode(F.array(*fk_columns).cast("array<bigint>")).alias("nth", "key")
    )
    return (
        fk_values.groupBy("nth", "key")
        .count()
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(fk_columns)[F.col("nth")].alias("column_name"),
            F.lit(parent_names)[F.col("nth")].alias("parent"),
            "key",
            F.col("count").alias("uses"),
        )
    )


def with_orphan_flag(
    usage_df: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Flag foreign key values missing from their parent table as ``orphan``. Nulls are valid."""
    parent_keys = (
        get_primary_keys(parents)
        .distinct()
        .selectExpr("table_name AS parent", "key", "1 AS known")
    )
    joined_df = usage_df.join(parent_keys, ["parent", "key"], "left")
    return joined_df.withColumn("orphan", F.isnotnull("key") & F.isnull("known")).drop(
        "known"
    )


def find_orphan_violations(
    table: Table,
    df: DataFrame,
    columns: str | Sequence[str],
    usage_df: DataFrame,
    include_value_checks: bool = False,
) -> DataFrame:
    """Return an 'orphan' violation per row and foreign key in ``columns`` flagged in ``usage_df``.

    ``df`` is scanned once and joined to the orphan keys, which are usually few, instead of the full
    parent tables. ``include_value_checks`` adds the ``find_value_violations`` checks to that scan.
    """
    joined_df = df
    rules = _build_value_rules(table, df) if include_value_checks else {}
    orphans_df = usage_df.where(F.col("orphan") & (F.col("table_name") == table.name))
    for column in [columns] if isinstance(columns, str) else columns:
        orphan_keys = orphans_df.where(F.col("column_name") == column)
        orphan_keys = orphan_keys.selectExpr(
            f"key AS {column}", f"key AS _bad_{column}"
        )
        joined_df = lookup(joined_df, orphan_keys, column)
        rules[column, "orphan"] = f"_bad_{column} IS NOT NULL"
    return _evaluate_rules(table, joined_df, rules, df.columns)


def _evaluate_rules(
    table: Table,
    df: DataFrame,
    rules: Mapping[tuple[str, str], str],
    record_columns: Sequence[str],
) -> DataFrame:
    """Return one violation per row and failed rule, with ``record_columns`` serialized as JSON.

    ``rules`` maps (column, problem) to a SQL predicate that is true when the rule is violated.
    """
    stack_args = ", ".join(
        f"'{column}', '{problem}', CAST({column} AS STRING), {predicate}"
        for (column, problem), predicate in rules.items()
    )
    return (
        df.where(" OR ".join(rules.values()))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(rules)}, {stack_args}) AS (column_name, problem, value, broken)",
            f"to_json(struct({', '.join(record_columns)})) AS record",
        )
        .where("broken")
        .drop("broken")
    )
