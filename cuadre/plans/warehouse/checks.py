"""Integrity checks for the sources and the warehouse. Spark enforces no constraints on write."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import folded_spanish
from cuadre.operators import constraints
from cuadre.operators.joins import lookup, union_by_name
from cuadre.plans.warehouse import dimensions, facts, model
from cuadre.plans.warehouse.staging import stage_warehouse
from cuadre.session import run_concurrently
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake, create_empty_df
from cuadre.sources.schemas import id_column
from cuadre.sources.scratch import materialize, materialize_measured

_KEYED_SOURCES = (
    "compra",
    "bancarizacion_detalle",
    "seguimiento",
    "empresa",
    "ventaestandar",
    "puntoventa",
    "persona",
    "cuenta",
)


def find_duplicate_keys(
    df: DataFrame, column: str, normalized_key: Column | None = None
) -> DataFrame:
    """Return the duplicate non-null keys with their total and distinct row counts.

    If ``normalized_key`` is given, keys are grouped by it and the smallest raw value is reported.
    """
    row_counts = df.where(F.isnotnull(column)).groupBy(df.columns).count()
    return (
        row_counts.groupBy(
            (F.col(column) if normalized_key is None else normalized_key).alias("key")
        )
        .agg(
            F.min(column).cast("string").alias("key_value"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
        .drop("key")
    )


def repeated_ids(books: Books) -> dict[str, DataFrame]:
    """Return the ``find_duplicate_keys`` result for each source table that has duplicate ids.

    The ids of all tables are counted first, so full rows are compared only for duplicate ids.
    """
    tables = {name: books.table(name) for name in _KEYED_SOURCES}
    ids = union_by_name(
        df.selectExpr(f"'{name}' AS source", f"{id_column(name)} AS id")
        for name, df in tables.items()
    )
    duplicates = ids.groupBy("source", "id").count().where("count > 1")
    duplicates, affected = materialize_measured(
        duplicates, "repeated-ids", F.collect_set("source")
    )
    results = {}
    for name in sorted(affected):
        key = id_column(name)
        duplicate_ids = duplicates.where(F.col("source") == name).select(
            F.col("id").alias(key)
        )
        results[name] = find_duplicate_keys(
            lookup(tables[name], duplicate_ids, key, "left_semi"), key
        )
    return results


def find_orphans(
    tables: model.Tables, with_values: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the usage count and orphan flag of each foreign key value, and the orphan rows.

    A fact table with foreign key violations is rescanned once for all of its violated keys.
    ``with_values`` also reports every fact's not-null and length violations from that same scan.
    """
    key_counts = union_by_name(
        constraints.count_foreign_key_usage(fact, tables[fact]) for fact in model.FACTS
    )
    parents = {dimension: tables[dimension] for dimension in model.DIMENSIONS}
    usage = materialize(constraints.with_orphan_flag(key_counts, parents), "key-usage")
    orphan_keys, violated_fks = materialize_measured(
        usage.where("orphan"),
        "orphan-keys",
        F.collect_set(F.struct("table_name", "column_name")),
    )
    orphans = []
    for fact in model.FACTS:
        columns = [
            field.name
            for field in fact.foreign_keys
            if (fact.name, field.name) in violated_fks
        ]
        if columns or with_values:
            orphans.append(
                constraints.find_orphan_violations(
                    fact, tables[fact], columns, orphan_keys, with_values
                )
            )
    return usage, union_by_name(
        [create_empty_df(usage.sparkSession, constraints.VIOLATION_SCHEMA), *orphans]
    )


def summarize_foreign_key_usage(usage: DataFrame) -> DataFrame:
    """Count total, null and orphan rows per foreign key, including keys of empty fact tables."""
    foreign_keys = [
        F.struct(
            F.lit(fact.name).alias("table_name"), F.lit(field.name).alias("column_name")
        )
        for fact in model.FACTS
        for field in fact.foreign_keys
    ]
    zero_counts = usage.sparkSession.sql("SELECT 0 AS uses").select(
        "*", F.inline(F.array(*foreign_keys))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0))

    return (
        union_by_name([usage, zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("uses").alias("row_count"),
            count_rows_where(F.isnull("key")).alias("null_rows"),
            count_rows_where(F.col("orphan")).alias("orphan_rows"),
            F.count_if("orphan").alias("orphan_values"),
        )
    )


def write_violations(tables: model.Tables, lake: Lake) -> DataFrame:
    """Write all primary key, foreign key, not-null and length violations to ``violations``.

    Banks that share a tax id are also reported, because they duplicate each other's payments.
    """
    duplicate_tax_ids = find_duplicate_keys(
        tables[model.BANK], "nit", folded_spanish(F.col("nit"))
    ).select(
        F.lit(model.BANK.name).alias("table_name"),
        F.lit("nit").alias("column_name"),
        F.lit("repeated").alias("problem"),
        F.col("key_value").alias("value"),
    )

    def write_partition(check: str, *dfs: DataFrame) -> None:
        lake.replace(f"violations/check={check}", union_by_name(dfs))

    def check_keys() -> None:
        write_partition(
            "keys", constraints.find_primary_key_violations(tables), duplicate_tax_ids
        )

    def check_rows() -> None:
        dim_violations = [
            constraints.find_value_violations(dim, tables[dim])
            for dim in model.DIMENSIONS
        ]
        fact_violations = materialize(
            find_orphans(tables, with_values=True)[1], "fact-violations"
        )
        write_partition(
            "values", *dim_violations, fact_violations.where("problem != 'orphan'")
        )
        write_partition("orphans", fact_violations.where("problem = 'orphan'"))

    run_concurrently(lake.spark, {"keys": check_keys, "rows": check_rows})
    return lake.read("violations", constraints.VIOLATION_SCHEMA)


def count_violations_per_rule(violations: DataFrame) -> DataFrame:
    """Return the number of ``bad_rows`` for each violated rule."""
    by_rule = violations.groupBy("table_name", "column_name", "problem")
    return by_rule.agg(F.count("*").alias("bad_rows"))


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate source keys, which would violate a primary key or cause join fan-out.

    A ``distinct_rows`` of 1 means exact duplicates; a higher value means conflicting rows.
    """
    books = Books.open(spark, source)
    duplicates = repeated_ids(books) | {
        "af_cuentas": find_duplicate_keys(
            books.code_list("af_cuentas"), "codigo", F.lower("codigo")
        ),
        "entidad": find_duplicate_keys(
            books.code_list("entidad"), "nit", folded_spanish(F.col("nit"))
        ),
    }
    return union_by_name(
        df.select(F.lit(name).alias("source"), "*") for name, df in duplicates.items()
    )


def _stage_warehouse_keys(spark: SparkSession, source: Source) -> model.Tables:
    """Stage the warehouse in scratch storage, keeping only the key columns of the fact tables."""

    def stage_table(table: constraints.Table, df: DataFrame) -> DataFrame:
        key_cols = [column for column in df.columns if column.startswith("id_")]
        return materialize(
            df.select(key_cols) if table in model.FACTS else df, table.name
        )

    return stage_warehouse(spark, Books.open(spark, source), stage_table)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and distinct primary keys of all nine tables. The two counts must match."""
    return union_by_name(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.key).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_keys"),
        )
        for table, df in _stage_warehouse_keys(spark, source).items()
    )


def check_foreign_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the null and orphan rows of all ten foreign keys, and write ``orphan_rows``."""
    usage, orphans = find_orphans(_stage_warehouse_keys(spark, source))
    Lake.at(spark, target).replace("orphan_rows", orphans)
    return summarize_foreign_key_usage(usage)


def check_required_and_lengths(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the rows that violate a not-null or length constraint, and write ``offending_rows``.

    Covers the loads that copy constrained values from the sources and reports them by job name.
    No table needs to be loaded first.
    """
    books = Books.open(spark, source)
    payments = facts.get_loadable_payments(books)
    loads = {
        "dim_company": (model.COMPANY, dimensions.companies(books)),
        "dim_supplier": (
            model.SUPPLIER,
            dimensions.deduplicate_suppliers(books.supplier_mentions),
        ),
        "dim_account": (model.ACCOUNT, dimensions.accounts(books)),
        "dim_bank": (model.BANK, dimensions.banks(books)),
        "dim_staff": (model.STAFF, dimensions.staff(books)),
        "fact_purchases": (model.PURCHASES, facts.get_loadable_purchases(books)),
        "fact_bank_payments": (
            model.BANK_PAYMENTS,
            payments.drop(model.BANK_PAYMENTS.key),
        ),
    }
    violations = union_by_name(
        constraints.find_value_violations(table, df).withColumn(
            "table_name", F.lit(job)
        )
        for job, (table, df) in loads.items()
    )
    return count_violations_per_rule(
        Lake.at(spark, target).replace("offending_rows", violations)
    )
