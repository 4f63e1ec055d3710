"""Full warehouse reload using the write-audit-publish pattern."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuadre.plans.warehouse import checks, facts, model, views
from cuadre.plans.warehouse.loads import (
    SOURCE_TABLES,
    WarehouseLoad,
    create_views,
    summarize,
)
from cuadre.plans.warehouse.staging import stage_warehouse
from cuadre.session import return_freed_memory, run_concurrently
from cuadre.sources.books import Books, Source, table_path
from cuadre.sources.catalog import attach_table, create_database
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import SOURCE_SCHEMAS


class LoadRefused(Exception):
    """Raised when a strict reload fails validation. ``violations`` is the full stored table."""

    def __init__(self, violations: DataFrame, path: str):
        violation_counts = sorted(
            checks.count_violations_per_rule(violations).collect()
        )
        details = "; ".join(
            f"{table}.{column} {problem}: {count}"
            for table, column, problem, count in violation_counts
        )
        super().__init__(f"the warehouse was left as it was ({details}). See {path}")
        self.violations = violations


def reload_warehouse(
    books: Books, lake: Lake, database: str, strict: bool = False
) -> DataFrame:
    """Rebuild the warehouse in ``database``, and return each table's row count and control total.

    The load directory holds the nine tables, ``violations``, ``lost_rows``, ``summary`` and the
    source snapshots (``states``) that later batches are compared with. Readers see the previous
    load until this one is published. By default, rows that violate a constraint are still
    published; with ``strict``, ``LoadRefused`` is raised instead.
    """
    spark, load = lake.spark, WarehouseLoad(lake)

    def write_snapshot(name: str) -> DataFrame:
        return load.store_states(name, books.latest(name))

    snapshots = run_concurrently(
        spark, {name: partial(write_snapshot, name) for name in SOURCE_TABLES}
    )
    snapshot_books = books.with_latest(snapshots)
    tables = stage_warehouse(spark, snapshot_books, load.store_table)
    return_freed_memory(spark)

    def write_summary() -> DataFrame:
        view_dfs = {view: view.over(spark, tables) for view in views.VIEWS}
        return load.lake.replace("summary", summarize(tables | view_dfs))

    rejected_df = facts.lost_rows(snapshot_books, tables[model.CALENDAR])
    audit_results = run_concurrently(
        spark,
        {
            "violations": partial(checks.write_violations, tables, load.lake),
            "lost_rows": partial(load.lake.replace, "lost_rows", rejected_df),
            "summary": write_summary,
        },
    )
    return_freed_memory(spark)
    if strict and not audit_results["violations"].isEmpty():
        raise LoadRefused(audit_results["violations"], load.lake.path("violations"))

    load.publish(database)
    create_views(spark, database)
    return audit_results["summary"]


def warehouse_full_reload(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str = "almacen",
    strict: bool = False,
) -> DataFrame:
    """Rebuild and validate the nine warehouse tables in ``database``, and create the three views.

    To read from another catalog database, pass ``Books.in_database`` as the source. A source
    directory is first registered as the database ``<database>_origen``, so that analysts can query
    the source tables alongside the warehouse.
    """
    lake = Lake.at(spark, target)
    if not isinstance(source, Books):
        source_db = f"{database}_origen"
        create_database(spark, source_db, lake.path("source_database"))
        for name in SOURCE_TABLES:
            attach_table(
                spark,
                source_db,
                name,
                SOURCE_SCHEMAS[name],
                table_path(str(source), name),
            )
        source = Books.in_database(spark, source_db)
    return reload_warehouse(source, lake, database, strict)
