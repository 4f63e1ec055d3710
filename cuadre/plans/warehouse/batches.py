"""Incremental warehouse load from a batch of new and updated source rows.

The batch is compared with the source snapshots stored by the last load. A dimension is rebuilt
only if one of its sources changed; for suppliers and facts, only affected rows are recomputed. All
other rows are carried over without a shuffle, and existing rows keep their surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import assumed_month, date_key
from cuadre.functions.text import folded
from cuadre.operators.constraints import Table
from cuadre.operators.dedup import later_states, upsert_rows
from cuadre.operators.joins import (
    among,
    lookup,
    bloom_prefilter,
    not_among,
    union_by_name,
)
from cuadre.plans.warehouse import dimensions, facts, model
from cuadre.plans.warehouse.loads import (
    SOURCE_TABLES,
    WarehouseLoad,
    in_database,
    summarize,
)
from cuadre.plans.warehouse.reload import reload_warehouse
from cuadre.plans.warehouse.staging import DIMENSION_BUILDERS
from cuadre.session import return_freed_memory, run_concurrently
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import record_key
from cuadre.sources.scratch import materialize, materialize_measured

# The source tables that each warehouse table depends on.
_CALENDAR_SOURCES = {"compra", "ventaestandar", "bancarizacion_detalle", "seguimiento"}
_SOURCES_BY_TABLE = {
    model.CALENDAR: _CALENDAR_SOURCES,
    model.COMPANY: {"empresa", "catalogo"},
    model.SUPPLIER: {"compra", "compraestandar"},
    model.ACCOUNT: {"cuenta", "catalogo"},
    model.BANK: {"catalogo"},
    model.STAFF: {"persona", "catalogo"},
    model.PURCHASES: {"compra", "puntoventa"},
    model.BANK_PAYMENTS: {"bancarizacion_detalle", "catalogo"},
    model.FISCAL_CONTROL: _CALENDAR_SOURCES | {"puntoventa", "persona"},
}
_CHANGE_COUNT_COLUMNS = ("inserted", "deleted", "updated")


@dataclass(frozen=True)
class _SourceDelta:
    """The old and new versions of the source records that a batch changes."""

    old: DataFrame
    new: DataFrame


@dataclass(frozen=True)
class _FactDelta:
    """The unaffected, replaced and new fact rows of a batch, and their identifying columns."""

    kept: DataFrame
    old: DataFrame
    new: DataFrame
    identity: list[str]

    def outcomes(self) -> DataFrame:
        """Match old and new rows by key and flag whether each was inserted, deleted or updated."""
        sides = [
            df.select(*self.identity, F.struct(self.new.columns).alias(name))
            for name, df in (("old", self.old), ("new", self.new))
        ]
        paired = (
            union_by_name(sides)
            .groupBy(self.identity)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        )
        return paired.selectExpr("old IS NULL", "new IS NULL", "old <> new").toDF(
            *_CHANGE_COUNT_COLUMNS
        )


class _Batch:
    """Tracks a batch's source changes and applies them to the warehouse tables."""

    def __init__(self, incoming: Books, load: WarehouseLoad):
        self._load = load
        self._before = {table: load.table(table) for table in _SOURCES_BY_TABLE}
        deltas = run_concurrently(
            load.lake.spark,
            {name: partial(self._merge, incoming, name) for name in SOURCE_TABLES},
        )
        self._changes = {name: delta for name, delta in deltas.items() if delta}
        self._books = Books.of_latest(
            {name: load.states(name) for name in SOURCE_TABLES}
        )
        self.sources = set(self._changes)

    def update_dimension(self, table: Table) -> None:
        build = (
            self._suppliers if table == model.SUPPLIER else DIMENSION_BUILDERS[table]
        )
        self._load.store_table(table, build(self._books))

    def update_fact(self, table: Table) -> tuple[int, int, int]:
        deltas = {
            model.PURCHASES: [self._purchases],
            model.BANK_PAYMENTS: [self._payments],
            model.FISCAL_CONTROL: [self._followups, self._sales_days],
        }
        deltas = [compute_delta() for compute_delta in deltas[table]]
        change_flags = union_by_name(delta.outcomes() for delta in deltas)
        counts = change_flags.agg(*map(F.count_if, _CHANGE_COUNT_COLUMNS)).first()
        if any(counts):
            parts = (df for delta in deltas for df in (delta.kept, delta.new))
            self._load.store_table(table, union_by_name(parts))
        return counts

    def _merge(self, incoming: Books, name: str) -> _SourceDelta | None:
        """Upsert incoming rows into a source snapshot. Return the delta, or None if unchanged."""
        stored = self._load.states(name)
        key = record_key(name)
        df = incoming.latest(name)
        df, count = materialize_measured(
            df.dropDuplicates(key), "offered-rows", F.count("*")
        )
        if not count:
            return None
        candidates = materialize(bloom_prefilter(stored, df, key), "known-rows")
        changed = later_states(df, candidates, key).drop("is_new")
        changed, count = materialize_measured(changed, "changed-rows", F.count("*"))
        if not count:
            return None
        self._load.store_states(name, upsert_rows(stored, changed, key, candidates))
        return _SourceDelta(
            among(stored, changed.select(key), key, candidates), changed
        )

    def _citing(self, name: str, **foreign_keys: str) -> DataFrame:
        """Return a source's changed records and those that reference a changed parent record.

        ``foreign_keys`` maps each column to the source it references. The result may contain
        duplicates.
        """
        df = self._books.latest(name)
        affected = [
            among(
                df,
                self._changes[parent].new.select(record_key(parent)).toDF(column),
                column,
            )
            for column, parent in foreign_keys.items()
            if parent in self.sources
        ]
        if name in self.sources:
            affected.append(self._changes[name].new.dropna(subset=record_key(name)))
        return union_by_name(affected) if affected else df.limit(0)

    def _suppliers(self, books: Books) -> DataFrame:
        """Recompute suppliers for the tax ids in the old or new version of a changed invoice.

        Suppliers under any other tax id cannot have been added, removed or renamed.
        """
        stored = self._before[model.SUPPLIER]
        deltas = [
            self._changes[name]
            for name in sorted(_SOURCES_BY_TABLE[model.SUPPLIER] & self.sources)
        ]
        tax_ids = union_by_name(
            df.select("nitprov") for delta in deltas for df in (delta.old, delta.new)
        )
        tax_ids = materialize(tax_ids.distinct(), "reached-tax-ids")
        keys = tax_ids.toDF("nit_proveedor")

        candidates = bloom_prefilter(books.supplier_mentions, tax_ids, "nitprov")
        new = lookup(
            dimensions.deduplicate_suppliers(candidates),
            keys,
            "nit_proveedor",
            "left_semi",
        )
        unaffected, old = _split(stored, keys)
        old = old.withColumn("name_key", folded(F.col("razon_social")))
        new = dimensions.SUPPLIER_KEY.extend(materialize(new, "suppliers"), old, stored)
        return unaffected.union(model.SUPPLIER.coerce(new))

    def _purchases(self) -> _FactDelta:
        affected = self._citing("compra", idpuntoventa="puntoventa")
        if "puntoventa" in self.sources:
            affected = materialize(affected.distinct(), "reached-purchases")
        books = self._books.replacing(purchases=affected)
        new = facts.purchases(books, self._load.table(model.SUPPLIER))
        ids = affected.selectExpr("idcompra AS id_compra_oltp")
        unaffected, old = _split(self._before[model.PURCHASES], ids)
        return _FactDelta(unaffected, old, new, ["id_compra_oltp"])

    def _payments(self) -> _FactDelta:
        if "catalogo" in self.sources:
            affected = self._books.payments
        else:
            affected = self._changes["bancarizacion_detalle"].new
        new = facts.get_loadable_payments(self._books.replacing(payments=affected))
        stored = self._before[model.BANK_PAYMENTS]
        unaffected, old = _split(
            stored, affected.selectExpr("iddetalle AS id_detalle_oltp")
        )
        new = materialize(facts.PAYMENT_KEY.extend(new, old, stored), "new-facts")
        return _FactDelta(unaffected, old, new, list(facts.PAYMENT_KEY.natural_key))

    def _followups(self) -> _FactDelta:
        """Recompute the fact rows of affected follow-ups.

        A follow-up is affected if it or its assignee changed, or if the first day of its month
        was added to or removed from the calendar.
        """
        calendar = self._load.table(model.CALENDAR)
        month_starts = union_by_name([calendar, self._before[model.CALENDAR]]).where(
            F.dayofmonth("fecha") == 1
        )
        changed_months = month_starts.groupBy("anio", "mes").count().where("count = 1")
        changed_months = changed_months.selectExpr("anio AS ano", "mes AS month")
        followups = self._books.followups.withColumn(
            "month", assumed_month(F.col("mes"))
        )
        # Safe to broadcast: at most twelve rows per calendar year, regardless of source size.
        redated = lookup(
            followups, F.broadcast(changed_months), ["ano", "month"], "left_semi"
        ).drop("month")
        changed = self._citing("seguimiento", idresponsable="persona")
        affected = materialize(changed.union(redated).distinct(), "reached-followups")

        new = facts.build_monthly_control_rows(
            self._books.replacing(followups=affected), calendar
        )
        stored = self._before[model.FISCAL_CONTROL].where("id_fact_control >= 0")
        unaffected, old = _split(
            stored, affected.selectExpr("idsgto AS id_registro_oltp")
        )
        new = facts.CONTROL_KEY.extend(new, old, stored)
        return _FactDelta(
            unaffected, old, materialize(new, "new-facts"), ["id_registro_oltp"]
        )

    def _sales_days(self) -> _FactDelta:
        """Re-aggregate the days on which a sale, its company or its assignee changed.

        If a sale's date changed, both its old and new day are recomputed.
        """
        affected = self._citing(
            "ventaestandar", idpuntoventa="puntoventa", idresponsable="persona"
        )
        if "ventaestandar" in self.sources:
            affected = affected.union(self._changes["ventaestandar"].old)
        days = materialize(affected.select("fechacliente").distinct(), "reached-days")
        sales = lookup(self._books.sales, days, "fechacliente", "left_semi")

        new = facts.build_daily_sales_control_rows(self._books.replacing(sales=sales))
        new = materialize(new, "sales-days")
        stored = self._before[model.FISCAL_CONTROL].where("id_fact_control < 0")
        unaffected, old = _split(
            stored, days.select(date_key("fechacliente").alias("id_fecha"))
        )
        old_keys, used_keys = map(facts.with_complemented_key, [old, stored])
        new = facts.with_complemented_key(
            facts.CONTROL_KEY.extend(new, old_keys, used_keys)
        )
        return _FactDelta(
            unaffected, old, materialize(new, "new-facts"), ["id_registro_oltp"]
        )


def _split(stored: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those that match none of the keys and those that match one."""
    candidates = materialize(bloom_prefilter(stored, keys, keys.columns), "old-rows")
    unmatched = not_among(stored, keys, keys.columns, candidates)
    return unmatched, among(stored, keys, keys.columns, candidates)


def apply_batch(
    books: Books, load: WarehouseLoad, database: str
) -> dict[Table, tuple[int, int, int]]:
    """Apply a batch to the last load. Return insert, delete and update counts per affected fact."""
    batch = _Batch(books, load)
    spark = load.lake.spark
    affected = [
        table for table, sources in _SOURCES_BY_TABLE.items() if sources & batch.sources
    ]
    steps = {
        table: partial(batch.update_dimension, table) for table in model.DIMENSIONS
    }
    run_concurrently(
        spark, {table: step for table, step in steps.items() if table in affected}
    )
    return_freed_memory(spark)
    steps = {table: partial(batch.update_fact, table) for table in model.FACTS}
    counts = run_concurrently(
        spark, {table: step for table, step in steps.items() if table in affected}
    )
    load.publish(database)
    return counts


def warehouse_apply_batch(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str = "almacen",
) -> DataFrame:
    """Upsert new and updated source rows into the stored warehouse, without a full reload.

    A row replaces the stored one if its ``updated_at`` is later or, in a table without that
    column, if it differs. Returns each table's row count and total, and the number of fact rows
    inserted, deleted and updated. If no warehouse exists yet, the batch is the initial load.
    """
    books = Books.open(spark, source)
    lake = Lake.at(spark, target)
    load = WarehouseLoad(lake)
    tables = model.DIMENSIONS + model.FACTS
    if load.folders:
        counts = dict.fromkeys(model.FACTS, (0, 0, 0)) | apply_batch(
            books, load, database
        )
        totals = summarize(in_database(spark, database, *tables))
    else:
        summary = reload_warehouse(books, lake, database)
        totals = summary.where(F.col("name").isin([table.name for table in tables]))
        counts = dict.fromkeys(model.FACTS, (F.col("row_count"), 0, 0))
    count_cols = {
        name: F.coalesce(
            *(
                F.when(F.col("name") == t.name, values[i])
                for t, values in counts.items()
            )
        )
        for i, name in enumerate(_CHANGE_COUNT_COLUMNS)
    }
    totals = totals.withColumns(
        {name: count.cast("bigint") for name, count in count_cols.items()}
    )
    return_freed_memory(spark)
    return materialize(totals, "warehouse-totals")
