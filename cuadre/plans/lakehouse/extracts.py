"""Apply an extract incrementally to the twelve tables written by a full refresh.

The extract's rows are appended to bronze, new or updated records are upserted into silver, and
only the affected gold groups are recomputed. The source is read once, existing bronze rows are
never read, and unaffected tables are not rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.dedup import later_states, upsert_rows
from cuadre.operators.joins import among, lookup, bloom_prefilter, union_by_name
from cuadre.plans.lakehouse import gold, silver
from cuadre.plans.lakehouse.bronze import BRONZE_TABLES, batch_digest, batch_note
from cuadre.plans.lakehouse.refresh import (
    ALL_TABLES,
    refresh_lakehouse,
    compute_table_totals,
)
from cuadre.session import return_freed_memory, run_concurrently
from cuadre.sources.books import Books, Source
from cuadre.sources.files import Folder
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import record_key
from cuadre.sources.scratch import materialize, materialize_measured
from cuadre.sources.staged import StagedChanges, finish_changes

SilverFrames = dict[silver.SilverTable, DataFrame]

# Maps each table path to its (keys added, keys removed) counts.
KeyChanges = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class _MergeResult:
    """A silver table's merged ``rows``, with the ``old`` and ``new`` versions of changed records."""

    rows: DataFrame
    old: DataFrame
    new: DataFrame
    keys_added: int


def apply_extract(books: Books, lake: Lake) -> KeyChanges:
    """Apply an extract to all three layers. Late and replayed extracts are safe."""
    changes = StagedChanges(lake)
    before = {table: lake.read(table.path) for table in silver.SILVER_TABLES}
    tasks = {
        name: partial(_append_to_bronze, books, lake, changes, name)
        for name in BRONZE_TABLES
    }
    batches = run_concurrently(lake.spark, tasks)
    tasks = {
        table: partial(
            _merge_silver, batches[table.source], changes, table, before[table]
        )
        for table in silver.SILVER_TABLES
        if batches[table.source] is not None
    }
    merged = {
        table: result
        for table, result in run_concurrently(lake.spark, tasks).items()
        if result
    }

    update_gold = partial(_update_gold_summary, lake, changes, before, merged)
    gold_key_changes = run_concurrently(
        lake.spark, {name: partial(update_gold, name) for name in gold.SUMMARIES}
    )
    changes.commit()
    return {
        table.path: (result.keys_added, 0) for table, result in merged.items()
    } | gold_key_changes


def _append_to_bronze(
    books: Books, lake: Lake, changes: StagedChanges, name: str
) -> DataFrame | None:
    """Append the batch to bronze unless an identical batch has already been ingested.

    Returns the staged copy in either case, or None if the batch is empty.
    """
    batch = books.raw(name)
    observation = Observation()

    def is_new_batch() -> bool:
        digest = observation.get["digest"]
        return bool(digest) and not Folder(lake.spark, lake.root).has(
            batch_note(name, digest)
        )

    staged = changes.append(
        f"bronze/{name}", batch.observe(observation, batch_digest(batch)), is_new_batch
    )
    digest = observation.get["digest"]
    if is_new_batch():
        changes.note(batch_note(name, digest))
    return staged if digest else None


def _merge_silver(
    offered: DataFrame,
    changes: StagedChanges,
    table: silver.SilverTable,
    stored: DataFrame,
) -> _MergeResult | None:
    """Stage an upsert of the incoming rows into a silver table. Return None if nothing changes."""
    key = record_key(table.source)
    existing = materialize(bloom_prefilter(stored, offered, key), "known-states")
    upserts = later_states(table.clean(offered), existing, key)
    metrics = F.struct(F.count("*"), F.count_if("is_new"))
    upserts, (upsert_count, insert_count) = materialize_measured(
        upserts, "later-states", metrics
    )
    if not upsert_count:
        return None
    old_rows = among(stored, upserts.where(~F.col("is_new")).select(key), key, existing)
    upserts = upserts.drop("is_new")
    merged_rows = changes.replace(
        table.path, upsert_rows(stored, upserts, key, existing)
    )
    return _MergeResult(merged_rows, old_rows, upserts.dropna(subset=key), insert_count)


def _update_gold_summary(
    lake: Lake,
    changes: StagedChanges,
    before: SilverFrames,
    merged: dict[silver.SilverTable, _MergeResult],
    name: str,
) -> tuple[int, int]:
    summary = gold.SUMMARIES[name]
    after = before | {table: result.rows for table, result in merged.items()}
    # The first source is the fact table. Any others are dimensions that it references by ID.
    fact_table, changed_rows = summary.sources[0], []
    for table in (table for table in summary.sources if table in merged):
        old, new = merged[table].old, merged[table].new
        if table is not fact_table:
            changed_ids = new.select(record_key(table.source))
            old, new = (
                among(snapshot[fact_table], changed_ids, changed_ids.columns)
                for snapshot in (before, after)
            )
        changed_rows += [
            summary.rows(before | {fact_table: old}),
            summary.rows(after | {fact_table: new}),
        ]
    if not changed_rows:
        return 0, 0
    affected_groups = union_by_name(changed_rows).select(summary.keys).distinct()
    affected_groups, affected_count = materialize_measured(
        affected_groups, "affected-groups", F.count("*")
    )

    recomputed = summary.totals(
        bloom_prefilter(summary.rows(after), affected_groups, summary.keys)
    )
    recomputed = lookup(
        recomputed, affected_groups, summary.keys, "left_semi", match_nulls=True
    )
    recomputed, recomputed_count = materialize_measured(
        recomputed, "regrouped", F.count("*")
    )

    flagged_groups = affected_groups.withColumn("affected", F.lit(True))
    observation = Observation()
    stored = lookup(lake.read(name), flagged_groups, summary.keys, match_nulls=True)
    stored = stored.observe(observation, F.count("affected").alias("groups"))
    changes.replace(
        name,
        stored.where(F.isnull("affected")).drop("affected").unionByName(recomputed),
    )
    return affected_count - observation.get["groups"], affected_count - recomputed_count


def lakehouse_apply_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Incrementally update the bronze, silver and gold tables from an extract.

    Returns each table's row count and control total, and the number of silver IDs or gold groups
    added and removed. If the lakehouse does not exist yet, it is initialized from the extract.
    """
    books = Books.open(spark, source)
    lake = Lake.at(spark, target, table_format)
    finish_changes(lake)
    is_initialized = all(
        Folder(spark, lake.path(name)).names() for name in gold.SUMMARIES
    )
    if is_initialized:
        key_changes = apply_extract(books, lake)
        tables = run_concurrently(
            spark, {path: partial(lake.read, path) for path in ALL_TABLES}
        )
    else:
        tables = refresh_lakehouse(books, lake)

    def summarize_table(path: str) -> DataFrame:
        counts = (
            key_changes.get(path, (0, 0)) if is_initialized else (F.col("row_count"), 0)
        )
        has_key = F.lit(not path.startswith("bronze"))
        added, removed = (F.when(has_key, count).cast("bigint") for count in counts)
        return compute_table_totals(path, tables[path]).withColumns(
            {"keys_added": added, "keys_removed": removed}
        )

    return_freed_memory(spark)
    return materialize(union_by_name(map(summarize_table, tables)), "lakehouse-totals")
