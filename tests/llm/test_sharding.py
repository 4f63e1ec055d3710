from collections import Counter

import pytest
from pyspark.sql import functions as F

from cuadre.llm.corpus import read_table
from cuadre.llm.queries import sharded_documents
from cuadre.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(make_shard_names(7), 1009)
    assert set(Counter(lookup_table).values()) == {144, 145}
    assert lookup_table == build_lookup_table(make_shard_names(7)[::-1], 1009)


def test_removing_a_shard_remaps_few_slots_of_remaining_shards():
    removed_shard, *remaining_shards = make_shard_names(20)
    before = build_lookup_table([removed_shard, *remaining_shards], 65_537)
    after = build_lookup_table(remaining_shards, 65_537)
    assert (
        sum(old not in (new, removed_shard) for old, new in zip(before, after))
        < 0.01 * 65_537
    )


@pytest.mark.parametrize("shards, size", [("ab", 100), ("abc", 2), ("aa", 7), ("", 7)])
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(list(shards), size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    shards = make_shard_names(5)
    assigned_df = assign_shards(spark.range(2000), shards, "id", 101)
    lookup_table = build_lookup_table(shards, 101)
    plan = get_executed_plan(assigned_df)
    assert all(shard == lookup_table[slot] for _, slot, shard in assigned_df.collect())
    assert all(
        300 < count < 500 for _, count in assigned_df.groupBy("shard").count().collect()
    )
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffleQueryStage" not in plan
        and "RDD" not in plan
    )


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    written_df = write_shards(docs_df, str(tmp_path / "shards"), make_shard_names(3))
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert_same_rows(
        collect_sorted_rows(written_df, "doc_id", "text", "pos"),
        [(*r, "mine") for r in make_edge_case_rows()],
    )
    assert len(set(collect_sorted_rows(written_df, "doc_id", "slot", "shard"))) == len(
        dict(make_edge_case_rows())
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), ["only"]).collect()
        == []
    )


def test_query_writes_every_document_exactly_once(spark, sample_books):
    expected = collect_sorted_rows(
        read_table(spark, sample_books, "documents"), "doc_id", F.crc32("text")
    )
    assert (
        collect_sorted_rows(
            sharded_documents(spark, sample_books), "doc_id", "text_crc32"
        )
        == expected
    )
