"""Test that streaming jobs give the same result regardless of batching, restarts and replays."""

import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cuadre.jobs import all_jobs
from cuadre.sources.merged import MergedTable
from cuadre.streaming import ingest, monitoring, payments, purchases, topic
from cuadre.streaming.runner import StreamOptions, from_kafka_records
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.support.tables import write_table

ONE_FILE_PER_BATCH = StreamOptions(batch_bytes=1)
STREAMED_TABLES = ("mensajes_compra", "bancarizacion_detalle")


def append_source_file(books, file_name, rows, table="mensajes_compra"):
    """Atomically add a file to a source table so a running stream never reads a partial file."""
    temp_path = Path(books, f"{file_name}.draft")
    write_table(temp_path, table, rows)
    temp_path.rename(Path(books, f"{table}.parquet", f"{file_name}.parquet"))


def delete_last_commit(target):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(target, "progress").rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "purchase_stream_ingest",
        *(name for name in all_jobs() if name.startswith("stream_")),
    ],
)
def test_result_is_unaffected_by_batching_and_crash_recovery(
    spark, make_books, lake, name
):
    tables = generate_edge_case_tables(seed=11)
    books = make_books(
        **{**tables, **{table: tables[table][::2] for table in STREAMED_TABLES}}
    )
    all_jobs()[name](spark, books, lake.root, ONE_FILE_PER_BATCH)

    delete_last_commit(lake.root)
    for table in STREAMED_TABLES:
        append_source_file(books, "second", tables[table][1::2], table)
    assert_matches_reference_sql(
        all_jobs()[name](spark, books, lake.root, ONE_FILE_PER_BATCH), name, books
    )


def test_follow_mode_runs_until_stopped_and_restart_is_idempotent(
    spark, make_books, lake
):
    books = make_books(mensajes_compra=[{"payload": {"idcompra": 1}}])
    options = StreamOptions(progress=lake.path("elsewhere"), follow=True)

    def wait_for_batch(batch_id):
        commit_path = Path(
            options.progress, ingest.BRONZE_TABLE, "commits", str(batch_id)
        )
        deadline = time.time() + 60
        while not commit_path.exists():
            assert time.time() < deadline
            time.sleep(0.05)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.purchase_stream_ingest, spark, books, lake.root, options
        )
        try:
            wait_for_batch(0)
            append_source_file(
                books, "second", [{"posicion": 2, "payload": {"idcompra": 2}}]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "idcompra") == [(1,), (2,)]
    assert (
        ingest.purchase_stream_ingest(
            spark, books, lake.root, options.drained()
        ).count()
        == 2
    )


def test_totals_recover_from_failure_between_table_commits(
    spark, make_books, lake, monkeypatch
):
    # The first amount is a synthetic data entry error, too large to add and then retract as a
    # double without losing precision.
    books = make_books(
        mensajes_compra=[
            {"payload": {"idcompra": 1, "nitProv": 5, "totalFact": 1e30}},
            {"payload": {"idcompra": 2, "nitProv": 5, "totalFact": 0.1}},
        ]
    )
    purchases.stream_supplier_totals(spark, books, lake.root)
    append_source_file(
        books,
        "second",
        [{"posicion": 3, "payload": {"idcompra": 1, "nitProv": 6, "totalFact": 7}}],
    )
    original_commit = MergedTable.commit

    def commit_totals_only(table, *args):
        if table.name.startswith("silver"):
            raise OSError("the storage is unavailable")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "commit", commit_totals_only)
        purchases.stream_supplier_totals(spark, books, lake.root)
    totals_df = purchases.stream_supplier_totals(spark, books, lake.root)
    assert collect_sorted_rows(totals_df, "nitProv", "total_compras_facturadas") == [
        (5, 0.1),
        (6, 7.0),
    ]


def test_read_only_returns_current_result_without_consuming_input(
    spark, make_books, lake
):
    books = make_books(mensajes_compra=[{"payload": {"idcompra": 1}}])
    read_snapshot = partial(
        purchases.stream_upsert_purchases,
        spark,
        books,
        lake.root,
        StreamOptions(read_only=True),
    )
    assert read_snapshot().count() == 0
    purchases.stream_upsert_purchases(spark, books, lake.root)
    append_source_file(books, "second", [{"posicion": 2, "payload": {"idcompra": 2}}])
    assert collect_sorted_rows(read_snapshot(), "idcompra") == [(1,)]


def test_table_rejects_stream_with_different_checkpoint(spark, make_books, lake):
    books = make_books(mensajes_compra=[{"payload": {"idPuntoVenta": 1}}])
    monitoring.stream_outlet_activity_spells(spark, books, lake.root)
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        monitoring.stream_outlet_activity_spells(
            spark, books, lake.root, StreamOptions(progress=lake.path("fresh"))
        )


def test_invoice_payment_join_spreads_hot_key_across_partitions(spark, lake, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(8000).selectExpr(
        "0L AS particion",
        "id AS posicion",
        "IF(id % 2 = 0, id, NULL) AS iddetalle",
        "5L AS nitProv",
        "1L AS numfact",
        "TIMESTAMP_NTZ '1970-01-01' AS moment",
        "0 AS day",
    )
    events_df = lake.replace("arrivals", df)
    pairs_df = payments.join_invoices_to_payments(events_df, events_df, 60).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [count for _, count in pairs_df.groupBy("task").count().collect()]
    assert (
        sum(partition_sizes) == 4000**2
        and len(partition_sizes) > 12
        and max(partition_sizes) < 4000**2 / 5
    )


def test_decode_keeps_valid_fields_and_nulls_all_fields_of_malformed_json(spark):
    # Synthetic payloads, most of them deliberately corrupted.
    expected = {
        '{"idcompra": 2, "nitProv": "77"}': (2, None, True),
        '{"idcompra": 2.5, "nitProv": 77}': (None, 77, True),
        '{"idcompra": {"idcompra": 1}, "nitprov": 77}': (None, None, True),
        '{"idcompra": 2, "nitProv": 77': (None, None, False),
        '{"idcompra": 2}, "x": 1': (None, None, False),
        '{"idcompra": 2}}': (None, None, False),
        '{"idcompra": 2,}': (None, None, False),
        '{"idcompra": 2}], "x": [1': (None, None, False),
        '{"idcompra": 2}], "closed": true} garbage': (None, None, False),
        '{"idcompra": 2}], "body": [{"idcompra": 3}': (None, None, False),
        '{"idcompra": 2}, {}]}': (None, None, False),
        '{"idcompra": 2, "totalFact": NaN}': (None, None, False),
    }
    messages_df = spark.createDataFrame(
        [(text,) for text in expected], "payload string"
    )
    decoded_df = topic.decode(messages_df, ["idcompra", "nitProv"])
    assert {payload: tuple(rest) for payload, *rest in decoded_df.collect()} == expected
    assert (
        get_executed_plan(decoded_df.where("idcompra > 0 AND nitProv > 0")).count(
            "from_json"
        )
        == 1
    )


def test_reconciliation_counts_duplicates_on_both_sides(spark):
    def make_messages(*ids):
        payloads = [(json.dumps({"idcompra": purchase_id}),) for purchase_id in ids]
        return topic.decode(spark.createDataFrame(payloads, "payload string"))

    report_df = ingest.compare_sent_and_ingested(
        make_messages(1, 1, 2, None), make_messages(1, 3, None, None, None)
    )
    assert collect_sorted_rows(report_df) == [(4, 5, 2, 3, 3, 2, 0.0)]


def test_published_messages_round_trip_through_ingest(spark, awkward_books, lake):
    published_df = topic.purchase_messages_publish(spark, awkward_books, lake.root)
    for *fields, payload in published_df.collect():
        assert json.loads(payload) == dict(zip(topic.FIELD_NAMES, fields))
    assert_matches_reference_sql(
        ingest.purchase_stream_ingest(spark, lake.root),
        "published_fields",
        awkward_books,
    )


def test_kafka_records_are_mapped_to_topic_table_schema(spark):
    records_df = spark.sql(
        "SELECT X'7B7D' AS value, 3 AS partition, 9L AS offset, TIMESTAMP '2025-06-01' AS timestamp"
    )
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (9, 3, datetime(2025, 6, 1), b"{}")
    ]


def test_finds_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(
    spark, make_books
):
    suppliers = [*range(10, 40_000), *[1] * 9000, *[2] * 250, *[3] * 190, *[None] * 500]
    random.Random(1).shuffle(suppliers)
    messages = [
        {"posicion": n, "payload": {"nitProv": nit}} for n, nit in enumerate(suppliers)
    ]
    books = make_books(mensajes_compra=messages[::2])
    append_source_file(books, "second", messages[1::2])
    append_source_file(books, "third", [{"posicion": -1}])

    result = collect_sorted_rows(
        monitoring.approx_frequent_suppliers(spark, books, options=ONE_FILE_PER_BATCH)
    )
    exact_counts = Counter(nit for nit in suppliers if nit is not None)
    assert [(nit, total) for nit, _, total in result] == [
        (1, exact_counts.total()),
        (2, exact_counts.total()),
    ]
    assert all(
        abs(estimate - exact_counts[nit]) <= 0.001 * total
        for nit, estimate, total in result
    )
