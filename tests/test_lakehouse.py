from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cuadre.plans.lakehouse import export, gold, incremental, silver
from cuadre.plans.lakehouse.refresh import lakehouse_full_refresh
from cuadre.sources.books import Books
from cuadre.sources.merged import MergedTable
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows


def test_full_refresh_overwrites_existing_data_and_prints_previews(
    spark, awkward_books, lake, capsys
):
    for table_name in ("bronze/compra", "silver/compras", gold.BY_SUPPLIER):
        spark.range(5).toDF("obsolete").write.orc(lake.path(table_name))
    totals_df = lakehouse_full_refresh(
        spark, awkward_books, lake.root, table_format="orc"
    )
    assert_matches_reference_sql(totals_df, "lakehouse_full_refresh", awkward_books)
    for table_name, statement_name in [
        ("silver/compras", "silver_purchases"),
        (gold.BY_SUPPLIER, "gold_purchases_by_supplier"),
        (gold.BY_COMPANY, "gold_control_by_company"),
    ]:
        assert_matches_reference_sql(
            spark.read.orc(lake.path(table_name)), statement_name, awkward_books
        )
    stdout = capsys.readouterr().out
    assert "cantidad_facturas" in stdout and "monto_total_impuestos" in stdout


def test_silver_cleaning_preserves_extra_columns_and_is_idempotent(
    spark, awkward_books
):
    raw_df = (
        Books.open(spark, awkward_books).raw("compra").withColumn("note", F.lit("kept"))
    )
    cleaned_df = silver.PURCHASES.clean(raw_df)
    assert cleaned_df.columns == raw_df.columns
    assert collect_sorted_rows(
        silver.PURCHASES.clean(cleaned_df)
    ) == collect_sorted_rows(cleaned_df)


def test_merging_out_of_order_batches_keeps_latest_records(spark, awkward_books, lake):
    versions_df = Books.open(spark, awkward_books).table("compra")
    for batch_id in (2, 0, 1, 2):
        batch_df = versions_df.where(F.month("updated_at") % 3 == batch_id)
        incremental.merge_purchase_extract(
            spark, Books({"compra": batch_df}.get), lake.root, batch_id
        )
    merged_df = incremental.get_merged_purchases_table(lake).read()
    assert_matches_reference_sql(
        merged_df.drop("first_batch", "updates"), "silver_purchases", awkward_books
    )


def test_incremental_summary_matches_full_rebuild_after_each_run(
    spark, make_books, lake
):
    versions = [
        {"idcompra": 1, "nitprov": 10, "totalfact": 5, "updated_at": "2025-01-01"},
        {"idcompra": 2, "nitprov": None, "totalfact": 7, "updated_at": "2025-01-01"},
        {"idcompra": 1, "nitprov": None, "totalfact": 6, "updated_at": "2025-10-01"},
    ]

    def update_and_verify():
        source_dir = make_books(compra=versions)
        changes = collect_sorted_rows(
            incremental.update_gold_suppliers(spark, source_dir, lake.root),
            "nitprov",
            "change",
        )
        rebuilt_df = incremental.summarize_suppliers(
            Books.open(spark, source_dir).purchases
        )
        assert collect_sorted_rows(
            incremental.get_supplier_summary_table(lake).read()
        ) == collect_sorted_rows(rebuilt_df)
        return changes

    assert update_and_verify() == [(None, "update"), (10, "delete")]
    assert update_and_verify() == []
    versions.append(
        {
            "idcompra": 2,
            "nitprov": 10,
            "updated_at": datetime(2025, 10, 1, microsecond=1),
        }
    )
    assert update_and_verify() == [(None, "update"), (10, "insert")]

    # Late-arriving rows: a new purchase, its correction, and a version that is already stale.
    versions.append(
        {"idcompra": 3, "nitprov": 20, "totalfact": 7, "updated_at": "2025-02-01"}
    )
    assert update_and_verify() == [(20, "insert")]
    versions.append(
        {"idcompra": 3, "nitprov": 30, "totalfact": 7, "updated_at": "2025-03-01"}
    )
    assert update_and_verify() == [(20, "delete"), (30, "insert")]
    versions.append({"idcompra": 3, "nitprov": 40, "updated_at": "2025-02-15"})
    assert update_and_verify() == []


def test_summary_recovers_from_failure_between_table_commits(
    spark, make_books, lake, monkeypatch
):
    def update_summary(supplier_nit, updated_at):
        source_dir = make_books(
            compra=[{"nitprov": supplier_nit, "totalfact": 5, "updated_at": updated_at}]
        )
        incremental.update_gold_suppliers(spark, source_dir, lake.root)

    def commit_summary_only(table, *args, commit=MergedTable.commit, **kwargs):
        if table.name.startswith("silver"):
            raise OSError("the storage is unavailable")
        commit(table, *args, **kwargs)

    update_summary(10, "2025-11-01")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MergedTable, "commit", commit_summary_only)
        update_summary(20, "2025-11-02")
    update_summary(30, "2025-11-03")
    assert collect_sorted_rows(incremental.get_supplier_summary_table(lake).read()) == [
        (30, None, 1, 5)
    ]


def test_export_overwrites_previous_output(spark, make_books, lake):
    export.purchase_book_export(
        spark, make_books(compra=[{"fechaprov": "2024-05-06"}]), lake.root
    )
    export.purchase_book_export(
        spark, make_books(compra=[{"razonsocialprov": 'Añil, "S"'}]), lake.root
    )
    (csv_path,) = Path(lake.path("libro_compras")).rglob("*.csv")
    assert csv_path.parent.name == "period=sin_fecha"
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        "idcompra,idempresa,nitprov,razonsocialprov,numfact,fechaprov,totalfact,creditofiscal",
        '1,,,"Añil, ""S""",,,,',
    ]
