"""Tests for warehouse rules on hand-written rows and for how reloads affect existing tables."""

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from cuadre.plans.warehouse import checks, dimensions, facts, incremental, model, views
from cuadre.plans.warehouse.reload import LoadRefused, warehouse_full_reload
from cuadre.plans.warehouse.staging import stage_warehouse
from cuadre.sources.books import Books
from tests.support.compare import (
    assert_matches_reference_sql,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.support.work import track_input_rows

PURCHASE = {
    "idpuntoventa": 1,
    "nitprov": 5,
    "razonsocialprov": "Sol",
    "fechaprov": "2026-07-01",
    "totalfact": 100,
    "importeneto": 100,
    "creditofiscal": 13,
}
COMPANY = {
    "empresa": [{"razonsocial": "Alfa", "nit": 1}],
    "puntoventa": [{"idempresa": 1}],
}


def test_dim_calendar_uses_iso_week_with_calendar_year(spark, make_books):
    calendar_df = dimensions.dim_calendar(
        spark, make_books(compra=[{"fechaprov": "2021-01-01"}])
    )
    assert collect_sorted_rows(calendar_df) == [
        (20210101, date(2021, 1, 1), 2021, 1, "January", 1, 53)
    ]


def test_dim_calendar_is_written_sorted_by_key(spark, awkward_books, lake):
    dimensions.dim_calendar(spark, awkward_books, lake.root)
    keys = pq.read_table(lake.path("d_tiempo"))["id_fecha"].to_pylist()
    assert len(keys) > 100 and keys == sorted(keys)


def test_numeric_month_requires_month_start_date_from_another_source(spark, make_books):
    followups = [{"ano": 2026, "mes": "7"}, {"ano": 2026, "mes": "Setiembre"}]
    followup_only_books = make_books(seguimiento=followups)
    assert collect_sorted_rows(
        facts.fact_fiscal_monthly(spark, followup_only_books), "id_fecha"
    ) == [(20260101,)]
    assert collect_sorted_rows(
        facts.warehouse_lost_rows(spark, followup_only_books), "reason"
    ) == [("not_in_calendar",)]

    books_with_purchase = make_books(seguimiento=followups, compra=[PURCHASE])
    assert (
        facts.fact_fiscal_monthly(spark, books_with_purchase)
        .where("id_fecha = 20260701")
        .count()
        == 1
    )


def test_building_fact_fiscal_monthly_plan_triggers_no_spark_jobs(spark, make_books):
    books = make_books(
        seguimiento=[{"ano": 2026, "mes": "7"}],
        ventaestandar=[{"fechacliente": "2026-07-01"}],
    )
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    monthly_df = facts.fact_fiscal_monthly(spark, books)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert collect_sorted_rows(monthly_df, "id_fecha") == [(20260701,)]


def test_fact_keys_are_unique_with_extreme_ids_and_many_bank_matches(spark, make_books):
    ids = [1, 2**54 + 1, 1 - 2**63, 2**63 - 1, -1]
    books = make_books(
        bancarizacion_detalle=[
            {"iddetalle": n, "nit_entidad_financiera": "7"} for n in ids
        ],
        catalogo=[{"lista": "entidad", "nit": "7"}] * 1030,
        seguimiento=[{"idsgto": n, "ano": 2026, "mes": "Julio"} for n in ids],
        ventaestandar=[
            {"idventa": n, "fechacliente": f"2026-07-1{d}"} for d, n in enumerate(ids)
        ],
    )
    payment_keys_df = facts.fact_bank_payments(spark, books).select(
        "id_fact_bancarizacion"
    )
    assert payment_keys_df.distinct().count() == 5 * 1030
    control_keys_df = facts.fact_fiscal_control(spark, books).select("id_fact_control")
    assert control_keys_df.distinct().count() == 10


def test_only_latest_payment_version_provides_month_start_date(spark, make_books):
    books = make_books(
        seguimiento=[{"ano": 2026, "mes": "7"}, {"ano": 2026, "mes": "8"}],
        bancarizacion_detalle=[
            {
                "iddetalle": 1,
                "fecha": "2026-07-01 10:00:00",
                "updated_at": "2026-07-02",
            },
            {
                "iddetalle": 1,
                "fecha": "2026-08-01 10:00:00",
                "updated_at": "2026-08-02",
            },
        ],
    )
    assert collect_sorted_rows(facts.fact_fiscal_monthly(spark, books), "id_fecha") == [
        (20260801,)
    ]


def test_dim_staff_prefers_source_row_over_placeholder_with_same_id(spark, make_books):
    staff_df = dimensions.dim_staff(
        spark, make_books(persona=[{"idpersona": 1, "fullname": "Ana"}])
    )
    assert collect_sorted_rows(staff_df, "id_personal", "nombre_completo") == [
        (1, "Ana")
    ]


def test_unknown_company_sales_are_aggregated_separately_from_default_company(
    spark, make_books
):
    sale = {"fechacliente": "2026-07-01", "importetotal": "10.55"}
    books = make_books(ventaestandar=[{**sale, "idpuntoventa": 1}, sale], **COMPANY)
    daily_sales_df = facts.fact_fiscal_daily_sales(spark, books)
    assert (
        collect_sorted_rows(daily_sales_df, "id_empresa", "monto_it")
        == [(1, Decimal("0.31650"))] * 2
    )


def test_fiscal_view_computes_purchases_from_invoices_only(spark, make_books):
    declaration = {"ano": 2026, "mes": "Julio", "compras": 500, "total": 7}
    views.view_fiscal_control(
        spark, make_books(seguimiento=[declaration], compra=[PURCHASE], **COMPANY)
    )
    view_rows = collect_sorted_rows(
        spark.table("v_control_fiscal"), "total_compras", "total_impuestos_apagar"
    )
    assert view_rows == [(0, 7), (100, 100)]


def test_fact_purchases_references_correct_supplier_keys(spark, awkward_books):
    suppliers_df = dimensions.dim_supplier(spark, awkward_books)
    assert_matches_reference_sql(
        suppliers_df.drop("id_proveedor"), "suppliers_without_key", awkward_books
    )
    joined_df = facts.fact_purchases(spark, awkward_books).join(
        suppliers_df, "id_proveedor"
    )
    assert_matches_reference_sql(
        joined_df.drop("id_proveedor"), "purchase_facts_with_supplier", awkward_books
    )


def test_checks_write_invalid_rows(spark, make_books, lake):
    books = make_books(
        compra=[PURCHASE, {**PURCHASE, "idcuenta": 77, "totalfact": None}], **COMPANY
    )
    checks.check_foreign_keys(spark, books, lake.root)
    checks.check_required_and_lengths(spark, books, lake.root)
    for table, column in [
        ("orphan_rows", "id_cuenta"),
        ("offending_rows", "total_factura"),
    ]:
        (violation,) = lake.read(table).collect()
        assert violation["column_name"] == column
        assert json.loads(violation["record"])["id_compra_oltp"] == 2


def test_single_fact_scan_finds_invalid_values_and_all_orphans(spark, make_books, lake):
    valid_row = {**PURCHASE, "idcuenta": 1}
    invalid_row = {**PURCHASE, "idpuntoventa": 2, "idcuenta": 77, "totalfact": None}
    books = make_books(
        compra=[
            invalid_row,
            {**invalid_row, "idcompra": None, "idcuenta": None},
            *[valid_row] * 10_000,
        ],
        cuenta=[{}],
        empresa=COMPANY["empresa"],
        puntoventa=[{"idempresa": 1}, *[{"idpuntoventa": 2, "idempresa": 9}] * 2],
    )
    tables = stage_warehouse(
        spark, Books.open(spark, books), partial(model.store, lake)
    )
    with track_input_rows(spark) as input_row_counts:
        violations_df = checks.write_violations(tables, lake)

    assert collect_sorted_rows(
        lake.read("violations").groupBy("check", "column_name", "problem").count()
    ) == [
        ("keys", "id_fact_compra", "repeated", 2),
        ("orphans", "id_cuenta", "orphan", 2),
        ("orphans", "id_empresa", "orphan", 4),
        ("values", "id_compra_oltp", "missing", 2),
        ("values", "id_fact_compra", "missing", 2),
        ("values", "total_factura", "missing", 4),
    ]
    for (record,) in collect_sorted_rows(
        violations_df.where("problem != 'repeated'"), "record"
    ):
        assert set(json.loads(record)) <= set(tables[model.PURCHASES].columns)
    # The other two scans count the fact table's primary keys and foreign keys.
    assert sum(input_row_counts) // 10_000 == 3


def test_invalid_data_aborts_strict_reload_but_lenient_reload_overwrites_tables(
    spark, make_books, lake
):
    valid_books = make_books(
        compra=[PURCHASE, {**PURCHASE, "nitprov": None}], **COMPANY
    )
    invalid_books = make_books(
        compra=[PURCHASE, {**PURCHASE, "fechaprov": None}], **COMPANY
    )

    def collect_fact_tables():
        return {
            table: collect_sorted_rows(spark.table(f"kept.{table.name}"))
            for table in model.FACTS
        }

    warehouse_full_reload(spark, valid_books, lake.root, "kept", strict=True)
    initial_facts = collect_fact_tables()
    assert collect_sorted_rows(lake.read("load-*/lost_rows"), "reason") == [
        ("no_supplier",)
    ]
    single_year_df = spark.table("kept.v_compras_fiscal").where("anio = 2026")
    assert "PartitionFilters: [isnotnull(anio" in get_executed_plan(single_year_df)

    with pytest.raises(LoadRefused, match="fact_compras.id_fecha missing: 1"):
        warehouse_full_reload(spark, invalid_books, lake.root, "kept", strict=True)
    assert collect_fact_tables() == initial_facts

    warehouse_full_reload(
        spark, Books.in_database(spark, "kept_origen"), lake.root, "kept"
    )
    assert len(spark.catalog.listTables("kept", "d_*|fact_*")) == 9
    unchanged_row, null_date_row = collect_fact_tables()[model.PURCHASES]
    assert [unchanged_row] == initial_facts[model.PURCHASES] and null_date_row[
        2
    ] is None


def test_incremental_calendar_load_inserts_only_new_dates(spark, lake):
    def load_dates(load_number, *days):
        dates_df = spark.createDataFrame([(day,) for day in days], "day string")
        return collect_sorted_rows(
            incremental.insert_new_dates(lake, dates_df, load_number),
            "id_fecha",
            "load_number",
        )

    assert load_dates(1, "2025-01-02 10:00:00", "2025-01-02", None) == [(20250102, 1)]
    assert load_dates(2, "2025-01-01", "2025-01-02") == [(20250101, 2), (20250102, 1)]
    assert load_dates(3, "2025-01-01") == [(20250101, 2), (20250102, 1)]


def test_incremental_supplier_load_preserves_surrogate_keys(spark, lake):
    def load_suppliers(load_number, *suppliers):
        table = incremental.open_supplier_dimension(lake)
        invoices_df = spark.createDataFrame(
            suppliers, "nitprov bigint, razonsocialprov string"
        )
        incremental.insert_new_suppliers(table, invoices_df, load_number)
        return collect_sorted_rows(table.read())

    assert load_suppliers(1, (9, "José")) == [(1, 9, "José", 1)]
    second_load_rows = load_suppliers(2, (9, "JOSE"), (3, "Sol"), (None, "Sol"))
    assert second_load_rows == [(1, 9, "José", 1), (2, 3, "Sol", 2)]
    assert load_suppliers(3, (3, "Sol")) == second_load_rows


def test_late_arriving_supplier_is_inserted_in_second_load(spark, make_books, lake):
    rows = [
        {**PURCHASE, "nitprov": n, "updated_at": f"202{4 + n % 2}-06-01"}
        for n in range(3)
    ]
    incremental.supplier_keys_extend(spark, make_books(compra=rows[:2]), lake.root)
    suppliers_df = incremental.supplier_keys_extend(
        spark, make_books(compra=rows), lake.root
    )
    assert collect_sorted_rows(suppliers_df) == [
        (1, 0, "Sol", 1),
        (2, 1, "Sol", 2),
        (3, 2, "Sol", 2),
    ]
