"""Test that incremental loads match a full rebuild despite late data, replays and failures."""

from itertools import count

import pytest

from cuadre.cli import main
from cuadre.plans.lakehouse import gold, silver
from cuadre.plans.lakehouse.extracts import lakehouse_apply_extract
from cuadre.plans.lakehouse.refresh import ALL_TABLES, lakehouse_full_refresh
from cuadre.plans.warehouse import loads, model
from cuadre.plans.warehouse.batches import warehouse_apply_batch
from cuadre.plans.warehouse.reload import warehouse_full_reload
from cuadre.sources.files import Folder
from cuadre.sources.schemas import id_column
from cuadre.streaming import ingest
from cuadre.streaming.repair import quarantine_repair
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.support.work import track_input_rows, track_shuffled_rows

TABLES = model.DIMENSIONS + model.FACTS


def inject_failure(patch, target, attr_name, fail_from_call):
    """Patch a function to raise from the given call number onward, simulating a crash."""
    call_counter = count(1)
    original = getattr(target, attr_name)

    def failing_wrapper(*args):
        if next(call_counter) >= fail_from_call:
            raise OSError("stopped")
        return original(*args)

    patch.setattr(target, attr_name, failing_wrapper)


@pytest.fixture
def halves(make_books):
    """Split the edge-case dataset into two batches, each with older and newer record versions."""
    tables = {
        name: [{id_column(name): n} | row for n, row in enumerate(rows, start=1)]
        for name, rows in generate_edge_case_tables(seed=7).items()
    }
    return [
        make_books(**{name: rows[i::2] for name, rows in tables.items()})
        for i in (0, 1)
    ]


def test_extract_retried_after_failure_matches_full_refresh(
    spark, halves, awkward_books, lake, monkeypatch
):
    lakehouse_full_refresh(spark, halves[0], lake.path("live"), "orc", preview_rows=0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure(patch, Folder, "move", 20)
        lakehouse_apply_extract(spark, halves[1], lake.path("live"), "orc")
    for batch in reversed(halves):
        report = lakehouse_apply_extract(spark, batch, lake.path("live"), "orc")
        assert set(collect_sorted_rows(report, "keys_added", "keys_removed")) == {
            (0, 0),
            (None, None),
        }

    lakehouse_full_refresh(
        spark, awkward_books, lake.path("whole"), "orc", preview_rows=0
    )
    for name in ALL_TABLES:
        actual_df, expected_df = (
            spark.read.orc(lake.path(f"{subdir}/{name}"))
            for subdir in ("live", "whole")
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_company_rename_regroups_followups_without_rewriting_them(
    spark, make_books, lake
):
    first_batch = make_books(
        empresa=[{"razonsocial": "Alfa"}],
        seguimiento=[{"idempresa": n, "total": n} for n in (1, 2)],
    )
    second_batch = make_books(
        empresa=[{"razonsocial": "Beta", "updated_at": "2025-02-01"}] * 2
    )
    lakehouse_apply_extract(spark, first_batch, lake.root)
    files_before = lake.read(silver.FOLLOWUPS.path).inputFiles()
    report = lakehouse_apply_extract(spark, second_batch, lake.root).where(
        "keys_added > 0"
    )
    assert collect_sorted_rows(report, "name", "keys_added", "keys_removed") == [
        ("control_por_empresa", 1, 2),
        ("empresa", 1, 0),
    ]
    assert collect_sorted_rows(
        lake.read(gold.BY_COMPANY), "empresa", "monto_total_impuestos"
    ) == [("Beta", 3)]
    assert lake.read(silver.FOLLOWUPS.path).inputFiles() == files_before


def test_batch_with_all_sources_matches_full_reload_after_publish_failure(
    spark, halves, awkward_books, lake, monkeypatch
):
    def collect_warehouse_tables():
        return [
            collect_sorted_rows(spark.table(f"halved.{table.name}")) for table in TABLES
        ]

    warehouse_full_reload(spark, halves[0], lake.root, "halved")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure(patch, loads, "attach_table", 8)
        warehouse_apply_batch(spark, halves[1], lake.root, "halved")
    assert all(collect_warehouse_tables())
    warehouse_apply_batch(spark, halves[1], lake.root, "halved")
    incremental_snapshot = collect_warehouse_tables()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure(patch, loads, "attach_table", 8)
        warehouse_full_reload(spark, awkward_books, lake.root, "halved")
    assert collect_warehouse_tables() == incremental_snapshot
    loads.WarehouseLoad(lake).publish("halved")
    assert collect_warehouse_tables() == incremental_snapshot


def test_fact_updates_and_deletes_are_reflected_in_redefined_views(
    spark, make_books, lake, capsys
):
    purchase = {
        "idpuntoventa": 1,
        "nitprov": 5,
        "razonsocialprov": "Sol",
        "fechaprov": "2026-07-01",
    }
    first_batch = make_books(
        empresa=[{}],
        puntoventa=[{"idempresa": 1}],
        compra=[purchase] * 3,
        seguimiento=[{"ano": 2026, "mes": "7"}],
        ventaestandar=[{"fechacliente": "2026-07-05"}],
    )
    warehouse_apply_batch(spark, first_batch, lake.root, "edited")
    spark.sql("DROP VIEW edited.v_compras_fiscal")
    spark.sql("ALTER VIEW edited.v_control_fiscal AS SELECT 1 AS outdated")
    main(["redefine_views", "--database", "edited"])
    assert "v_control_fiscal|2026|July      |5" in capsys.readouterr().out

    # No purchases remain on 1 July, so the follow-up no longer matches a date dimension row.
    # The daily sales row gets a new ID.
    update = purchase | {"fechaprov": "2026-07-02", "updated_at": "2026-08-01"}
    second_batch = make_books(
        compra=[
            update,
            update | {"nitprov": None},
            update | {"razonsocialprov": "SOL"},
            update,
        ],
        ventaestandar=[{"idventa": 2, "fechacliente": "2026-07-05"}],
    )
    report_columns = ["name", "row_count", "inserted", "deleted", "updated"]
    report = warehouse_apply_batch(spark, second_batch, lake.root, "edited")
    assert collect_sorted_rows(
        report.where("inserted IS NOT NULL"), *report_columns
    ) == [
        ("fact_bancarizacion", 0, 0, 0, 0),
        ("fact_compras", 3, 1, 1, 2),
        ("fact_control_fiscal_ventas", 1, 1, 2, 0),
    ]
    replay_report = warehouse_apply_batch(spark, first_batch, lake.root, "edited")
    assert replay_report.where("inserted + deleted + updated > 0").count() == 0
    new_session_df = spark.newSession().table("edited.v_compras_fiscal")
    assert collect_sorted_rows(new_session_df, "proveedor") == [("SOL",)] * 3


@pytest.fixture
def many_then_few(make_books, configure):
    """Build a 10,000-purchase batch and a two-row upsert batch, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    purchase = {
        "idpuntoventa": 1,
        "nitprov": 5,
        "razonsocialprov": "Sol",
        "fechaprov": "2026-07-01",
        "totalfact": 1,
    }
    update = purchase | {"totalfact": 3, "updated_at": "2026-08-01"}
    return (
        make_books(
            empresa=[{}], puntoventa=[{"idempresa": 1}], compra=[purchase] * 10_000
        ),
        make_books(compra=[update, update | {"idcompra": 10_001}]),
    )


def test_small_batch_does_not_shuffle_existing_warehouse_tables(
    spark, many_then_few, lake
):
    warehouse_apply_batch(spark, many_then_few[0], lake.root, "grown")
    with track_shuffled_rows(spark) as shuffled_row_counts:
        report = warehouse_apply_batch(spark, many_then_few[1], lake.root, "grown")
    report_columns = ["row_count", "amount", "inserted", "deleted", "updated"]
    assert collect_sorted_rows(
        report.where("name = 'fact_compras'"), *report_columns
    ) == [(10_001, 10_005, 1, 0, 1)]
    assert sum(shuffled_row_counts) < 1000


def test_batch_scans_existing_table_once_for_lookup_and_once_for_rewrite(
    spark, many_then_few, lake
):
    warehouse_apply_batch(spark, many_then_few[0], lake.root, "scanned")
    with track_input_rows(spark) as input_row_counts:
        warehouse_apply_batch(spark, many_then_few[1], lake.root, "scanned")
    # Two scans each of the state and fact tables, plus one each for calendar, suppliers and totals.
    assert sum(input_row_counts) // 10_000 == 7


def test_batch_handles_null_ids_duplicate_ids_and_sale_date_change(
    spark, make_books, lake
):
    purchase = {
        "idpuntoventa": 1,
        "nitprov": 5,
        "razonsocialprov": "Sol",
        "totalfact": 1,
    }
    sale = {"idventa": 1, "fechacliente": "2026-07-05", "importetotal": 1}
    first_batch = make_books(
        puntoventa=[{"idempresa": 1}],
        compra=[purchase, purchase | {"nitprov": 6}, purchase | {"idcompra": None}],
        compraestandar=[
            purchase | {"idcompraestandar": 1, "nitprov": n} for n in (7, 8)
        ],
        ventaestandar=[
            sale,
            sale | {"fechacliente": "2026-07-06"},
            sale | {"idventa": 2},
        ],
    )
    update = purchase | {
        "idcompra": 2,
        "razonsocialprov": None,
        "updated_at": "2026-08-01",
    }
    updated_sale = sale | {"fechacliente": "2026-07-07"}
    second_batch = make_books(
        compra=[update, update, purchase | {"idcompra": None, "nitprov": 9}],
        compraestandar=[purchase | {"nitprov": None}],
        ventaestandar=[
            updated_sale,
            updated_sale,
            sale | {"idventa": None, "fechacliente": "2026-07-08"},
        ],
    )
    for batch in (first_batch, second_batch, make_books()):
        warehouse_apply_batch(spark, batch, lake.root, "odd")
    assert collect_sorted_rows(spark.table("odd.d_proveedor"), "nit_proveedor") == [
        (5,),
        (9,),
    ]
    purchase_ids = collect_sorted_rows(
        spark.table("odd.fact_compras"), "id_compra_oltp"
    )
    assert len(purchase_ids) == 2 and set(purchase_ids) == {(1,), (None,)}
    daily_sales = collect_sorted_rows(
        spark.table("odd.fact_control_fiscal_ventas"), "id_fecha", "total_ventas"
    )
    # Both existing rows for sale 1 are updated to the new date.
    assert daily_sales == [(20260705, 1), (20260707, 2)]


def test_small_extract_does_not_shuffle_existing_lakehouse_tables(
    spark, many_then_few, lake
):
    lakehouse_apply_extract(spark, many_then_few[0], lake.root)
    with track_shuffled_rows(spark) as shuffled_row_counts:
        report = lakehouse_apply_extract(spark, many_then_few[1], lake.root)
    purchases_report = report.where("name LIKE 'compras%'")
    assert collect_sorted_rows(
        purchases_report, "layer", "row_count", "amount", "keys_added"
    ) == [
        ("gold", 1, 10_005, 0),
        ("silver", 10_001, 10_005, 1),
    ]
    assert sum(shuffled_row_counts) < 1000


def test_extract_scans_silver_once_for_lookup_and_once_for_rewrite(
    spark, many_then_few, lake
):
    lakehouse_apply_extract(spark, many_then_few[0], lake.root)
    with track_input_rows(spark) as input_row_counts:
        lakehouse_apply_extract(spark, many_then_few[1], lake.root)
    # Besides those two scans, silver is read once for gold, and bronze and silver once for totals.
    assert sum(input_row_counts) // 10_000 == 5


def test_extract_handles_null_ids_duplicate_ids_and_null_group_keys(
    spark, make_books, lake, configure
):
    def apply(**tables):
        report = lakehouse_apply_extract(spark, make_books(**tables), lake.root)
        changed_df = report.where("keys_added + keys_removed > 0 OR name = 'compra'")
        return collect_sorted_rows(
            changed_df, "name", "row_count", "keys_added", "keys_removed"
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    apply(compra=[{"nitprov": 5}, {"nitprov": None}, {"idcompra": None, "nitprov": 5}])
    update = {"idcompra": 2, "nitprov": 6, "updated_at": "2026-08-01"}
    purchases = [update, update, {"idcompra": None, "nitprov": 9}]
    assert apply(compra=purchases, bancarizacion_detalle=[{}]) == [
        ("bancarizacion", 1, 1, 0),
        ("bancarizacion_por_banco", 1, 1, 0),
        ("compra", 6, None, None),
        ("compras", 4, 1, 0),
        ("compras_por_proveedor", 2, 1, 1),
    ]
    assert apply() == [("compra", 6, None, None)]


def test_repaired_messages_are_accepted_exactly_once_and_others_stay_quarantined(
    spark, make_books, lake, monkeypatch
):
    # Synthetic messages, deliberately malformed.
    valid_fields = {
        "idPuntoVenta": 1,
        "nitProv": 5,
        "razonSocialProv": 'q"Sol" \\ ñ',
        "fechaProv": "2025-02-03",
        "totalFact": 1.5,
        "importeNeto": 1e3,
        "creditoFiscal": 0,
    }
    payloads = [
        valid_fields | {"idcompra": 1},
        valid_fields
        | {"IDCOMPRA": "002", "fechaProv": "03/02/2025", "totalFact": "Bs -01.50"},
        valid_fields | {"IDCOMPRA": -3},
        valid_fields | {"IDCOMPRA": 4, "IdCompra": 4},
        valid_fields | {"idcompra": None, "IDCOMPRA": 5},
        valid_fields | {"idcompra": "-6"},
        valid_fields | {"idcompra": "9" * 19},
        valid_fields | {"idcompra": "8", "fechaProv": "30/02/2025"},
        valid_fields | {"idcompra": 9, "totalFact": "1.5 "},
        '{"idcompra": "10"} and more',
    ]
    books = make_books(
        mensajes_compra=[{"payload": payload} for payload in payloads], puntoventa=[{}]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure(patch, Folder, "move", 3)
        quarantine_repair(spark, books, lake.root)
    report = quarantine_repair(spark, books, lake.root)
    assert_matches_reference_sql(report, "quarantine_repair", books)

    accepted_df = lake.read(ingest.ACCEPTED_TABLE)
    assert collect_sorted_rows(
        accepted_df, "idcompra", "razonSocialProv", "fechaProv", "totalFact"
    ) == [
        (purchase_id, valid_fields["razonSocialProv"], "2025-02-03", total)
        for purchase_id, total in [(-3, 1.5), (1, 1.5), (2, -1.5)]
    ]
    quarantined_rows = collect_sorted_rows(
        lake.read(ingest.QUARANTINE_TABLE), "posicion", "verdict", "payload"
    )
    assert [row[1] for row in quarantined_rows] == [
        *["no_id"] * 4,
        "bad_date",
        "no_amount",
        "unreadable",
    ]
    assert quarantined_rows[-1][2] == payloads[-1].encode()
