"""Worked examples of the tax, report and audit rules."""

from datetime import date
from decimal import Decimal
from itertools import combinations

from cuadre.plans.audit import amounts, bank_cover, invoices
from cuadre.plans.network import suppliers, trade
from cuadre.plans.reports import assets
from cuadre.plans.tax import compliance, vat
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows

OUTLET = {"puntoventa": [{"idempresa": 1}]}


def test_unused_vat_credit_carries_forward_across_inactive_months(spark, make_books):
    output_vat_by_date = {"2025-01-05": 10, "2025-06-05": 30, "2025-07-05": 50}
    books = make_books(
        ventaestandar=[
            {"idpuntoventa": 1, "fechacliente": day, "debitofiscal": tax}
            for day, tax in output_vat_by_date.items()
        ],
        compra=[{"idpuntoventa": 1, "fechaprov": "2025-02-10", "creditofiscal": 45}],
        **OUTLET,
    )
    settlements = collect_sorted_rows(
        vat.vat_monthly_settlement(spark, books), "periodo", "iva_a_pagar", "saldo"
    )
    assert [row[1:] for row in settlements] == [(10, 0), (0, 45), (0, 15), (35, 0)]


def test_purchase_redated_after_filing_changes_closed_period(spark, make_books):
    purchase = {"idcompra": 1, "idpuntoventa": 1, "creditofiscal": 13}
    books = make_books(
        compra=[
            {**purchase, "fechaprov": "2025-01-20", "updated_at": "2025-02-10"},
            {**purchase, "fechaprov": "2025-03-20", "updated_at": "2025-04-01"},
        ],
        seguimiento=[
            {"idempresa": 1, "ano": 2025, "mes": "01", "created_at": "2025-02-10"}
        ],
        **OUTLET,
    )
    changes_df = vat.closed_period_changes(spark, books)
    assert collect_sorted_rows(changes_df, "credit_then", "credit_now") == [(13, 0)]


def test_missing_months_are_grouped_into_consecutive_ranges(spark, make_books):
    filings = [
        (2024, "Diciembre"),
        (2025, "3"),
        (2025, "Marzo"),
        (2025, "11"),
        (2026, "Enero"),
    ]
    books = make_books(
        seguimiento=[{"idempresa": 1, "ano": y, "mes": m} for y, m in filings]
    )
    assert collect_sorted_rows(compliance.missing_followup_runs(spark, books)) == [
        (1, date(2025, 1, 1), date(2025, 2, 1), 2, False),
        (1, date(2025, 4, 1), date(2025, 10, 1), 7, False),
        (1, date(2025, 12, 1), date(2025, 12, 1), 1, True),
    ]


def test_depreciation_starts_month_after_acquisition_and_sums_to_cost(
    spark, make_books
):
    books = make_books(
        activos=[{"idcuenta": 1, "fecha_alta": "2024-12-31", "costo": 100}],
        cuenta=[{"cod": "1.a"}],
        catalogo=[{"lista": "af_cuentas", "codigo": "1.A", "vidautil": 3.0}],
    )
    schedule = collect_sorted_rows(
        assets.depreciation_schedule(spark, books), "anio", "depreciacion"
    )
    assert schedule == [
        (2025, Decimal("33.33")),
        (2026, Decimal("33.34")),
        (2027, Decimal("33.33")),
    ]


def test_split_purchase_alerts_use_seven_day_window(spark, make_books):
    split_purchase = {"idpuntoventa": 1, "nitprov": 5, "totalfact": 25000}
    days = ["2025-03-01", "2025-03-07", "2025-03-14"]
    books = make_books(
        compra=[{**split_purchase, "fechaprov": day} for day in days], **OUTLET
    )
    assert collect_sorted_rows(
        bank_cover.split_purchase_alerts(spark, books), "fecha"
    ) == [(date(2025, 3, 7),)]


def test_audit_sample_selects_purchase_where_running_total_reaches_sampling_point(
    spark, make_books
):
    interval = Decimal("9000000000000.00")
    totals = [interval - Decimal("0.01"), "0.01", "0.01", interval * 2]
    books = make_books(compra=[{"totalfact": total} for total in totals])
    sample_df = amounts.audit_sample_by_amount(spark, books, interval)
    assert collect_sorted_rows(sample_df, "idcompra", "hits") == [(2, 1), (4, 2)]


def test_detects_invoice_number_gaps_up_to_max_bigint(spark, make_books):
    max_bigint = 2**63 - 1
    books = make_books(
        ventaestandar=[
            {"idpuntoventa": 1, "numfact": n} for n in (1, 2, max_bigint, max_bigint)
        ]
    )
    assert collect_sorted_rows(invoices.sales_number_gaps(spark, books)) == [
        (1, "gap", 3, max_bigint - 1, max_bigint - 3),
        (1, "reused", max_bigint, max_bigint, 2),
    ]


def test_matches_all_supplier_pairs_sharing_a_frequent_name(spark, make_books):
    books = make_books(
        compra=[{"nitprov": n, "razonsocialprov": "Sin Nombre"} for n in range(300)]
    )
    pairs = collect_sorted_rows(
        suppliers.supplier_name_near_matches(spark, books), "nit_a", "nit_b"
    )
    assert pairs == list(combinations(range(300), 2))


def test_invoicing_rings_and_non_filer_exposure_handle_shared_tax_ids(
    spark, make_books
):
    tax_ids = {1: 10, 2: 10, 3: 30, 4: 40, 5: 40, 6: 60, 7: None}
    purchase_edges = [(1, 10), (2, 10), (3, 30), (4, 60), (6, 40), (7, 60)]
    books = make_books(
        empresa=[{"nit": nit} for nit in tax_ids.values()],
        puntoventa=[{"idempresa": company} for company in tax_ids],
        compra=[
            {"idpuntoventa": c, "nitprov": nit, "fechaprov": "2025-05-05"}
            for c, nit in purchase_edges
        ],
        seguimiento=[{"idempresa": company, "ano": 2025} for company in (1, 2, 4, 6)],
    )
    rings_df = trade.circular_invoicing_rings(spark, books)
    assert collect_sorted_rows(rings_df) == [
        (1, 1, 2, 1),
        (2, 1, 2, 1),
        (4, 4, 2, 1),
        (6, 4, 2, 1),
    ]
    assert_matches_reference_sql(rings_df, "circular_invoicing_rings", books)
    exposure_df = trade.non_filer_exposure(spark, books)
    assert collect_sorted_rows(exposure_df) == [
        (4, 2, 5),
        (5, 0, 5),
        (6, 1, 5),
        (7, 2, 5),
    ]
    assert_matches_reference_sql(exposure_df, "non_filer_exposure", books)
