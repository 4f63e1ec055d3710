"""Job tests on small inputs, with expected results calculated by hand, independently of any SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cuadre.jobs import all_jobs
from tests.support.compare import collect_sorted_rows

COMPANIES = {
    "empresa": [
        {"razonsocial": "Alfa", "nit": 107},
        {"razonsocial": "Beta", "nit": 200},
    ],
    "puntoventa": [{"idempresa": 1}, {"idempresa": 2}],
}
PURCHASE = {
    "idpuntoventa": 1,
    "nitprov": 5,
    "razonsocialprov": "Peña",
    "numfact": 9,
    "fechaprov": "2025-03-10",
    "totalfact": 100,
    "creditofiscal": 13,
}
PAYMENT = {
    "idempresa": 1,
    "nit_contraparte": 5,
    "numfact": 9,
    "tipo_transaccion": "COMPRA",
}
RENAMED_COMPANY_ROWS = [
    {"idempresa": 1, "razonsocial": name, "actividad": day, "updated_at": day}
    for name, day in zip(
        "AABA", ["2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01"]
    )
]


@pytest.fixture
def run(spark, make_books):
    """Return a function that runs a job and collects the requested columns as sorted rows.

    The job's input is the given tables plus two default companies.
    """

    def run_job(job_name, columns, **tables):
        result_df = all_jobs()[job_name](spark, make_books(**(COMPANIES | tables)))
        return collect_sorted_rows(result_df, *columns.split())

    return run_job


def make_row_variants(base_row, *overrides):
    return [base_row | override for override in overrides]


def test_view_purchases(run):
    assert run(
        "view_purchases",
        "fecha nombre_mes empresa_cliente proveedor codigo_cuenta total_factura",
        compra=make_row_variants(
            PURCHASE,
            {"idcuenta": 1},
            {"razonsocialprov": "Peña ", "totalfact": None},
            {"fechaprov": None},
            {"idpuntoventa": 77},
        ),
        compraestandar=[{"nitprov": 5, "razonsocialprov": "PENA"}],
        cuenta=[{"cod": "5.1"}],
    ) == [
        (date(2025, 3, 10), "March", "Alfa", "PENA", "5.1", 100),
        (date(2025, 3, 10), "March", "Alfa", "Peña ", None, None),
    ]


def test_report_purchases_input_vat(run):
    overrides = [
        {"razonsocialprov": "PENA"},
        {"fechaprov": "2025-05-01"},
        {"fechaprov": "2026-01-01"},
    ]
    assert run(
        "report_purchases_input_vat",
        "proveedor anio mes facturas total_compras total_ice credito_fiscal credito_acumulado",
        compra=make_row_variants(PURCHASE, {}, *overrides),
    ) == [
        ("PENA", 2025, 3, 2, 200, 0, 26, 26),
        ("PENA", 2025, 5, 1, 100, 0, 13, 39),
        ("PENA", 2026, 1, 1, 100, 0, 13, 13),
    ]


def test_report_fixed_assets(run):
    # With a 48-month useful life, 11 months of depreciation on 1,000 is 229.17.
    # The 2010 asset is fully depreciated and the undated asset is not depreciated.
    acquisition_dates = ["2025-01-31", "2010-01-01", None, "2026-01-01"]
    assert run(
        "report_fixed_assets",
        "activos valor_total depreciacion_acumulada costo_neto",
        activos=[
            {"idcuenta": 1, "costo": 1000, "fecha_alta": day}
            for day in acquisition_dates
        ],
        cuenta=[{"cod": "1.a"}],
        catalogo=[
            {"lista": "af_cuentas", "codigo": "1.A", "vidautil": years}
            for years in (4.0, 9.0)
        ],
    ) == [(3, 3000, Decimal("1229.17"), Decimal("1770.83"))]


def test_report_staffing(run):
    assert run(
        "report_staffing",
        "area relacion_laboral cargo personas con_salario masa_salarial",
        persona=[{"area": 1, "salario": 30}, {"area": 1}, {"cargo": 1, "salario": 4}],
        catalogo=[{"lista": "af_area", "nombre": "Ventas"}],
    ) == [
        ("Sin Área", "Indefinido", "Sin Cargo", 1, 1, 4),
        ("Ventas", "Indefinido", "Sin Cargo", 2, 1, 30),
    ]


def test_company_history(run):
    columns = "version razonsocial valid_from valid_to"
    assert run("company_history", columns, empresa=RENAMED_COMPANY_ROWS * 2) == [
        (1, "A", datetime(2025, 1, 1), datetime(2025, 3, 1)),
        (2, "B", datetime(2025, 3, 1), datetime(2025, 4, 1)),
        (3, "A", datetime(2025, 4, 1), None),
    ]


def test_purchases_join_buyer_as_of_invoice_date(run):
    invoice_dates = ["2024-12-31", "2025-02-28", "2025-03-01", "2025-09-09"]
    assert run(
        "purchases_with_buyer_of_the_day",
        "idcompra razonsocial",
        empresa=RENAMED_COMPANY_ROWS,
        compra=[PURCHASE | {"fechaprov": day} for day in invoice_dates],
    ) == [(1, None), (2, "A"), (3, "B"), (4, "A")]


def test_declared_vs_invoiced(run):
    declarations = [("Marzo", 7), ("3", 101), ("abril", "101.01"), ("Setiembre", 1)]
    assert run(
        "declared_vs_invoiced",
        "periodo compras_declaradas compras_facturadas status",
        compra=[PURCHASE | {"fechaprov": f"2025-0{month}-10"} for month in (3, 4, 5)],
        seguimiento=[
            {"idempresa": 1, "ano": 2025, "mes": m, "compras": n}
            for m, n in declarations
        ],
    ) == [
        (date(2025, 3, 1), 101, 100, "agrees"),
        (date(2025, 4, 1), Decimal("101.01"), 100, "differs"),
        (date(2025, 5, 1), None, 100, "undeclared"),
    ]


def test_unpaid_tax_aging(run):
    assert run(
        "unpaid_tax_aging",
        "open_count oldest owed_0_3 owed_4_6 owed_7_12 owed_over_12 owed",
        seguimiento=make_row_variants(
            {"idempresa": 1, "ano": 2025, "total": 10},
            {"mes": "12", "pago": 9},
            {"mes": "11", "pago": 8},
            {"mes": "3", "pago": 6},
            {"mes": "2"},
            {"mes": "1", "cancelado": 1},
            {"mes": "4", "ano": 2026},
        ),
    ) == [(4, date(2025, 2, 1), 1, 2, 4, 10, 17)]


def test_duplicate_invoices(run):
    update = {"idcompra": 1, "updated_at": "2025-06-01"}
    assert run(
        "duplicate_invoices",
        "idcompra original_id credit_at_risk same_amount same_company",
        compra=make_row_variants(
            PURCHASE, {}, {"totalfact": 1}, {"idpuntoventa": 2}, {"numfact": 8}, update
        ),
    ) == [(2, 1, 13, False, True), (3, 1, 13, True, False)]


def test_large_invoice_bank_cover(run):
    amounts = {9: 50_000, 8: 60_000, 7: 50_000, 6: "49999.99"}
    assert run(
        "large_invoice_bank_cover",
        "invoice_id payments paid status",
        compra=[
            PURCHASE | {"numfact": n, "totalfact": amount}
            for n, amount in amounts.items()
        ],
        bancarizacion_detalle=make_row_variants(
            PAYMENT | {"monto_percibido": 25_000},
            {},
            {},
            {"numfact": 8},
            {"numfact": 7, "tipo_transaccion": "VENTA"},
        ),
    ) == [(1, 2, 50_000, "covered"), (2, 1, 25_000, "partial"), (3, 0, 0, "unbanked")]


def test_client_invoice_cross_check(run):
    assert run(
        "client_invoice_cross_check",
        "idcompra matches status idventa",
        compra=make_row_variants(
            PURCHASE | {"nitprov": 200},
            {},
            {"totalfact": 1},
            {"numfact": 8},
            {"nitprov": 5},
        ),
        ventaestandar=make_row_variants(
            {"idpuntoventa": 2, "numfact": 9},
            {"importetotal": 99},
            {"importetotal": 100},
            {"idpuntoventa": 1, "numfact": 8},
        ),
    ) == [(1, 2, "confirmed", 2), (2, 2, "amount_differs", 1), (3, 0, "no_sale", None)]


def test_purchase_amount_outliers(run):
    # Q1 and Q3 (the 5th and 15th of 20 amounts) are 5 and 15, so the upper IQR fence is 45.
    purchases = [PURCHASE | {"totalfact": amount} for amount in [*range(1, 19), 45, 46]]
    actual = run(
        "purchase_amount_outliers",
        "totalfact q1 q3 supplier_invoices",
        compra=purchases,
    )
    assert actual == [(46, 5, 15, 20)]


def test_first_digit_test(run):
    # All 50 amounts have leading digit 1, so the chi-square statistic is 50 * (1 / 0.30103 - 1).
    purchases = [PURCHASE] * 50 + make_row_variants(
        PURCHASE, {"totalfact": "0.9"}, {"idpuntoventa": 2}
    )
    actual = run(
        "first_digit_test", "facturas chi_square top_digit suspicious", compra=purchases
    )
    assert actual == [(50, pytest.approx(116.096, abs=0.001), 1, True)]


def test_fact_fiscal_control(run):
    assert run(
        "fact_fiscal_control",
        "id_fecha id_registro_oltp id_empresa total_ventas monto_it estado_registro",
        seguimiento=[{"ano": 2025, "mes": "Mayo", "ventas": 7, "pago": 1}],
        ventaestandar=[
            {"idpuntoventa": 2, "fechacliente": "2025-05-09", "importetotal": 50}
        ]
        * 2,
    ) == [(20250501, 1, 1, 7, 0, "enviado"), (20250509, 2, 2, 100, 3, "aprobado")]


def test_days_to_settle(run):
    # Invoices of 100 and 300 settle after 10 and 30 days, so the amount-weighted mean is 25 days.
    payments = [(9, 60, "03-11"), (9, 40, "03-20"), (8, 300, "04-09"), (7, 99, "12-01")]
    assert run(
        "days_to_settle",
        "kind anio invoices settled mean_days longest_days",
        compra=make_row_variants(
            PURCHASE, {}, {"numfact": 8, "totalfact": 300}, {"numfact": 7}
        ),
        bancarizacion_detalle=[
            PAYMENT | {"numfact": n, "monto_percibido": amount, "fecha": f"2025-{day}"}
            for n, amount, day in payments
        ],
    ) == [("compra", 2025, 2, 400, 25, 30)]


def test_unbacked_payments(run):
    assert run(
        "unbacked_payments",
        "numfact kind payments paid problem",
        compra=make_row_variants(PURCHASE, {}, {"numfact": 8}),
        bancarizacion_detalle=make_row_variants(
            PAYMENT | {"monto_percibido": 60},
            {},
            {"tipo_transaccion": None},
            {"numfact": 8, "tipo_transaccion": None},
            {"numfact": 7},
            {"numfact": 6, "nit_contraparte": None},
            {"numfact": None},
        ),
    ) == [
        (6, "compra", 1, 60, "incomplete_citation"),
        (7, "compra", 1, 60, "no_invoice"),
        (9, "compra", 2, 120, "overpaid"),
    ]


def test_late_filings(run):
    # Filings for a tax ID ending in 7 are due on the 20th of the following month.
    filings = [("1", "2025-02-20 23:00"), ("1", "2025-06-01"), ("12", "2026-01-23")]
    assert run(
        "late_filings",
        "periodo due_on days_late",
        seguimiento=[
            {"idempresa": 1, "ano": 2025, "mes": m, "created_at": ts}
            for m, ts in filings
        ],
    ) == [(date(2025, 12, 1), date(2026, 1, 20), 3)]


def test_topic_partition_health(run):
    send_time_by_offset = {3: "10:00:00", 4: "10:05:00", 7: "10:03:30", 8: "10:06:00"}
    assert run(
        "topic_partition_health",
        "messages first_position last_position missing late most_seconds_late",
        mensajes_compra=[
            {"posicion": n, "enviado": f"2025-06-01 {ts}"}
            for n, ts in send_time_by_offset.items()
        ],
    ) == [(4, 3, 8, 2, 1, 90)]


def test_check_primary_keys_detects_duplicate_key(run):
    accounts = [
        {"idcuenta": 1, "cod": "1"},
        {"idcuenta": 1, "cod": "2"},
        {"idcuenta": 2},
    ]
    actual = run(
        "check_primary_keys", "table_name row_count distinct_keys", cuenta=accounts
    )
    assert len(actual) == 9
    assert [row for row in actual if row[1] != row[2]] == [("d_cuenta_contable", 3, 2)]


def test_report_bank_compliance_by_kind(run):
    assert run(
        "report_bank_compliance_by_kind",
        "kind estado operaciones monto",
        bancarizacion_detalle=[
            {"monto_percibido": 50_000, "tipo_transaccion": transaction_type}
            for transaction_type in ("COMPRA", "compra", "Venta", "venta ", None)
        ],
    ) == [
        ("compra", "unregistered", 2, 100_000),
        ("sin_tipo", "unregistered", 2, 100_000),
        ("venta", "unregistered", 1, 50_000),
    ]


def test_supplier_merge_candidates(run):
    names = {
        1: "Imprenta Sal",
        2: "Imprenta Sol",
        3: "IMPRENTA SOL.",
        4: "Imprenta Solo",
        5: "Sol",
    }
    assert run(
        "supplier_merge_candidates",
        "nitprov candidate_nit candidate_name distance",
        compra=[
            {"nitprov": nit, "razonsocialprov": name} for nit, name in names.items()
        ],
    ) == [
        (1, 2, "imprentasol", 1),
        (2, 1, "imprentasal", 1),
        (3, 1, "imprentasal", 1),
        (4, 2, "imprentasol", 1),
    ]


def test_warehouse_lakehouse_reconcile(run):
    payment_overrides = {
        "fecha": "2025-03-11",
        "nit_entidad_financiera": "7",
        "monto_percibido": 30,
    }
    assert run(
        "warehouse_lakehouse_reconcile",
        "source anio lake_amount fact_amount view_amount lost_amount repeated_amount",
        compra=make_row_variants(PURCHASE, {}, {"nitprov": None}, {"fechaprov": None}),
        bancarizacion_detalle=[PAYMENT | payment_overrides],
        catalogo=[{"lista": "entidad", "nit": "7"}] * 2,
        seguimiento=[{"ano": 2025, "mes": "13", "total": 4}],
    ) == [
        ("bancarizacion_detalle", 2025, 30, 60, 60, 0, 30),
        ("compra", None, 100, 100, 0, 100, 0),
        ("compra", 2025, 200, 100, 100, 100, 0),
        ("seguimiento", 2025, 4, 0, 0, 4, 0),
    ]
