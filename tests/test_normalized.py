"""Run the jobs on the normalized 19-table schema, with mixed-case columns and narrow ID types."""

from datetime import date
from decimal import Decimal

import pytest

from cuadre.plans.lakehouse import gold
from cuadre.plans.lakehouse.refresh import refresh_lakehouse
from cuadre.plans.warehouse.reload import reload_warehouse
from cuadre.sources.normalized import NormalizedBooks
from tests.support.compare import collect_sorted_rows

TABLES = {
    "compra": (
        "idcompra, idPuntoVenta, nitProv, razonSocialProv, fechaProv, idcuenta,"
        " totalFact, totalIce, importexecto, importeNeto, creditoFiscal, descuentos",
        "(1, 1, 5, 'SOL', DATE '2025-07-02', 1, 100.0, 0, 0, 100.0, 13.0, 0)",
    ),
    "compraestandar": ("nitProv, razonSocialProv", "(5, 'Sol'), (6, 'Luna')"),
    "ventaestandar": (
        "idventa, fechaCliente, idPuntoVenta, idresponsable, importeTotal, debitofiscal",
        "(1, DATE '2025-07-03', 1, 2, 10.55, 1.37)",
    ),
    "bancarizacion_detalle": (
        "iddetalle, fecha, idempresa, nit_entidad_financiera, monto_percibido,"
        " tipo_transaccion, forma_pago, excluido",
        "(1, TIMESTAMP_NTZ '2025-07-04 23:00:00', 1, '90', 70.0, 'COMPRA', 'CHEQUE', true)",
    ),
    "seguimiento": (
        "idsgto, ano, mes, idempresa, idresponsable, cancelado,"
        " ventas, compras, iva, it, saldoiva, saldoiue, comision, total, pago",
        "(1, 2025, 'Julio', 1, 2, true, 9, 8, 7, 6, 5, 4, 3, 2, 1)",
    ),
    "control_registros": ("created_at", "(TIMESTAMP_NTZ '2025-07-05 05:06:07')"),
    "empresa": (
        "idempresa, razonSocial, nit, direccionFiscal, actividad, mesCierre",
        "(1, 'Alfa', 10, 'Calle 1', 'Libre', 'Marzo'), (2, 'Beta', 20, NULL, 'Libre', NULL)",
    ),
    "empresaactividad": ("idempresa, idactividad", "(1, 7), (1, 3)"),
    "actividad": ("idActividad, nombre", "(3, 'Minería'), (7, 'Pesca')"),
    "puntoventa": ("idPuntoVenta, idEmpresa", "(1, 1)"),
    "cuenta": ("idcuenta, cod, nombre", "(1, '1.2', 'Equipos')"),
    "af_cuentas": ("codigo, vidautil, pdep", "('1.2', 4.0, 25.0)"),
    "bancarizacion_entidades_financieras": (
        "identidad, nombre, sigla, nit",
        "(3, 'Banco', 'B', '90')",
    ),
    "persona": (
        "idpersona, fullname, paterno, materno, nombre, ci",
        "(2, STRING(NULL), 'Rojas', 'Paz', 'Ana', '5')",
    ),
    "af_personal": (
        "idpersonal, cargo, area, relacionlab, nacionalidad",
        "(2, 3, 3, 3, 9)",
    ),
    "af_cargo": ("idcargo, descripcion", "(3, 'Contadora')"),
    "af_area": ("idarea, descripcion", "(3, 'Impuestos')"),
    "af_laboral": ("idlaboral, laboral", "(3, 'Eventual')"),
    "af_nacionalidades": ("idnac, pais", "(3, 'Perú')"),
}


@pytest.fixture
def books(spark):
    def read_table(name):
        columns, rows = TABLES[name]
        return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})")

    return NormalizedBooks(read_table)


def test_strict_warehouse_reload(spark, books, lake):
    reload_warehouse(books, lake, "normalised", strict=True)

    def collect_table(table, *columns):
        return collect_sorted_rows(spark.table(f"normalised.{table}"), *columns)

    assert collect_table("d_tiempo", "fecha") == [
        (date(2025, 7, day),) for day in range(1, 6)
    ]
    assert collect_table("d_empresa", "actividad_economica") == [
        ("Libre",),
        ("Minería",),
    ]
    assert collect_table("d_proveedor", "razon_social") == [("Luna",), ("SOL",)]
    assert collect_table("d_entidad_financiera") == [(3, "Banco", "B", "90")]
    assert collect_table("d_cuenta_contable") == [(1, "1.2", "Equipos", 4.0, 25.0)]
    assert collect_table("d_personal")[1] == (
        2,
        "Rojas Paz Ana",
        "5",
        "Contadora",
        "Impuestos",
        "Eventual",
        "Boliviano(a)",
    )
    assert collect_table("v_bancarizacion", "banco_entidad", "es_excluido") == [
        ("Banco", 1)
    ]
    assert collect_table("v_control_fiscal", "estado_registro", "monto_it") == [
        ("VALIDO", 0),
        ("aprobado", Decimal("0.3165")),
        ("aprobado", 6),
    ]


def test_lakehouse_refresh(books, lake):
    tables = refresh_lakehouse(books, lake)
    assert collect_sorted_rows(tables["silver/bancarizacion"], "excluido") == [(1,)]
    assert collect_sorted_rows(tables[gold.BY_SUPPLIER]) == [
        (5, "SOL", 100.0, 100.0, 13.0, 1)
    ]
    assert collect_sorted_rows(tables[gold.BY_COMPANY]) == [
        ("Alfa", 2025, "Julio", 9.0, 8.0, 7.0, 6.0, 2.0)
    ]
