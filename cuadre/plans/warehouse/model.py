"""Declarations of the nine warehouse tables, which drive their schemas, constraints and DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.functions.money import FISCAL, MONEY
from cuadre.operators.constraints import Field, Table
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, build_schema

# Default foreign keys for fact rows with an unknown company or assignee.
DEFAULT_COMPANY = 1
UNASSIGNED_PERSON = 1

CALENDAR = Table(
    "d_tiempo",
    (
        Field("id_fecha", INT),
        Field("fecha", DATE, required=True),
        Field("anio", INT, required=True),
        Field("mes", INT, required=True),
        Field("nombre_mes", TEXT, required=True, max_length=20),
        Field("trimestre", INT, required=True),
        Field("semana_anio", INT, required=True),
    ),
)
COMPANY = Table(
    "d_empresa",
    (
        Field("id_empresa", LONG),
        Field("razon_social", TEXT, required=True, max_length=200),
        Field("nit", LONG, required=True),
        Field("direccion_fiscal", TEXT, max_length=150),
        Field("actividad_economica", TEXT, max_length=255),
        Field("mes_cierre", TEXT, max_length=45),
    ),
)
SUPPLIER = Table(
    "d_proveedor",
    (
        Field("id_proveedor", LONG),
        Field("nit_proveedor", LONG, required=True),
        Field("razon_social", TEXT, required=True, max_length=200),
    ),
)
ACCOUNT = Table(
    "d_cuenta_contable",
    (
        Field("id_cuenta", LONG),
        Field("codigo_cuenta", TEXT, max_length=30),
        Field("descripcion", TEXT, max_length=250),
        Field("vida_util", DOUBLE, default=0),
        Field("porcentaje_depreciacion", DOUBLE, default=0),
    ),
)
BANK = Table(
    "d_entidad_financiera",
    (
        Field("id_entidad", LONG),
        Field("nombre", TEXT, required=True, max_length=200),
        Field("sigla", TEXT, max_length=20),
        Field("nit", TEXT, max_length=20),
    ),
)
STAFF = Table(
    "d_personal",
    (
        Field("id_personal", LONG),
        Field("nombre_completo", TEXT, required=True, max_length=200),
        Field("ci", TEXT, max_length=45),
        Field("cargo", TEXT, max_length=100),
        Field("area", TEXT, max_length=100),
        Field("relacion_laboral", TEXT, max_length=50),
        Field("nacionalidad", TEXT, max_length=50),
    ),
)
PURCHASES = Table(
    "fact_compras",
    (
        Field("id_fact_compra", LONG),
        Field("id_compra_oltp", LONG, required=True),
        Field("id_fecha", INT, required=True, parent=CALENDAR),
        Field("id_empresa", LONG, required=True, parent=COMPANY),
        Field("id_proveedor", LONG, required=True, parent=SUPPLIER),
        Field("id_cuenta", LONG, parent=ACCOUNT),
        Field("total_factura", MONEY, required=True),
        Field("total_ice", MONEY, default=0),
        Field("importe_exento", MONEY, default=0),
        Field("importe_neto", MONEY, required=True),
        Field("credito_fiscal", MONEY, required=True),
        Field("descuentos", MONEY, default=0),
    ),
)
BANK_PAYMENTS = Table(
    "fact_bancarizacion",
    (
        Field("id_fact_bancarizacion", LONG),
        Field("id_detalle_oltp", LONG, required=True),
        Field("id_fecha", INT, required=True, parent=CALENDAR),
        Field("id_empresa", LONG, required=True, parent=COMPANY),
        Field("id_entidad", LONG, parent=BANK),
        Field("monto_percibido", MONEY, default=0),
        Field("tipo_transaccion", TEXT, max_length=10),
        Field("forma_pago", TEXT, max_length=10),
        Field("es_excluido", INT, default=0),
    ),
)
FISCAL_CONTROL = Table(
    "fact_control_fiscal_ventas",
    (
        Field("id_fact_control", LONG),
        Field("id_registro_oltp", LONG, required=True),
        Field("id_fecha", INT, required=True, parent=CALENDAR),
        Field("id_empresa", LONG, required=True, parent=COMPANY),
        Field("id_personal", LONG, parent=STAFF),
        Field("total_ventas", FISCAL, default=0),
        Field("total_compras", FISCAL, default=0),
        Field("monto_iva", FISCAL, default=0),
        Field("monto_it", FISCAL, default=0),
        Field("saldo_iva", FISCAL, default=0),
        Field("saldo_iue", FISCAL, default=0),
        Field("monto_comision", FISCAL, default=0),
        Field("monto_total", FISCAL, default=0),
        Field("estado_registro", TEXT, max_length=50),
    ),
)

DIMENSIONS = (CALENDAR, COMPANY, SUPPLIER, ACCOUNT, BANK, STAFF)
FACTS = (PURCHASES, BANK_PAYMENTS, FISCAL_CONTROL)

Tables = dict[Table, DataFrame]


def partition_columns(table: Table) -> list[str]:
    """Return a table's partition columns.

    Fact tables are partitioned by year, so a single-year report reads only one partition.
    """
    return ["anio"] if table in FACTS else []


def stored_schema(table: Table) -> StructType:
    """Return a table's storage schema: its declared columns, then any partition column."""
    partition_fields = dict.fromkeys(partition_columns(table), INT)
    return build_schema(
        **{field.name: field.kind for field in table.fields}, **partition_fields
    )


def with_year_partition(fact_df: DataFrame) -> DataFrame:
    """Add the ``anio`` partition column, derived from the date key."""
    return fact_df.withColumn("anio", F.floor(F.col("id_fecha") / 10000).cast(INT))


def store(lake: Lake, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a warehouse table in the lake and return it, including any partition column."""
    output_df = with_year_partition(rows) if table in FACTS else rows
    return lake.replace(table.name, output_df, partition_columns(table))
