"""Source table schemas, limited to the columns the jobs use. The first column is the ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cuadre.functions.money import FISCAL, MONEY

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "compra": build_schema(
        idcompra=LONG,
        idpuntoventa=LONG,
        nitprov=LONG,
        razonsocialprov=TEXT,
        numfact=LONG,
        fechaprov=DATE,
        idcuenta=LONG,
        totalfact=MONEY,
        totalice=MONEY,
        importexecto=MONEY,
        importeneto=MONEY,
        creditofiscal=MONEY,
        descuentos=MONEY,
        updated_at=TIME,
    ),
    "compraestandar": build_schema(
        idcompraestandar=LONG,
        idpuntoventa=LONG,
        nitprov=LONG,
        razonsocialprov=TEXT,
        numfact=LONG,
        totalfact=MONEY,
    ),
    "ventaestandar": build_schema(
        idventa=LONG,
        fechacliente=DATE,
        idpuntoventa=LONG,
        idresponsable=LONG,
        importetotal=MONEY,
        debitofiscal=MONEY,
        numfact=LONG,
        nitcliente=LONG,
    ),
    "bancarizacion_detalle": build_schema(
        iddetalle=LONG,
        fecha=TIME,
        idempresa=LONG,
        nit_entidad_financiera=TEXT,
        monto_percibido=MONEY,
        tipo_transaccion=TEXT,
        forma_pago=TEXT,
        excluido=INT,
        nit_contraparte=LONG,
        numfact=LONG,
        updated_at=TIME,
    ),
    "seguimiento": build_schema(
        idsgto=LONG,
        ano=INT,
        mes=TEXT,
        idempresa=LONG,
        idresponsable=LONG,
        cancelado=INT,
        ventas=FISCAL,
        compras=FISCAL,
        iva=FISCAL,
        it=FISCAL,
        saldoiva=FISCAL,
        saldoiue=FISCAL,
        comision=FISCAL,
        total=FISCAL,
        pago=FISCAL,
        created_at=TIME,
        updated_at=TIME,
    ),
    "empresa": build_schema(
        idempresa=LONG,
        razonsocial=TEXT,
        nit=LONG,
        direccionfiscal=TEXT,
        actividad=TEXT,
        mescierre=TEXT,
        idactividades=ArrayType(LONG),
        updated_at=TIME,
    ),
    "puntoventa": build_schema(idpuntoventa=LONG, idempresa=LONG),
    "persona": build_schema(
        idpersona=LONG,
        fullname=TEXT,
        paterno=TEXT,
        materno=TEXT,
        nombre=TEXT,
        ci=TEXT,
        cargo=LONG,
        area=LONG,
        relacionlab=LONG,
        nacionalidad=LONG,
        salario=MONEY,
    ),
    "activos": build_schema(
        idactivo=LONG,
        idcuenta=LONG,
        unidad=TEXT,
        estado_fisico=TEXT,
        fecha_alta=DATE,
        costo=MONEY,
    ),
    "extracto_bancario": build_schema(
        idmovimiento=LONG,
        fecha=TIME,
        idempresa=LONG,
        tipo_transaccion=TEXT,
        nit_contraparte=LONG,
        monto_percibido=MONEY,
    ),
    "cuenta": build_schema(idcuenta=LONG, cod=TEXT, nombre=TEXT),
    "catalogo": build_schema(
        idcatalogo=LONG,
        lista=TEXT,
        nombre=TEXT,
        sigla=TEXT,
        nit=TEXT,
        codigo=TEXT,
        vidautil=DOUBLE,
        pdep=DOUBLE,
    ),
    "mensajes_compra": build_schema(
        posicion=LONG, particion=LONG, enviado=TIME, payload=BinaryType()
    ),
}


def id_column(table: str) -> str:
    """Return the name of a source table's ID column."""
    return SOURCE_SCHEMAS[table].names[0]


def record_key(table: str) -> list[str]:
    """Return the primary key columns. IDs in ``catalogo`` may repeat across code lists."""
    return [id_column(table), "lista"] if table == "catalogo" else [id_column(table)]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a source table's declared columns, raising ValueError if any is missing."""
    schema = SOURCE_SCHEMAS[table]
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"source table {table} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )
