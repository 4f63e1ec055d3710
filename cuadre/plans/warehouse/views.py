"""The three reporting views.

Each view has one SQL definition, used both for the persistent view in the warehouse database and
for a temporary view over the source tables. A fact's date is derived from its date key and its
year is the partition column, so no view joins the date dimension and a filter on ``anio`` prunes
partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.plans.warehouse import dimensions, facts, model
from cuadre.session import run_concurrently
from cuadre.sources.books import Books, Source
from cuadre.sources.catalog import quote_qualified_name
from cuadre.sources.scratch import materialize

_DATE_COLUMNS_SQL = """
    make_date(f.anio, f.id_fecha DIV 100 % 100, f.id_fecha % 100) AS fecha,
    f.anio,
    elt(CAST(f.id_fecha DIV 100 % 100 AS INT),
        'January', 'February', 'March', 'April', 'May', 'June',
        'July', 'August', 'September', 'October', 'November', 'December') AS nombre_mes
"""


@dataclass(frozen=True)
class View:
    """A named SQL query with ``{table}`` placeholders for warehouse tables."""

    name: str
    query: str

    def over(self, spark: SparkSession, tables: model.Tables) -> DataFrame:
        """Return the view's query as a DataFrame over the given tables."""
        return spark.sql(self.query, **{table.name: df for table, df in tables.items()})

    def create_in_session(self, df: DataFrame) -> DataFrame:
        """Create or replace the temporary view from a DataFrame returned by ``over``."""
        df.createOrReplaceTempView(self.name)
        return df.sparkSession.table(self.name)

    def create_in_database(self, spark: SparkSession, database: str) -> None:
        """Create or replace the persistent view in a database, over that database's tables."""
        table_names = {
            table.name: quote_qualified_name(database, table.name)
            for table in model.DIMENSIONS + model.FACTS
        }
        view_name = quote_qualified_name(database, self.name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {self.query.format(**table_names)}"
        )


PURCHASES_VIEW = View(
    "v_compras_fiscal",
    f"""
    SELECT f.id_fact_compra, {_DATE_COLUMNS_SQL},
           company.razon_social AS empresa_cliente,
           supplier.nit_proveedor, supplier.razon_social AS proveedor,
           account.codigo_cuenta, account.descripcion AS cuenta_contable,
           f.total_factura, f.importe_neto, f.credito_fiscal, f.descuentos
    FROM {{fact_compras}} f
    JOIN {{d_empresa}} company USING (id_empresa)
    JOIN {{d_proveedor}} supplier USING (id_proveedor)
    LEFT JOIN {{d_cuenta_contable}} account USING (id_cuenta)
    WHERE f.id_fecha IS NOT NULL
    """,
)

BANK_PAYMENTS_VIEW = View(
    "v_bancarizacion",
    f"""
    SELECT f.id_fact_bancarizacion, {_DATE_COLUMNS_SQL},
           company.razon_social AS empresa,
           coalesce(bank.nombre, 'Sin Banco Registrado') AS banco_entidad,
           coalesce(bank.sigla, 'S/B') AS sigla_banco,
           f.monto_percibido, f.tipo_transaccion, f.forma_pago, f.es_excluido
    FROM {{fact_bancarizacion}} f
    JOIN {{d_empresa}} company USING (id_empresa)
    LEFT JOIN {{d_entidad_financiera}} bank USING (id_entidad)
    WHERE f.id_fecha IS NOT NULL
    """,
)

_CONTROL_AMOUNTS_SQL = ", ".join(
    f"CAST(f.{column} AS DECIMAL(21, 5)) AS {column}"
    for column in (
        "total_ventas",
        "total_compras",
        "monto_iva",
        "monto_it",
        "saldo_iva",
        "saldo_iue",
        "monto_comision",
        "total_impuestos_apagar",
    )
)

# Caveats: purchases come from invoices only, never from declared amounts; monto_iva holds both
# input and output VAT; for invoices, total_impuestos_apagar is the gross amount; and a sale can
# be counted in both its daily total and its monthly follow-up. id_transaccion is unique within
# purchase rows and within non-purchase rows, but not across the two.
FISCAL_CONTROL_VIEW = View(
    "v_control_fiscal",
    f"""
    WITH entries AS (
        SELECT id_fact_control AS id_transaccion, id_fecha, anio, id_empresa,
               nombre_completo, estado_registro,
               0 AS total_compras, monto_iva, monto_total AS total_impuestos_apagar,
               total_ventas, monto_it, saldo_iva, saldo_iue, monto_comision
        FROM {{fact_control_fiscal_ventas}} LEFT JOIN {{d_personal}} USING (id_personal)
        UNION ALL
        SELECT id_fact_compra, id_fecha, anio, id_empresa,
               NULL, 'VALIDO',
               total_factura, credito_fiscal, total_factura,
               0, 0, 0, 0, 0
        FROM {{fact_compras}}
    )
    SELECT f.id_transaccion, {_DATE_COLUMNS_SQL},
           company.razon_social AS empresa,
           coalesce(company.actividad_economica, 'General') AS actividad_economica,
           coalesce(f.nombre_completo, 'Sin Asignar') AS responsable,
           {_CONTROL_AMOUNTS_SQL}, f.estado_registro
    FROM entries f LEFT JOIN {{d_empresa}} company USING (id_empresa)
    """,
)

VIEWS = (PURCHASES_VIEW, BANK_PAYMENTS_VIEW, FISCAL_CONTROL_VIEW)


def _stored(spark: SparkSession, tables: model.Tables) -> model.Tables:
    """Materialize tables that grow with the source data, so joins use accurate size statistics.

    Spark can then broadcast a small dimension, or split skewed partitions when joining a large one.
    """
    return run_concurrently(
        spark,
        {table: partial(materialize, df, table.name) for table, df in tables.items()},
    )


def build_fiscal_control_view_rows(spark: SparkSession, books: Books) -> DataFrame:
    """Build the fiscal control view's rows directly from the source tables."""
    control_df = facts.fiscal_control(books, dimensions.get_month_start_dates(books))
    tables = _stored(spark, {model.COMPANY: dimensions.companies(books)}) | {
        model.STAFF: dimensions.get_staff_names(books),
        model.FISCAL_CONTROL: model.with_year_partition(control_df),
        model.PURCHASES: model.with_year_partition(facts.get_loadable_purchases(books)),
    }
    return FISCAL_CONTROL_VIEW.over(spark, tables)


def build_purchase_view_rows(spark: SparkSession, books: Books) -> DataFrame:
    """Build the purchases view's rows directly from the source tables.

    The view does not expose the supplier key, so the tax ID and raw supplier name serve as the
    join key. This avoids normalizing the name on every invoice.
    """
    purchases_df = books.purchases.drop("numfact", "updated_at")
    tables = _stored(
        spark,
        {model.COMPANY: dimensions.companies(books), model.PURCHASES: purchases_df},
    )
    books = books.replacing(purchases=tables[model.PURCHASES])
    supplier_key = {
        "id_proveedor": F.concat_ws(":", "nit_proveedor", "razonsocialprov")
    }
    names_df = dimensions.get_canonical_supplier_names(books.supplier_mentions)
    tables |= {
        model.SUPPLIER: names_df.withColumnRenamed(
            "nitprov", "nit_proveedor"
        ).withColumns(supplier_key),
        model.ACCOUNT: dimensions.accounts(books),
        model.PURCHASES: model.with_year_partition(
            facts.get_loadable_purchases(books).withColumns(supplier_key)
        ),
    }
    return PURCHASES_VIEW.over(spark, tables)


def build_payment_view_rows(
    spark: SparkSession, books: Books, fact_df: DataFrame
) -> DataFrame:
    """Build the bank payments view's rows from ``fact_df`` and the source tables."""
    tables = _stored(spark, {model.COMPANY: dimensions.companies(books)}) | {
        model.BANK: dimensions.banks(books),
        model.BANK_PAYMENTS: model.with_year_partition(fact_df),
    }
    return BANK_PAYMENTS_VIEW.over(spark, tables)


def view_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Create ``v_compras_fiscal``: each purchase with date, company, supplier and account."""
    return PURCHASES_VIEW.create_in_session(
        build_purchase_view_rows(spark, Books.open(spark, source))
    )


def view_bank_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Create ``v_bancarizacion``: each bank payment with its date, company and bank."""
    books = Books.open(spark, source)
    view_df = build_payment_view_rows(spark, books, facts.bank_payments(books))
    return BANK_PAYMENTS_VIEW.create_in_session(view_df)


def view_fiscal_control(spark: SparkSession, source: Source) -> DataFrame:
    """Create ``v_control_fiscal``: the union of follow-ups, daily sales and purchases."""
    view_df = build_fiscal_control_view_rows(spark, Books.open(spark, source))
    return FISCAL_CONTROL_VIEW.create_in_session(view_df)
