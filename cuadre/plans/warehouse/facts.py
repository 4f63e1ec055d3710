"""Transformations and load jobs for the three fact tables and their rejected source rows."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import assumed_month, date_key
from cuadre.functions.followups import APPROVED, followup_status
from cuadre.functions.money import TRANSACTION_TAX_RATE, coalesce_zero, total
from cuadre.functions.text import folded, folded_spanish
from cuadre.operators.joins import lookup, union_by_name
from cuadre.operators.keys import SurrogateKey
from cuadre.plans.warehouse import dimensions, model
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import id_column
from cuadre.sources.scratch import materialize

# Mappings from source amount columns to fact measures.
PURCHASE_AMOUNTS = {
    "totalfact": "total_factura",
    "totalice": "total_ice",
    "importexecto": "importe_exento",
    "importeneto": "importe_neto",
    "creditofiscal": "credito_fiscal",
    "descuentos": "descuentos",
}
FOLLOWUP_AMOUNTS = {
    "ventas": "total_ventas",
    "compras": "total_compras",
    "iva": "monto_iva",
    "it": "monto_it",
    "saldoiva": "saldo_iva",
    "saldoiue": "saldo_iue",
    "comision": "monto_comision",
    "total": "monto_total",
}

PAYMENT_KEY = SurrogateKey("id_fact_bancarizacion", ["id_detalle_oltp", "id_entidad"])

# A follow-up and a daily sales row can share the source id that this key is derived from. To avoid
# collisions, daily rows store the bitwise complement of their key, which is negative.
CONTROL_KEY = SurrogateKey("id_fact_control", ["id_registro_oltp"])


def get_loadable_purchases(books: Books) -> DataFrame:
    """Return purchases with a supplier and a known point of sale, before supplier key lookup."""
    purchases_df = books.purchases.where(_has_supplier())
    return lookup(purchases_df, books.outlets, "idpuntoventa", "inner").select(
        F.col("idcompra").alias("id_fact_compra"),
        F.col("idcompra").alias("id_compra_oltp"),
        date_key("fechaprov").alias("id_fecha"),
        F.col("idempresa").alias("id_empresa"),
        F.col("idcuenta").alias("id_cuenta"),
        F.col("nitprov").alias("nit_proveedor"),
        "razonsocialprov",
        *(
            F.col(source_col).alias(measure)
            for source_col, measure in PURCHASE_AMOUNTS.items()
        ),
    )


def purchases(books: Books, suppliers: DataFrame) -> DataFrame:
    """Build the purchases fact, resolving keys against the stored ``suppliers`` dimension.

    Missing amounts stay null.
    """
    supplier_dim_df = suppliers.withColumn("name_key", folded(F.col("razon_social")))
    df = get_loadable_purchases(books).withColumn(
        "name_key", folded(F.col("razonsocialprov"))
    )
    return model.PURCHASES.coerce(dimensions.SUPPLIER_KEY.resolve(df, supplier_dim_df))


def with_bank(payments_df: DataFrame, banks_df: DataFrame) -> DataFrame:
    """Left join payments to banks on tax id, adding ``id_entidad`` and ``nombre``.

    Tax ids are normalized as Spanish text before joining. Banks that share a tax id fan out the
    payment into one row per bank. ``bank_number`` is the zero-based index of each match in bank id
    order, and is also 0 for unmatched payments.
    """
    tax_id_window = Window.partitionBy("bank_key").orderBy("id_entidad")
    bank_lookup_df = banks_df.withColumn(
        "bank_key", folded_spanish(F.col("nit"))
    ).select(
        "bank_key",
        "id_entidad",
        "nombre",
        (F.row_number().over(tax_id_window) - 1).alias("bank_number"),
    )
    payments_df = payments_df.withColumn(
        "bank_key", folded_spanish(F.col("nit_entidad_financiera"))
    )
    return (
        lookup(payments_df, bank_lookup_df, "bank_key")
        .drop("bank_key")
        .fillna({"bank_number": 0})
    )


def bank_payments(books: Books) -> DataFrame:
    """Build the bank payments fact. No payment is dropped."""
    return PAYMENT_KEY.assign(get_loadable_payments(books))


def get_loadable_payments(books: Books) -> DataFrame:
    """Return one row per payment and matching bank, before surrogate key assignment.

    An unmatched payment appears once, with a null bank.
    """
    df = with_bank(books.payments, dimensions.banks(books)).withColumns(
        {
            "id_detalle_oltp": F.col("iddetalle"),
            "id_fecha": date_key("fecha"),
            "id_empresa": F.col("idempresa"),
            "monto_percibido": coalesce_zero("monto_percibido"),
            "es_excluido": F.col("excluido"),
        }
    )
    return model.BANK_PAYMENTS.coerce(df)


def build_monthly_control_rows(books: Books, days: DataFrame) -> DataFrame:
    """Build fiscal control rows for the follow-ups whose month start date is in ``days``."""
    followups_df = _with_period_date(books.followups, days).where(F.isnotnull("fecha"))
    control_df = with_assignee_id(followups_df, books).select(
        F.col("idsgto").alias("id_registro_oltp"),
        date_key("fecha").alias("id_fecha"),
        _company_or_default(),
        "id_personal",
        *(
            coalesce_zero(source_col).alias(measure)
            for source_col, measure in FOLLOWUP_AMOUNTS.items()
        ),
        followup_status().alias("estado_registro"),
    )
    return model.FISCAL_CONTROL.coerce(control_df)


def build_daily_sales_control_rows(
    books: Books, tax_rate: Decimal = TRANSACTION_TAX_RATE
) -> DataFrame:
    """Aggregate dated sales into one fiscal control row per day, company and assignee.

    Sales with an unknown company get the default company id after aggregation, so they are never
    merged with that company's own sales.
    """
    sales_df = books.with_company(books.sales.where(F.isnotnull("fechacliente")))
    daily_totals_df = (
        with_assignee_id(sales_df, books)
        .groupBy("fechacliente", "idempresa", "id_personal")
        .agg(
            F.max("idventa").alias("id_registro_oltp"),
            total("importetotal").alias("total_ventas"),
            total("debitofiscal").alias("monto_iva"),
        )
    )
    control_df = daily_totals_df.select(
        "*",
        date_key("fechacliente").alias("id_fecha"),
        _company_or_default(),
        (F.col("total_ventas") * F.lit(tax_rate)).alias("monto_it"),
        F.col("total_ventas").alias("monto_total"),
        F.lit(APPROVED).alias("estado_registro"),
    )
    return model.FISCAL_CONTROL.coerce(control_df)


def fiscal_control(books: Books, days: DataFrame) -> DataFrame:
    """Build the fiscal control fact from monthly and daily rows. Daily rows have negative keys."""
    daily_df = with_complemented_key(
        CONTROL_KEY.assign(build_daily_sales_control_rows(books))
    )
    return CONTROL_KEY.assign(build_monthly_control_rows(books, days)).unionByName(
        daily_df
    )


def with_complemented_key(control: DataFrame) -> DataFrame:
    """Apply bitwise NOT to ``CONTROL_KEY``, converting daily keys to or from their stored form."""
    return control.withColumn(CONTROL_KEY.name, F.bitwise_not(CONTROL_KEY.name))


def lost_rows(books: Books, days: DataFrame) -> DataFrame:
    """Return the source records rejected by the fact loads, with first reason and amount."""
    outlets_df = books.outlets.select("idpuntoventa", F.lit(True).alias("known_outlet"))
    rejected_purchases_df = _select_rejected_rows(
        "compra",
        lookup(books.purchases, outlets_df, "idpuntoventa"),
        "totalfact",
        unknown_point_of_sale=F.isnull("known_outlet"),
        no_supplier=~_has_supplier(),
    )
    rejected_sales_df = _select_rejected_rows(
        "ventaestandar", books.sales, "importetotal", no_date=F.isnull("fechacliente")
    )
    rejected_followups_df = _select_rejected_rows(
        "seguimiento",
        _with_period_date(books.followups, days),
        "total",
        no_year=F.isnull("ano"),
        bad_month=F.isnull("month"),
        not_in_calendar=F.isnull("fecha"),
    )
    return union_by_name(
        [rejected_purchases_df, rejected_sales_df, rejected_followups_df]
    )


def _select_rejected_rows(
    table_name: str, df: DataFrame, amount_col: str, **rules: Column
) -> DataFrame:
    """Select the rows that match any rejection rule, using the first match as ``reason``."""
    return df.where(reduce(or_, rules.values())).select(
        F.lit(table_name).alias("source"),
        F.col(id_column(table_name)).alias("source_id"),
        F.coalesce(
            *(F.when(condition, reason) for reason, condition in rules.items())
        ).alias("reason"),
        F.col(amount_col).cast("decimal(21,5)").alias("amount"),
    )


def _has_supplier() -> Column:
    return F.isnotnull("nitprov") & F.isnotnull("razonsocialprov")


def _company_or_default() -> Column:
    return F.coalesce("idempresa", F.lit(model.DEFAULT_COMPANY)).alias("id_empresa")


def with_assignee_id(df: DataFrame, books: Books) -> DataFrame:
    """Add ``id_personal``: ``idresponsable`` if that person exists, else ``UNASSIGNED_PERSON``."""
    people_df = books.people.selectExpr(
        "idpersona AS idresponsable", "idpersona AS id_personal"
    )
    return lookup(df, people_df, "idresponsable").fillna(
        {"id_personal": model.UNASSIGNED_PERSON}
    )


def _with_period_date(followups_df: DataFrame, days: DataFrame) -> DataFrame:
    """Add the inferred ``month`` and its start date ``fecha``, which is null if not in ``days``.

    Numeric months are parsed here but not when the calendar is built, so they match only if
    another record contributes that month's first day.
    """
    month_starts_df = days.where(F.dayofmonth("fecha") == 1).select(
        F.year("fecha").alias("ano"), F.month("fecha").alias("month"), "fecha"
    )
    with_month_df = followups_df.withColumn("month", assumed_month(F.col("mes")))
    # Safe to broadcast: at most twelve rows per calendar year, regardless of source size.
    return lookup(with_month_df, F.broadcast(month_starts_df), ["ano", "month"])


def fact_purchases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``fact_compras`` with foreign keys to date, company, supplier and account."""
    books = Books.open(spark, source)
    df = purchases(books, materialize(dimensions.suppliers(books), "suppliers"))
    return model.store(Lake.at(spark, target), model.PURCHASES, df).select(df.columns)


def fact_bank_payments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``fact_bancarizacion``, looking up each payment's bank by tax id."""
    df = bank_payments(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.BANK_PAYMENTS, df).select(
        df.columns
    )


def fact_fiscal_control(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``fact_control_fiscal_ventas`` with its monthly and daily rows under one key."""
    books = Books.open(spark, source)
    df = fiscal_control(books, dimensions.get_month_start_dates(books))
    return model.store(Lake.at(spark, target), model.FISCAL_CONTROL, df).select(
        df.columns
    )


def fact_fiscal_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly fiscal control rows: one per tax follow-up, with period and status."""
    books = Books.open(spark, source)
    return build_monthly_control_rows(
        books, dimensions.get_month_start_dates(books)
    ).drop("id_fact_control")


def fact_fiscal_daily_sales(
    spark: SparkSession, source: Source, tax_rate: Decimal = TRANSACTION_TAX_RATE
) -> DataFrame:
    """Return the daily fiscal control rows, with sales, output VAT and transaction tax."""
    return build_daily_sales_control_rows(Books.open(spark, source), tax_rate).drop(
        "id_fact_control"
    )


def warehouse_lost_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine the source rows rejected by the fact loads, with reason and amount."""
    books = Books.open(spark, source)
    rejected_df = lost_rows(books, dimensions.get_month_start_dates(books))
    return Lake.at(spark, target).replace("lost_rows", rejected_df)
