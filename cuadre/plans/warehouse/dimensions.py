"""Transformations and standalone load jobs for the six dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import date_key, first_day_of_month, named_month
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import folded, person_name
from cuadre.operators.dedup import get_latest_records, first_per_key
from cuadre.operators.joins import lookup, union_by_name, with_default_row
from cuadre.operators.keys import SurrogateKey
from cuadre.plans.warehouse import model
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.schemas import id_column

SUPPLIER_KEY = SurrogateKey("id_proveedor", ["nit_proveedor", "name_key"])

# Maps each personnel attribute to its source code column, its code list, and the default label
# used when the code is null or has no name.
PERSONNEL_CODES = {
    "cargo": ("cargo", "af_cargo", "Sin Cargo"),
    "area": ("area", "af_area", "Sin Área"),
    "relacion_laboral": ("relacionlab", "af_laboral", "Indefinido"),
    "nacionalidad": ("nacionalidad", "af_nacionalidades", "Boliviano(a)"),
}

# Default staff dimension row for records with no assignee.
_UNASSIGNED_PERSON_ROW = {
    "id_personal": model.UNASSIGNED_PERSON,
    "nombre_completo": "Sin Responsable Asignado",
    "ci": "0",
}


def get_distinct_dates(books: Books) -> DataFrame:
    """Return the distinct dates in the source tables as ``fecha``.

    A follow-up contributes the first day of its month. Only month names are parsed here: any
    other text, including a numeric month, defaults to January.
    """
    month = F.when(F.isnotnull("mes"), F.coalesce(named_month(F.col("mes")), F.lit(1)))
    date_dfs = [
        books.purchases.select("fechaprov"),
        books.sales.select("fechacliente"),
        books.payments.select(F.to_date("fecha")),
        books.filing_times.select(F.to_date("created_at")),
        books.followups.select(first_day_of_month(F.col("ano"), month)),
    ]
    return union_by_name(df.toDF("fecha") for df in date_dfs).dropna().distinct()


def get_month_start_dates(books: Books) -> DataFrame:
    """Return the source dates that fall on the first of a month, the only ones follow-ups join to.

    Purchases and payments are deduplicated only for ids with at least one version on such a date.
    """

    def get_latest_candidates(table_name: str, date_col: str) -> DataFrame:
        versions_df = books.table(table_name)
        id_col = id_column(table_name)
        candidate_ids_df = versions_df.where(F.dayofmonth(date_col) == 1).select(id_col)
        return get_latest_records(
            versions_df.join(candidate_ids_df, id_col, "left_semi"), id_col
        )

    filtered_books = books.replacing(
        purchases=get_latest_candidates("compra", "fechaprov"),
        payments=get_latest_candidates("bancarizacion_detalle", "fecha"),
    )
    return get_distinct_dates(filtered_books).where(F.dayofmonth("fecha") == 1)


def calendar(books: Books) -> DataFrame:
    """Build the date dimension: one row per source date, sorted by key, with ISO week numbers."""
    return (
        get_distinct_dates(books)
        .select(
            date_key("fecha").alias("id_fecha"),
            "fecha",
            F.year("fecha").alias("anio"),
            F.month("fecha").alias("mes"),
            F.date_format("fecha", "MMMM").alias("nombre_mes"),
            F.quarter("fecha").alias("trimestre"),
            F.weekofyear("fecha").alias("semana_anio"),
        )
        .orderBy("id_fecha")
    )


def companies(books: Books) -> DataFrame:
    """Build the company dimension, with one economic activity per company.

    Uses the linked activity with the lowest id that has a name, falling back to the company's
    free-text activity.
    """
    activities_df = books.code_list("actividad").select("idcatalogo", "nombre").dropna()
    exploded_df = books.companies.withColumn(
        "idcatalogo", F.explode_outer("idactividades")
    )
    column_mapping = {
        "idempresa": "id_empresa",
        "razonsocial": "razon_social",
        "direccionfiscal": "direccion_fiscal",
        "mescierre": "mes_cierre",
    }
    activity = F.coalesce(
        F.min_by("nombre", F.when(F.isnotnull("nombre"), F.col("idcatalogo"))),
        "actividad",
        F.lit("Sin Actividad Registrada"),
    )
    return model.COMPANY.coerce(
        lookup(exploded_df, activities_df, "idcatalogo")
        .groupBy(*column_mapping, "nit", "actividad")
        .agg(activity.alias("actividad_economica"))
        .withColumnsRenamed(column_mapping)
    )


def deduplicate_suppliers(invoices_df: DataFrame) -> DataFrame:
    """Deduplicate suppliers by tax id and name, ignoring case and accents.

    Keeps the spelling that sorts first. Exact duplicates are dropped up front, so names are
    normalized once per spelling rather than once per invoice.
    """
    spellings_df = invoices_df.select("nitprov", "razonsocialprov").dropna().distinct()
    return spellings_df.groupBy(
        F.col("nitprov").alias("nit_proveedor"),
        folded(F.col("razonsocialprov")).alias("name_key"),
    ).agg(F.min("razonsocialprov").alias("razon_social"))


def get_canonical_supplier_names(invoices_df: DataFrame) -> DataFrame:
    """Map each tax id and spelling to ``razon_social``, the supplier's first-sorting spelling."""
    spellings_df = invoices_df.select("nitprov", "razonsocialprov").dropna().distinct()
    supplier_window = Window.partitionBy("nitprov", folded(F.col("razonsocialprov")))
    return spellings_df.withColumn(
        "razon_social", F.min("razonsocialprov").over(supplier_window)
    )


def suppliers(books: Books) -> DataFrame:
    """Build the supplier dimension from both purchase tables.

    A tax id that appears under two different names produces two suppliers.
    """
    return model.SUPPLIER.coerce(
        SUPPLIER_KEY.assign(deduplicate_suppliers(books.supplier_mentions))
    )


def accounts(books: Books) -> DataFrame:
    """Build the ledger account dimension, using the first depreciation terms listed per code."""
    terms_df = books.code_list("af_cuentas").withColumn("code", F.lower("codigo"))
    terms_df = first_per_key(terms_df, ["code"], "idcatalogo").select(
        "code", "vidautil", "pdep"
    )
    return lookup(
        books.accounts.withColumn("code", F.lower("cod")), terms_df, "code"
    ).select(
        F.col("idcuenta").alias("id_cuenta"),
        F.col("cod").alias("codigo_cuenta"),
        F.col("nombre").alias("descripcion"),
        coalesce_zero("vidautil").alias("vida_util"),
        coalesce_zero("pdep").alias("porcentaje_depreciacion"),
    )


def banks(books: Books) -> DataFrame:
    """Build the bank dimension from the bank code list. The tax id is a string."""
    banks_df = books.code_list("entidad")
    return banks_df.select(
        F.col("idcatalogo").alias("id_entidad"), "nombre", "sigla", "nit"
    )


def with_personnel_names(df: DataFrame, books: Books) -> DataFrame:
    """Replace each personnel code column present in ``df`` with its name from the code list."""
    for attribute, (code_col, code_list, default_label) in PERSONNEL_CODES.items():
        if code_col in df.columns:
            names_df = (
                books.code_list(code_list)
                .select("idcatalogo", "nombre")
                .toDF(code_col, "name")
            )
            df = lookup(df, names_df, code_col).drop(code_col)
            df = df.withColumn(
                attribute, F.coalesce("name", F.lit(default_label))
            ).drop("name")
    return df


def get_staff_names(books: Books) -> DataFrame:
    """Return staff with id and full name, adding the default unassigned row if its id is unused."""
    name = person_name(
        F.col("fullname"), F.col("paterno"), F.col("materno"), F.col("nombre")
    )
    staff_df = books.people.withColumns(
        {"id_personal": F.col("idpersona"), "nombre_completo": name}
    )
    return with_default_row(staff_df, "id_personal", _UNASSIGNED_PERSON_ROW)


def staff(books: Books) -> DataFrame:
    """Build the staff dimension with each person's job, area, contract type and nationality."""
    return model.STAFF.coerce(with_personnel_names(get_staff_names(books), books))


def dim_calendar(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``d_tiempo`` with every distinct date in the source tables."""
    df = calendar(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.CALENDAR, df)


def dim_company(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``d_empresa`` with one economic activity per client company."""
    df = companies(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.COMPANY, df)


def dim_supplier(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``d_proveedor`` from both purchase tables, with a surrogate key per tax id and name."""
    df = suppliers(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.SUPPLIER, df)


def dim_account(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``d_cuenta_contable`` with each account's useful life and depreciation rate."""
    df = accounts(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.ACCOUNT, df)


def dim_bank(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``d_entidad_financiera`` from the bank code list."""
    df = banks(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.BANK, df)


def dim_staff(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ``d_personal`` with each person's job, area, contract type and nationality."""
    df = staff(Books.open(spark, source))
    return model.store(Lake.at(spark, target), model.STAFF, df)
