"""Purchase reports by supplier, month and account hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY_TOTAL, coalesce_zero, safe_ratio, total
from cuadre.operators.dedup import top_n_per_key
from cuadre.operators.joins import lookup
from cuadre.plans.warehouse.dimensions import get_canonical_supplier_names
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize

# Maps each purchase amount column to the alias of its monthly total.
_MONTHLY_TOTAL_ALIASES = {
    "totalfact": "total_compras",
    "importexecto": "total_exento",
    "totalice": "total_ice",
    "creditofiscal": "credito_fiscal",
}


def compute_monthly_input_vat(purchases: DataFrame) -> DataFrame:
    """Compute monthly totals and year-to-date input VAT per company and supplier.

    Supplier names are matched ignoring case and accents. The variant that sorts first is reported.
    """
    variant_key = ["nitprov", "razonsocialprov"]
    supplier_key = ["idempresa", "nitprov", "proveedor"]
    period_cols = [F.year("fechaprov").alias("anio"), F.month("fechaprov").alias("mes")]
    variant_totals = purchases.groupBy("idempresa", *variant_key, *period_cols).agg(
        F.count("*").alias("facturas"),
        *(total(amount).alias(name) for amount, name in _MONTHLY_TOTAL_ALIASES.items()),
    )
    variant_totals = materialize(variant_totals, "monthly-purchases")
    names = get_canonical_supplier_names(variant_totals).withColumnRenamed(
        "razon_social", "proveedor"
    )
    ytd_window = Window.partitionBy(*supplier_key, "anio").orderBy("mes")
    ytd_credit = F.sum("credito_fiscal").over(ytd_window).cast(MONEY_TOTAL)
    # Each supplier-year has at most twelve rows per name variant, so the aggregation and the
    # window can share one shuffle.
    return (
        lookup(variant_totals, names, variant_key)
        .repartition(*supplier_key, "anio")
        .groupBy(*supplier_key, "anio", "mes")
        .agg(
            F.sum("facturas").alias("facturas"),
            *(total(name).alias(name) for name in _MONTHLY_TOTAL_ALIASES.values()),
        )
        .withColumn("credito_acumulado", ytd_credit)
    )


def roll_up_account_totals(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up yearly totals to each account code and its ancestors, e.g. 5.1.10, 5.1 and 5.

    Purchases are pre-aggregated per account before being exploded to the ancestor levels.
    """
    account_totals = purchases.groupBy(
        "idcuenta", F.year("fechaprov").alias("anio")
    ).agg(
        F.count("*").alias("facturas"),
        total("totalfact").alias("total"),
        total("creditofiscal").alias("credito_fiscal"),
    )
    levels = F.sequence(F.lit(1), F.array_size(F.split("cod", r"\.")))
    return (
        lookup(account_totals, accounts.select("idcuenta", "cod"), "idcuenta")
        .withColumn("level", F.explode_outer(levels))
        .groupBy(
            F.expr("substring_index(cod, '.', level)").alias("codigo"),
            "anio",
            coalesce_zero("level").alias("nivel"),
        )
        .agg(
            F.sum("facturas").alias("facturas"),
            total("total").alias("total"),
            total("credito_fiscal").alias("credito_fiscal"),
        )
    )


def get_top_suppliers(purchases: DataFrame, count: int) -> DataFrame:
    """Return the top suppliers per company and year, with their share of that year's purchases."""
    year_key = ["idempresa", "anio"]
    purchases = purchases.withColumn("anio", F.year("fechaprov"))
    supplier_totals = purchases.groupBy(*year_key, "nitprov").agg(
        F.count("*").alias("facturas"), total("totalfact").alias("total")
    )
    top_df = top_n_per_key(
        supplier_totals, year_key, [F.desc("total"), "nitprov"], count, "puesto"
    )
    yearly_totals = purchases.groupBy(year_key).agg(
        total("totalfact").alias("year_total")
    )
    return top_df.join(yearly_totals, year_key).select(
        *year_key,
        "puesto",
        "nitprov",
        "facturas",
        "total",
        safe_ratio(F.col("total"), F.col("year_total")).alias("share"),
    )


def report_purchases_input_vat(spark: SparkSession, source: Source) -> DataFrame:
    """Report purchases, exemptions, excise and YTD input VAT by company, supplier and month."""
    books = Books.open(spark, source)
    valid_purchases = books.purchases.dropna(
        subset=["fechaprov", "nitprov", "razonsocialprov"]
    )
    return compute_monthly_input_vat(books.of_known_company(valid_purchases))


def account_tree_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report yearly spending at each level of the chart of accounts (level 0: no account code)."""
    books = Books.open(spark, source)
    return roll_up_account_totals(books.purchases, books.accounts)


def top_suppliers_per_company(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Report each company's top suppliers per year, to show supplier concentration."""
    books = Books.open(spark, source)
    valid_purchases = books.purchases.dropna(subset=["fechaprov", "nitprov"])
    return get_top_suppliers(books.of_known_company(valid_purchases), count)
