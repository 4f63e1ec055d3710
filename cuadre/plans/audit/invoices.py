"""Invoice data quality checks: duplicates, arithmetic errors and numbering errors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY_TOTAL, VAT_RATE, coalesce_zero, compute_tax
from cuadre.operators.joins import lookup, skew_join
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize

_ROUNDING_TOLERANCE = Decimal("0.01")


def find_duplicate_invoices(purchases: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return purchases with the same supplier, invoice number and date as one with a lower id."""
    invoice_key = ["nitprov", "numfact", "fechaprov"]
    entries = purchases.dropna(subset=invoice_key).select(
        *invoice_key, "idcompra", "idpuntoventa", "totalfact", "creditofiscal"
    )
    entries = materialize(entries, "invoice-entries")
    originals = (
        entries.groupBy(invoice_key)
        .agg(
            F.count("*").alias("entries"),
            F.min("idcompra").alias("original_id"),
            F.min_by("totalfact", "idcompra").alias("original_amount"),
            F.min_by("idpuntoventa", "idcompra").alias("original_outlet"),
        )
        .where(F.col("entries") > 1)
    )
    duplicates = skew_join(entries, originals, invoice_key, "inner").where(
        "idcompra <> original_id"
    )
    original_outlets = outlets.toDF("original_outlet", "original_company")
    duplicates = lookup(
        lookup(duplicates, outlets, "idpuntoventa"), original_outlets, "original_outlet"
    )
    same_company = F.col("idempresa") == F.col("original_company")
    return duplicates.select(
        "idcompra",
        "original_id",
        "nitprov",
        "numfact",
        coalesce_zero("creditofiscal").alias("credit_at_risk"),
        F.col("totalfact").eqNullSafe(F.col("original_amount")).alias("same_amount"),
        F.coalesce(same_company, F.lit(False)).alias("same_company"),
    )


def _find_mismatches(
    invoices: DataFrame, id_col: str, **rules: tuple[str, Column]
) -> DataFrame:
    """Return rule violations in one pass. Each rule is a (column name, expected value) pair."""
    comparisons = [
        F.struct(
            F.lit(rule_name).alias("rule"),
            F.col(id_col).alias("invoice_id"),
            F.col(recorded_col).alias("recorded"),
            expected.cast(MONEY_TOTAL).alias("expected"),
        )
        for rule_name, (recorded_col, expected) in rules.items()
    ]
    return (
        invoices.select(F.inline(F.array(*comparisons)))
        .withColumn(
            "difference", (F.col("recorded") - F.col("expected")).cast(MONEY_TOTAL)
        )
        .where(F.abs("difference") > _ROUNDING_TOLERANCE)
    )


def find_arithmetic_errors(
    purchases: DataFrame, sales: DataFrame, vat_rate: Decimal
) -> DataFrame:
    """Return net and VAT amounts that differ from their recomputed values by more than a cent."""
    expected_net = (
        F.col("totalfact")
        - coalesce_zero("totalice")
        - coalesce_zero("importexecto")
        - coalesce_zero("descuentos")
    )
    purchase_errors = _find_mismatches(
        purchases,
        "idcompra",
        purchase_net=("importeneto", expected_net),
        purchase_vat=("creditofiscal", compute_tax(F.col("importeneto"), vat_rate)),
    )
    sales_errors = _find_mismatches(
        sales,
        "idventa",
        sale_vat=("debitofiscal", compute_tax(F.col("importetotal"), vat_rate)),
    )
    return purchase_errors.unionByName(sales_errors)


def find_numbering_errors(sales: DataFrame) -> DataFrame:
    """Return each 'gap' in invoice numbers and each 'reused' number, per point of sale."""
    number = F.col("numfact")
    prev_number = F.col("before")
    use_count = F.col("count")
    issued = sales.select("idpuntoventa", "numfact").dropna()
    ordered = OrderedGroups.of(
        issued.groupBy(issued.columns).count(), ["idpuntoventa"], number
    )

    def build_error(kind: str, first: Column, last: Column, count: Column) -> Column:
        fields = [first.alias("desde"), last.alias("hasta"), count.alias("cantidad")]
        return F.struct(F.lit(kind).alias("kind"), *fields)

    has_gap = prev_number + 1 < number
    errors = F.array(
        F.when(
            has_gap,
            build_error(
                "gap",
                prev_number + 1,
                number - 1,
                F.try_subtract(number - 1, prev_number),
            ),
        ),
        F.when(use_count > 1, build_error("reused", number, number, use_count)),
    )
    return (
        ordered.with_earlier(before=PrecedingAggregate.latest(number))
        .rows.where(has_gap | (use_count > 1))
        .select("idpuntoventa", F.inline(F.array_compact(errors)))
    )


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate supplier invoices and the input VAT claimed twice on them."""
    books = Books.open(spark, source)
    return find_duplicate_invoices(books.purchases, books.outlets)


def invoice_arithmetic_audit(
    spark: SparkSession, source: Source, vat_rate: Decimal = VAT_RATE
) -> DataFrame:
    """List purchases and sales whose net amount or VAT is inconsistent with their other amounts."""
    books = Books.open(spark, source)
    return find_arithmetic_errors(books.purchases, books.sales, vat_rate)


def sales_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find skipped and reused sales invoice numbers at each point of sale."""
    return find_numbering_errors(Books.open(spark, source).sales)
