"""SCD Type 2 history of company legal details, and as-of joins of invoices to those details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.joins import union_by_name
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake

_TRACKED_COLUMNS = ["razonsocial", "nit", "direccionfiscal"]


def build_company_versions(company_records: DataFrame) -> DataFrame:
    """Return one row per interval in which a company's name, tax ID and address were unchanged.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    details = F.struct(*_TRACKED_COLUMNS)
    deduplicated = company_records.select(
        "idempresa", *_TRACKED_COLUMNS, "updated_at"
    ).distinct()
    changes = (
        OrderedGroups.of(deduplicated, ["idempresa"], "updated_at")
        .with_earlier(before=PrecedingAggregate.latest(details))
        .where(~details.eqNullSafe(F.col("before")))
        .with_earlier(earlier_versions=PrecedingAggregate.count())
        .rows
    )
    version_starts = changes.selectExpr(
        "idempresa",
        "earlier_versions + 1 AS version",
        *_TRACKED_COLUMNS,
        "updated_at AS valid_from",
    )
    version_ends = changes.selectExpr(
        "idempresa", "earlier_versions AS version", "updated_at AS valid_to"
    )
    versions = version_starts.join(version_ends, ["idempresa", "version"], "left")
    return versions.withColumn("version", F.col("version").cast("int"))


def with_company_details_as_of(
    invoices: DataFrame, date_col: str, company_records: DataFrame
) -> DataFrame:
    """Add the name, tax ID and address of ``idempresa`` as of the end of the invoice date.

    These are null if the invoice is undated or predates the company's first record. Invoices and
    company records are unioned and forward-filled to avoid joining each invoice to every version.
    """
    updates = company_records.select(
        "idempresa",
        F.to_date("updated_at").alias(date_col),
        F.col("updated_at").alias("edited_at"),
        F.struct(*_TRACKED_COLUMNS).alias("edit"),
    )
    timeline = OrderedGroups.of(
        union_by_name([invoices, updates.distinct()]),
        ["idempresa"],
        date_col,
        F.asc_nulls_last("edited_at"),
        invoices.columns[0],
    )
    forward_filled = timeline.with_earlier(
        details=PrecedingAggregate.latest(F.col("edit"))
    ).rows
    return forward_filled.where(F.isnull("edit")).select(*invoices.columns, "details.*")


def company_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every version of each company's name, tax ID and address, with its validity interval."""
    versions = build_company_versions(Books.open(spark, source).table("empresa"))
    return Lake.at(spark, target).replace("silver/empresa_historia", versions)


def purchases_with_buyer_of_the_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase with its buyer's name, tax ID and address as of the invoice date."""
    books = Books.open(spark, source)
    purchases = books.with_company(books.purchases).select(
        "idcompra", "fechaprov", "totalfact", "idempresa"
    )
    return with_company_details_as_of(purchases, "fechaprov", books.table("empresa"))
