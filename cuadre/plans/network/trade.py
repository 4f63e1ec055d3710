"""Trade among client companies: invoicing rings, exposure to non-filers and shared suppliers.

A company supplies any company that books a purchase under its tax id. Many companies can share
a tax id, so vertices are tax ids: company-level edges could grow quadratically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.dedup import first_per_key
from cuadre.operators.graph import find_nearest_origins, strong_components
from cuadre.operators.joins import skew_join
from cuadre.operators.similarity import find_similar_sets
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize


def get_company_supplier_pairs(books: Books, purchases: DataFrame) -> DataFrame:
    """Return distinct ``idempresa`` and ``nitprov`` pairs, deduplicating before the join."""
    outlet_suppliers = purchases.select("idpuntoventa", "nitprov").dropna().distinct()
    return (
        books.of_known_company(outlet_suppliers)
        .select("idempresa", "nitprov")
        .distinct()
    )


def client_trade(suppliers: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per company, with its ``nit``, and client tax id (``seller``) it buys from."""
    companies = companies.select("idempresa", "nit")
    client_tax_ids = companies.select(F.col("nit").alias("seller")).distinct()
    client_suppliers = skew_join(
        suppliers.toDF("idempresa", "seller"), client_tax_ids, "seller", "left_semi"
    )
    return materialize(
        skew_join(client_suppliers, companies, "idempresa", "inner"), "client-trade"
    )


def _build_supply_edges(trade: DataFrame) -> DataFrame:
    return trade.selectExpr("seller AS source", "nit AS target").dropna().distinct()


def find_invoicing_rings(trade: DataFrame) -> DataFrame:
    """Return companies in a supply cycle, with their ring id, ring size and in-ring supplier count.

    A company is in a cycle if it buys from a tax id in its own strongly connected component.
    """
    components = strong_components(_build_supply_edges(trade))
    for tax_id_col in ("nit", "seller"):
        component_col = f"{tax_id_col}_part"
        trade = skew_join(trade, components.toDF(tax_id_col, component_col), tax_id_col)
        trade = trade.withColumn(component_col, F.coalesce(component_col, tax_id_col))
    cycle_edges = materialize(trade.where("nit_part = seller_part"), "circular-trade")

    members = cycle_edges.select("idempresa", "nit", "nit_part").distinct()
    companies_per_tax_id = members.groupBy(F.col("nit").alias("seller")).agg(
        F.count("*").alias("holders")
    )
    rings = members.groupBy("nit_part").agg(
        F.min("idempresa").alias("ring_id"), F.count("*").alias("ring_size")
    )
    other_company_count = F.col("holders") - (F.col("seller") == F.col("nit")).cast(
        "int"
    )
    supplier_counts = (
        skew_join(cycle_edges, companies_per_tax_id, "seller", "inner")
        .groupBy("idempresa", "nit_part")
        .agg(F.sum(other_company_count).alias("ring_suppliers"))
    )
    return skew_join(
        supplier_counts, rings.where(F.col("ring_size") > 1), "nit_part", "inner"
    ).select("idempresa", "ring_id", "ring_size", "ring_suppliers")


def find_downstream_companies(
    flagged_companies: DataFrame, trade: DataFrame
) -> DataFrame:
    """Return flagged companies that supply another company, and their direct and indirect buyers.

    ``origin`` is the nearest such supplier (lowest id on ties) and ``hops`` is the distance to it.
    """
    buyer_id_ranges = trade.groupBy(F.col("seller").alias("nit")).agg(
        F.min("idempresa").alias("first_buyer"), F.max("idempresa").alias("last_buyer")
    )
    origins = skew_join(
        flagged_companies.select("idempresa", "nit"), buyer_id_ranges, "nit", "inner"
    ).where("first_buyer <> idempresa OR last_buyer <> idempresa")
    origins = materialize(
        origins.selectExpr("nit AS vertex", "idempresa AS origin"), "origins"
    )
    reachable_sellers = find_nearest_origins(
        _build_supply_edges(trade), origins
    ).withColumnRenamed("vertex", "seller")
    paths = origins.selectExpr("origin AS idempresa", "0 AS hops", "origin").union(
        skew_join(trade, reachable_sellers, "seller", "inner").selectExpr(
            "idempresa", "hops + 1", "origin"
        )
    )
    return first_per_key(paths, ["idempresa"], "hops", "origin")


def circular_invoicing_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Detect circular invoicing among clients, an indicator of fictitious input VAT."""
    books = Books.open(spark, source)
    suppliers = get_company_supplier_pairs(books, books.purchases)
    return find_invoicing_rings(client_trade(suppliers, books.companies))


def non_filer_exposure(
    spark: SparkSession, source: Source, year: int = 2025
) -> DataFrame:
    """Trace direct and indirect buyers from clients that invoiced but did not file in ``year``."""
    books = Books.open(spark, source)
    suppliers = get_company_supplier_pairs(
        books, books.purchases.where(F.year("fechaprov") == year)
    )
    filers = books.followups.where(F.col("ano") == year).select("idempresa").distinct()
    non_filers = books.companies.join(filers, "idempresa", "left_anti")
    return find_downstream_companies(
        non_filers, client_trade(suppliers, books.companies)
    )


def approx_related_companies(
    spark: SparkSession,
    source: Source,
    similarity: float = 0.5,
    min_suppliers: int = 10,
) -> DataFrame:
    """Find pairs of clients with largely overlapping suppliers, an indicator of related parties.

    Uses the Jaccard similarity of their supplier sets. There are no false negatives.
    """
    books = Books.open(spark, source)
    suppliers = get_company_supplier_pairs(books, books.purchases).toDF("owner", "item")
    pairs = find_similar_sets(suppliers, similarity, min_suppliers)
    return pairs.withColumnsRenamed({"owner_a": "empresa_a", "owner_b": "empresa_b"})
