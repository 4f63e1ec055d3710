"""Reconcile the totals in the warehouse dashboards with those in the lakehouse summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import FISCAL_TOTAL, coalesce_zero, total
from cuadre.operators.joins import union_by_name
from cuadre.plans.warehouse import dimensions, facts, views
from cuadre.sources.books import Books, Source


def _reconcile_totals(
    table_name: str,
    source_df: DataFrame,
    fact_ids_df: DataFrame,
    view_ids_df: DataFrame,
) -> DataFrame:
    """Compare source, fact and view totals per company and year.

    ``source_df`` has id, company, year and amount columns, in that order. ``fact_ids_df`` and
    ``view_ids_df`` hold the source id of each fact row and view row respectively.
    """
    occurrences_df = union_by_name(
        ids_df.toDF("id").withColumn(flag_col, F.lit(1))
        for flag_col, ids_df in (("facts", fact_ids_df), ("shown", view_ids_df))
    )
    counts_df = occurrences_df.groupBy("id").agg(
        *(F.count(c).alias(c) for c in ("facts", "shown"))
    )
    joined_df = source_df.toDF("id", "idempresa", "anio", "amount").join(
        counts_df, "id", "left"
    )
    amount = F.col("amount")
    fact_count = coalesce_zero("facts")
    view_count = coalesce_zero("shown")
    grouped = joined_df.groupBy(F.lit(table_name).alias("source"), "idempresa", "anio")
    return grouped.agg(
        F.count("*").alias("lake_rows"),
        total(amount, FISCAL_TOTAL).alias("lake_amount"),
        F.sum(fact_count).alias("fact_rows"),
        total(amount * fact_count, FISCAL_TOTAL).alias("fact_amount"),
        F.sum(view_count).alias("view_rows"),
        total(amount * view_count, FISCAL_TOTAL).alias("view_amount"),
        total(F.when(view_count == 0, amount), FISCAL_TOTAL).alias("lost_amount"),
        total(F.when(view_count > 1, amount * (view_count - 1)), FISCAL_TOTAL).alias(
            "repeated_amount"
        ),
    )


def warehouse_lakehouse_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Report the amounts that the views drop or double-count, per company and year.

    The lakehouse counts every purchase, payment and follow-up exactly once, so
    ``view_amount = lake_amount - lost_amount + repeated_amount``.
    """
    books = Books.open(spark, source).with_stored_states(spark)
    purchases_df = books.with_company(books.purchases)
    payment_facts_df = facts.get_loadable_payments(books)
    payment_facts_df = payment_facts_df.withColumn(
        "id_fact_bancarizacion", F.col("id_detalle_oltp")
    )
    # The fiscal control view uses only outer joins, so each monthly row appears exactly once.
    monthly_ids_df = facts.build_monthly_control_rows(
        books, dimensions.get_distinct_dates(books)
    ).select("id_registro_oltp")
    inputs_by_table = {
        "compra": (
            purchases_df.select(
                "idcompra", "idempresa", F.year("fechaprov"), "totalfact"
            ),
            facts.get_loadable_purchases(books).select("id_compra_oltp"),
            views.build_purchase_view_rows(spark, books).select("id_fact_compra"),
        ),
        "bancarizacion_detalle": (
            books.payments.select(
                "iddetalle", "idempresa", F.year("fecha"), "monto_percibido"
            ),
            payment_facts_df.select("id_detalle_oltp"),
            views.build_payment_view_rows(spark, books, payment_facts_df).select(
                "id_fact_bancarizacion"
            ),
        ),
        "seguimiento": (
            books.followups.select("idsgto", "idempresa", "ano", "total"),
            monthly_ids_df,
            monthly_ids_df,
        ),
    }
    return union_by_name(
        _reconcile_totals(name, *dfs) for name, dfs in inputs_by_table.items()
    )
