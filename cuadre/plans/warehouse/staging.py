"""Stage all nine warehouse tables so that they can be validated before publishing."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuadre.operators.constraints import Table
from cuadre.plans.warehouse import dimensions, facts, model
from cuadre.session import run_concurrently
from cuadre.sources.books import Books

DIMENSION_BUILDERS = {
    model.CALENDAR: dimensions.calendar,
    model.COMPANY: dimensions.companies,
    model.SUPPLIER: dimensions.suppliers,
    model.ACCOUNT: dimensions.accounts,
    model.BANK: dimensions.banks,
    model.STAFF: dimensions.staff,
}


def stage_warehouse(
    spark: SparkSession,
    books: Books,
    write_table: Callable[[Table, DataFrame], DataFrame],
) -> model.Tables:
    """Write the dimensions, then the facts that reference them, and return the stored tables."""

    def stage_tables(
        builders: dict[Table, Callable[[Books], DataFrame]],
    ) -> model.Tables:
        def build_and_write(table: Table) -> DataFrame:
            return write_table(table, builders[table](books))

        return run_concurrently(
            spark, {table: partial(build_and_write, table) for table in builders}
        )

    staged_dims = stage_tables(DIMENSION_BUILDERS)
    return staged_dims | stage_tables(
        {
            model.PURCHASES: partial(
                facts.purchases, suppliers=staged_dims[model.SUPPLIER]
            ),
            model.BANK_PAYMENTS: facts.bank_payments,
            model.FISCAL_CONTROL: partial(
                facts.fiscal_control, days=staged_dims[model.CALENDAR]
            ),
        }
    )
