"""Monetary types, Bolivian tax rates and order-independent sums."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
FISCAL = DecimalType(18, 5)
FISCAL_TOTAL = DecimalType(31, 5)

# Value added tax (IVA), transaction tax (IT), and the threshold in bolivianos at or above which
# an invoice must be paid through a bank.
VAT_RATE = Decimal("0.13")
TRANSACTION_TAX_RATE = Decimal("0.03")
BANK_THRESHOLD = Decimal("50000.00")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, result_type: DecimalType = MONEY_TOTAL) -> Column:
    """Sum decimal amounts exactly, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(result_type)


def sum_as_decimal(amount_col: str, scale: int) -> Column:
    """Sum floating-point amounts with at most ``scale`` decimal places, returning 0 if none.

    Amounts are summed as decimals, so the result does not depend on partitioning or row order.
    """
    return coalesce_zero(F.sum(F.col(amount_col).cast(DecimalType(28, scale)))).cast(
        "double"
    )


def compute_tax(amount: Column, rate: Decimal) -> Column:
    """Apply a tax rate to an amount and round to cents, with ties rounded away from zero."""
    return F.round(amount * F.lit(rate), 2)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return numerator.cast("double") / F.when(
        denominator > 0, denominator.cast("double")
    )
