"""Per-key counts and sums, maintained incrementally by applying each batch's deltas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero


@dataclass(frozen=True)
class RunningTotals:
    """Sums of integer ``counts`` and floating-point ``amounts``, grouped by ``keys``.

    Floating-point sums would drift as amounts are added and retracted across batches, so amounts
    are stored as exact decimals. Only values that overflow the decimal type are summed as floats,
    in a separate ``<amount>_beyond`` column.
    """

    keys: Sequence[str]
    counts: Sequence[str]
    amounts: Sequence[str]

    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate rows into the stored representation. Negative rows retract earlier contributions."""
        amount_columns = {}
        for name in self.amounts:
            decimal_amount = F.col(name).try_cast("decimal(28,10)")
            amount_columns[name] = coalesce_zero(decimal_amount)
            amount_columns[f"{name}_beyond"] = coalesce_zero(
                F.when(decimal_amount.isNull(), F.col(name))
            )
        return self.combine(df.withColumns(amount_columns))

    def combine(self, partial_sums_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of any number of batches into one row per key."""
        sum_columns = [
            *self.counts,
            *self.amounts,
            *(f"{name}_beyond" for name in self.amounts),
        ]
        return partial_sums_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    def report(self, stored_df: DataFrame) -> DataFrame:
        """Return the totals for keys whose first count is nonzero, with amounts cast back to double."""
        double_amounts = [
            (F.col(name).cast("double") + F.col(f"{name}_beyond")).alias(name)
            for name in self.amounts
        ]
        return stored_df.where(F.col(self.counts[0]) != 0).select(
            *self.keys, *self.counts, *double_amounts
        )
