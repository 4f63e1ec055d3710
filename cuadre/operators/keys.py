"""Deterministic surrogate keys, generated without a sequence so they are stable across loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup, bloom_prefilter
from cuadre.sources.scratch import materialize


@dataclass(frozen=True)
class SurrogateKey:
    """A unique numeric key for each natural key value.

    The high bits are a hash of the natural key, and the low ``spare_bits`` hold a counter that
    resolves hash collisions. Collisions are rare, so fact tables can compute the key directly and
    join only the few colliding rows from the dimension, regardless of its size.
    """

    name: str
    natural_key: Sequence[str]
    spare_bits: int = 8

    def assign(self, dimension: DataFrame) -> DataFrame:
        """Add the surrogate key to a table that has one row per natural key."""
        hash_window = Window.partitionBy(self.name).orderBy(*self.natural_key)
        hashed = dimension.withColumn(self.name, self._hash())
        return hashed.withColumn(
            self.name, F.col(self.name) + (F.row_number().over(hash_window) - 1)
        )

    def extend(self, df: DataFrame, known: DataFrame, taken: DataFrame) -> DataFrame:
        """Like ``assign``, but preserve keys from ``known`` and never reuse a key in ``taken``."""
        keys = list(self.natural_key)
        known = known.select(*keys, F.col(self.name).alias("_known"))
        matched = lookup(df, known, keys, match_nulls=True).withColumn(
            "_hash", self._hash()
        )
        used_keys = taken.select(
            self._high_bits(F.col(self.name)).alias("_hash"), self.name
        )
        used_keys = bloom_prefilter(
            used_keys, df.select(self._hash().alias("_hash")), "_hash"
        )
        max_keys = used_keys.groupBy("_hash").agg(F.max(self.name).alias("_highest"))
        hash_window = Window.partitionBy("_hash").orderBy(F.isnotnull("_known"), *keys)
        new_key = F.coalesce("_highest", F.col("_hash") - 1) + F.row_number().over(
            hash_window
        )
        keyed = lookup(matched, max_keys, "_hash").withColumn(
            self.name, F.coalesce("_known", new_key)
        )
        return keyed.drop("_known", "_hash", "_highest")

    def resolve(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Add the surrogate key to facts whose natural keys are all in the stored ``dimension``."""
        collisions = dimension.where(
            F.col(self.name) != self._high_bits(F.col(self.name))
        )
        if collisions.isEmpty():
            return facts.withColumn(self.name, self._hash())
        collisions = materialize(
            collisions.select(*self.natural_key, self.name), "shared-hashes"
        )
        matched = lookup(facts, collisions, self.natural_key)
        return matched.withColumn(self.name, F.coalesce(self.name, self._hash()))

    def _hash(self) -> Column:
        return self._high_bits(F.shiftrightunsigned(F.xxhash64(*self.natural_key), 1))

    def _high_bits(self, value: Column) -> Column:
        return F.shiftleft(F.shiftright(value, self.spare_bits), self.spare_bits)
