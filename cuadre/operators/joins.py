"""Lookup joins, skew-aware joins, Bloom-filtered semi and anti joins, and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# Maximum number of 64-bit words in a Bloom filter, which caps the broadcast size.
_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on same-named key columns, preserving column order.

    No broadcast is forced: Spark broadcasts ``table`` only if its size is under the session's
    threshold, and otherwise shuffles both sides and splits skewed partitions of ``rows``.
    """
    return _join(rows, table, keys, how, match_nulls, mirror=False)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join like ``lookup``, keeping skew handling available next to an aggregation on the keys.

    Spark cannot split a skewed partition when a join shares its shuffle with an aggregation, as
    when totals are joined back. Joining on an equivalent expression of the first key forces a
    separate shuffle. The trade-off is that filters on that key are not pushed to the other side.
    """
    return _join(rows, table, keys, how, match_nulls, mirror=True)


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return rows whose keys are in ``table``, plus false positives, without shuffling ``rows``."""
    probed_df, might_match = _probe_bloom_filter(rows, table, keys)
    return probed_df.where(might_match).drop("_filter_bits")


def among(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Semi join to a much smaller materialized table, shuffling only the rows that may match.

    If those rows are already materialized, pass them as ``candidates`` to avoid scanning ``rows``.
    They must be the output of ``bloom_prefilter`` for this table or for a superset of its keys.
    """
    if candidates is None:
        candidates = bloom_prefilter(rows, table, keys)
    return lookup(candidates, table, keys, "left_semi")


def not_among(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Anti join counterpart of ``among``. Scans ``rows`` twice unless ``candidates`` is given."""
    probed_df, might_match = _probe_bloom_filter(rows, table, keys)
    possible_matches = bloom_prefilter(
        rows if candidates is None else candidates, table, keys
    )
    unmatched_df = probed_df.where(~might_match).drop("_filter_bits")
    return unmatched_df.union(lookup(possible_matches, table, keys, "left_anti"))


def _probe_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return ``rows`` joined to a Bloom filter of the table's keys, and the membership predicate.

    There are no false negatives. The false positive rate climbs at tens of millions of keys.
    """
    keys = [keys] if isinstance(keys, str) else keys
    # Equal values of different types hash differently, so widen integer keys and skip other
    # keys whose types differ.
    hash_sql = ["0"]
    for key, *fields in zip(
        keys, rows.select(*keys).schema, table.select(*keys).schema
    ):
        if all(isinstance(field.dataType, IntegralType) for field in fields):
            hash_sql.append(f"CAST({key} AS BIGINT)")
        elif fields[0].dataType == fields[1].dataType:
            hash_sql.append(key)
    hash_sql = f"xxhash64({', '.join(hash_sql)})"
    word_index = F.expr(f"pmod({hash_sql} >> 12, {_FILTER_WORDS})")
    bit_mask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(({hash_sql} >> 6) & 63))"
    )
    bloom_filter = table.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(bit_mask).alias("_filter_bits")
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_filter_word"), "left"
    )
    return (
        probed_df.drop("_filter_word"),
        F.zeroifnull("_filter_bits").bitwiseAND(bit_mask) == bit_mask,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_size: int = 512
) -> DataFrame:
    """Inner join on keys that may be heavily skewed on both sides.

    Spark detects skew by input size, so it misses small inputs that produce a very large output.
    This salts both sides to split each key into tiles of about ``tile_size`` rows per side.
    """
    sides = {"_left_block": left, "_right_block": right}
    block_counts = (
        union_by_name(
            df.select(*keys, F.lit(1).alias(block_col))
            for block_col, df in sides.items()
        )
        .groupBy(keys)
        .agg(
            *(
                F.ceil(F.count(block_col) / tile_size).alias(block_col)
                for block_col in sides
            )
        )
        .where(F.least(*sides) > 0)
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(salt_col: str, replica_col: str) -> DataFrame:
        return (
            skew_join(sides[salt_col], block_counts, keys, "inner")
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*sides[salt_col].columns), salt_col)
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .repartition(num_partitions, *keys, *sides)
        )

    joined_df = salt_and_replicate(*sides).join(
        salt_and_replicate(*reversed(sides)).hint("merge"), [*keys, *sides]
    )
    return joined_df.drop(*sides)


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str,
    match_nulls: bool,
    mirror: bool,
) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    key_pairs = list(key_aliases.items())
    if mirror:
        key_pairs[0] = [
            _equivalent_key_expr(column, table.schema[keys[0]].dataType)
            for column in key_pairs[0]
        ]
    equality_op = " <=> " if match_nulls else " = "
    condition = F.expr(" AND ".join(equality_op.join(pair) for pair in key_pairs))
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _equivalent_key_expr(key: str, kind: DataType) -> str:
    """Return a SQL expression whose values are equal if and only if the keys are equal."""
    if isinstance(kind, IntegralType):
        return f"~{key}"
    if isinstance(kind, StringType):
        return f"CAST({key} AS BINARY)"
    return f"IF({key} IS NULL, NULL, array({key}))"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_default_row(
    rows: DataFrame, key: str, default: Mapping[str, object]
) -> DataFrame:
    """Append a row with the ``default`` values, and nulls elsewhere, unless its key exists."""
    match_count_df = rows.where(F.col(key) == default[key]).agg(
        F.count("*").alias("holders")
    )
    default_cols = [F.lit(value).alias(column) for column, value in default.items()]
    return union_by_name(
        [rows, match_count_df.where(F.col("holders") == 0).select(default_cols)]
    )
