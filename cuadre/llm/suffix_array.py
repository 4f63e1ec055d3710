"""A distributed suffix array over many sequences, built by prefix doubling on DataFrames.

Each iteration ranks the distinct pairs of a suffix's rank and the rank of the suffix at the
current offset, doubling the prefix length that a rank represents. Identical suffixes share a rank,
so duplicates collapse into one array entry. The rank table of every level is retained, so the
longest common prefix (LCP) of any two suffixes can be computed top-down with one lookup per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.corpus import store, materialize_with_metric
from cuadre.operators.joins import skew_join
from cuadre.sources.scratch import release

# Rank for positions past the end of a sequence. It sorts before all real ranks.
_END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    """``suffixes`` holds the input rows, each with the ``rank`` of the suffix that starts there.

    Ranks are not consecutive. ``symbol`` is the rank of a suffix's first symbol alone.
    """

    suffixes: DataFrame
    _levels: list[DataFrame]
    _stored: DataFrame

    @classmethod
    def of(
        cls, symbols: DataFrame, sequence_keys: Sequence[str], position_col: str
    ) -> SuffixArray:
        """Build the suffix array. Each row's symbol is the bigint pair (``head``, ``tail``)."""
        window = Window.partitionBy(*sequence_keys).orderBy(position_col)
        df, levels, previous_count = symbols, [], None
        while True:
            ranks, rank_count = _rank_pairs(df)
            if rank_count == previous_count:
                release(ranks)
                break
            ranked_df = skew_join(df, ranks, ["head", "tail"], "inner")
            next_rank = F.lead("rank", 1 << len(levels), _END_SENTINEL).over(window)
            pair_cols = {"head": F.col("rank"), "tail": next_rank}
            doubled_df = ranked_df.withColumns(
                pair_cols if levels else {**pair_cols, "symbol": F.col("rank")}
            )
            previous_df = df
            df, unfinished_count = materialize_with_metric(
                doubled_df.drop("rank"),
                "suffixes",
                F.count_if(F.col("tail") != _END_SENTINEL),
            )
            if levels:
                release(previous_df)
            levels.append(ranks)
            previous_count = rank_count
            if not unfinished_count:
                break
        return cls(df.withColumnRenamed("head", "rank").drop("tail"), levels, df)

    def with_common_prefix(
        self, df: DataFrame, left_rank_col: str, right_rank_col: str
    ) -> DataFrame:
        """Add ``lcp``, the longest common prefix length of two suffixes with different ranks."""
        df = df.withColumns(
            {"_a": F.col(left_rank_col), "_b": F.col(right_rank_col), "lcp": F.lit(0)}
        )
        # Resolved pairs get a rank-specific negative join key that matches nothing at lower levels.
        unmatched_key = _END_SENTINEL - 1 - F.col(left_rank_col)
        for level in range(len(self._levels) - 1, 0, -1):
            for side in ("_a", "_b"):
                rank_pairs = self._levels[level].toDF(
                    f"{side}_head", f"{side}_tail", side
                )
                df = skew_join(df, rank_pairs, side)
            same_head = F.col("_a_head") == F.col("_b_head")
            next_ranks = {
                side: F.when(same_head, F.col(f"{side}_tail")).otherwise(
                    F.col(f"{side}_head")
                )
                for side in ("_a", "_b")
            }
            df = df.withColumns(
                {
                    **{
                        side: F.when(rank > _END_SENTINEL, rank).otherwise(
                            unmatched_key
                        )
                        for side, rank in next_ranks.items()
                    },
                    "lcp": F.col("lcp")
                    + F.when(same_head, 1 << (level - 1)).otherwise(0),
                }
            ).drop("_a_head", "_a_tail", "_b_head", "_b_tail")
        return df.drop("_a", "_b")

    def longest_earlier_matches(self, members: DataFrame) -> DataFrame:
        """Find the innermost LCP interval each suffix shares with one at an earlier ``place``.

        ``members`` has one row per ``rank`` in the intervals to search, with ``first`` set to the
        minimum ``place`` in its interval. For every member except the earliest, the result has the
        length ``lcp`` of the longest prefix shared with an earlier member, and that prefix's
        ``first`` position. The length is found by binary search, so the number of iterations does
        not depend on how deeply intervals are nested.
        """
        df = members.selectExpr("rank", "place", "first", "0 AS lcp", "rank AS ahead")
        to_release = []
        for level in range(len(self._levels) - 1, 0, -1):
            df = store(
                _refine_lcp_intervals(df, self._levels[level], 1 << (level - 1)),
                "inner-intervals",
            )
            release(*to_release)
            to_release = [df]
        matches = store(
            df.where("place != first").select("rank", "first", "lcp"), "matches"
        )
        release(*to_release)
        return matches

    def release(self) -> None:
        """Delete the suffix array's materialized tables."""
        release(self._stored, *self._levels)


def _refine_lcp_intervals(
    df: DataFrame, rank_pairs: DataFrame, half_length: int
) -> DataFrame:
    """Move members that share the next ``half_length`` symbols into a nested interval.

    An interval is identified by ``first`` and ``lcp``, and ``ahead`` is the rank of the
    ``2 * half_length`` symbols after its prefix. The earliest member of a nested interval also
    remains in the outer interval as its representative.
    """
    split_df = skew_join(df, rank_pairs.toDF("head", "tail", "ahead"), "ahead")
    split_df = split_df.withColumn("head", F.coalesce("head", "ahead"))
    interval_keys = ["head", "first", "lcp"]
    leaders = split_df.groupBy(interval_keys).agg(
        F.min("place").alias("leader"), F.count("*").alias("size")
    )
    joined_df = skew_join(split_df, leaders.where("size > 1"), interval_keys)

    # Exhausted suffixes get a rank-specific negative join key that matches nothing at lower levels.
    tail_rank = F.when(F.col("tail") > _END_SENTINEL, F.col("tail")).otherwise(
        _END_SENTINEL - 1 - F.col("rank")
    )
    outer_interval = F.struct("first", "lcp", F.col("head").alias("ahead"))
    inner_interval = F.struct(
        F.col("leader").alias("first"),
        (F.col("lcp") + half_length).alias("lcp"),
        tail_rank.alias("ahead"),
    )
    intervals = F.array(
        F.when(F.expr("leader IS NULL OR leader = place"), outer_interval),
        F.when(F.col("leader").isNotNull(), inner_interval),
    )
    return joined_df.select("rank", "place", F.inline(F.array_compact(intervals)))


def _rank_pairs(df: DataFrame) -> tuple[DataFrame, int]:
    """Rank the distinct (``head``, ``tail``) pairs in sort order and return them with a count."""
    pairs = df.select("head", "tail").distinct()
    sorted_pairs = pairs.repartitionByRange("head", "tail").sortWithinPartitions(
        "head", "tail"
    )
    ranks = sorted_pairs.withColumn("rank", F.monotonically_increasing_id())
    return materialize_with_metric(ranks, "ranks", F.count("*"))
