"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

Each document is a sequence of line hashes. The *minimum prefix* at a position (the ``opening``
column) is the shortest run starting there that has a non-blank line and at least ``min_chars``
characters, including newlines. Suffixes with the same minimum prefix form a suffix array interval
in which every longest common prefix (LCP) is at least that long. All but the earliest of them start
a duplicate run. Its length is the LCP of the innermost interval that the suffix shares with any
earlier one, and the entire run is removed.

A unique line cannot be part of a repeat, so only the *segments* between unique lines (the
``stretch`` column) are considered. A segment identical to an earlier one is a duplicate in full.
Only the remaining segments are suffix-sorted, after dropping lines that are unique among them, so
a group of exact duplicates adds nothing to the suffix array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.corpus import (
    DOCUMENT_KEY,
    clean_text,
    join_results,
    bind_once,
    store,
    text_hash,
    texts,
)
from cuadre.llm.suffix_array import SuffixArray
from cuadre.operators.joins import skew_join, union_by_name
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.scratch import release

_SEGMENT_KEY = [*DOCUMENT_KEY, "stretch"]
_LINE_HASH_COLUMNS = ["head", "tail"]


def remove_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text`` and add a ``removed_runs`` column.

    Lines are split on ``\\n`` and compared exactly, both within and across documents. Each removed
    run records its ``line`` (0-based) and ``n_lines``, and the ``first_doc_id`` and ``first_line``
    of its first occurrence. Runs may overlap, but none is contained in another.

    Runs must have at least ``min_chars`` characters; by default any length qualifies. Blank lines
    are paragraph separators, so they are only removed as part of a run with a non-blank line.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by line; texts that share an id are
    ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Null texts stay null, a text with all lines removed becomes empty, and texts are
    processed in full regardless of length. Other columns are preserved, but an existing
    ``removed_runs`` column is overwritten. Empty input yields empty output.
    """
    row = F.col("row").withField("removed_runs", F.coalesce("removed_runs", F.array()))
    return (
        _remove_duplicate_runs(docs, min_chars).select(row.alias("row")).select("row.*")
    )


def deduplicate_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no column and drop rows left blank by the removal."""
    should_keep = F.col("removed_runs").isNull() | F.col("row.text").rlike(r"\S")
    return _remove_duplicate_runs(docs, min_chars).where(should_keep).select("row.*")


def repeated_runs(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return the ``removed_runs`` of each document that contains a duplicate run."""
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    segments_df = _find_repeated_segments(docs, min_chars)
    original_lines_df = segments_df.where(_place() == F.col("original")).select(
        *DOCUMENT_KEY, F.inline("lines")
    )
    partial_dups_df = _find_maximal_duplicates(original_lines_df, min_chars)
    duplicates_df = union_by_name(
        [partial_dups_df, _find_duplicate_segments(segments_df, partial_dups_df)]
    )

    first_cols = [
        F.col(f"first.{name}").alias(f"first_{name}") for name in ("doc_id", "line")
    ]
    sorted_runs = F.sort_array(F.collect_list(F.struct("line", "n_lines", *first_cols)))
    runs_df = store(
        duplicates_df.groupBy(DOCUMENT_KEY).agg(sorted_runs.alias("removed_runs")),
        "repeated-runs",
    )
    release(segments_df, partial_dups_df)
    return runs_df


def _remove_duplicate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each input as a ``row`` struct with deduplicated text, plus nullable ``removed_runs``."""
    runs_df = repeated_runs(docs, min_chars)
    removed_runs = runs_df["removed_runs"]
    deduped_text = bind_once(
        F.split(clean_text(docs), "\n"),
        lambda lines: _join_remaining_lines(lines, removed_runs),
    )
    text = F.when(removed_runs.isNull(), docs["text"]).otherwise(deduped_text)
    row = F.struct(docs["*"]).withField("text", text).alias("row")
    return join_results(docs, runs_df, "left").select(row, removed_runs)


def _place() -> Column:
    """Return the sort key that orders occurrences by document (null ids last) and ``line``."""
    return F.struct(F.col("doc_id").isNull().alias("last"), *DOCUMENT_KEY, "line")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per ``line``, with a 128-bit hash in ``head`` and ``tail``.

    ``chars`` is the line length including the newline, and ``visible`` is true for non-blank lines.
    """
    lines_df = texts(docs, text_hash(docs)).select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    return lines_df.select(
        *DOCUMENT_KEY,
        "line",
        F.xxhash64("content").alias("head"),
        F.xxhash64(F.lit("tail"), "content").alias("tail"),
        (F.length("content") + 1).alias("chars"),
        F.col("content").rlike(r"\S").alias("visible"),
    )


def _get_candidate_segments(lines_df: DataFrame) -> DataFrame:
    """Keep possibly duplicated lines and give consecutive ones the same ``stretch`` (segment id).

    Comparing 64 bits of the hash is enough here, since false positives match nothing downstream.
    """
    repeated_hashes_df = (
        lines_df.groupBy("head").count().where("count > 1").select("head")
    )
    candidates_df = skew_join(
        lines_df, repeated_hashes_df.hint("shuffle_hash"), "head", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(DOCUMENT_KEY).orderBy("line"))
    return candidates_df.distinct().withColumn("stretch", F.col("line") - row_number)


def _find_repeated_segments(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each segment with a minimum prefix, with its start ``line``, ``n_lines`` and ``lines``.

    ``original`` is the position of the earliest identical segment, which may be the segment itself.
    """
    lines_df = store(_explode_lines(docs), "lines")
    grouped_df = (
        _get_candidate_segments(lines_df)
        .groupBy(_SEGMENT_KEY)
        .agg(
            F.min("line").alias("line"),
            F.count("*").cast("int").alias("n_lines"),
            F.sum("chars").alias("chars"),
            F.bool_or("visible").alias("visible"),
            F.sort_array(
                F.collect_list(
                    F.struct("line", *_LINE_HASH_COLUMNS, "chars", "visible")
                )
            ).alias("lines"),
        )
    )
    hashed_df = grouped_df.withColumns(
        {name: F.xxhash64(f"lines.{name}") for name in _LINE_HASH_COLUMNS}
    )
    is_eligible = F.col("visible") & (F.col("chars") >= min_chars)
    hashed_df = store(hashed_df.where(is_eligible).drop("visible"), "named-stretches")
    originals_df = hashed_df.groupBy(_LINE_HASH_COLUMNS).agg(
        F.min(_place()).alias("original")
    )
    segments_df = store(
        skew_join(hashed_df, originals_df, _LINE_HASH_COLUMNS, "inner").drop(
            *_LINE_HASH_COLUMNS
        ),
        "stretches",
    )
    release(lines_df, hashed_df)
    return segments_df


def _find_duplicate_segments(
    segments_df: DataFrame, partial_dups_df: DataFrame
) -> DataFrame:
    """Return segments identical to an earlier one, with the position of their ``first`` occurrence.

    This is the ``original`` segment, unless ``partial_dups_df`` shows that the entire original is
    itself a duplicate of part of a longer segment.
    """
    sources_df = partial_dups_df.select(_place().alias("original"), "n_lines", "first")
    duplicates_df = segments_df.where(_place() != F.col("original"))
    return skew_join(duplicates_df, sources_df, ["n_lines", "original"]).select(
        *DOCUMENT_KEY, "line", "n_lines", F.coalesce("first", "original").alias("first")
    )


def _find_maximal_duplicates(lines_df: DataFrame, min_chars: int) -> DataFrame:
    """Return duplicate runs not contained in another, with ``n_lines`` and the ``first`` occurrence."""
    symbols_df = store(
        _with_min_prefix_lengths(_get_candidate_segments(lines_df), min_chars),
        "symbols",
    )
    suffix_array = SuffixArray.of(symbols_df, _SEGMENT_KEY, "line")
    suffixes_df = suffix_array.suffixes.where(F.col("opening").isNotNull()).withColumn(
        "place", _place()
    )
    entries_df = _with_lcp_intervals(suffix_array, suffixes_df)
    matches_df = suffix_array.longest_earlier_matches(
        _filter_shared_intervals(entries_df)
    )

    run_end = F.col("line") + F.col("n_lines")
    preceding_window = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates_df = _find_duplicate_suffixes(suffixes_df, entries_df, matches_df)
    duplicates_df = duplicates_df.withColumn(
        "covered", F.zeroifnull(F.max(run_end).over(preceding_window))
    )
    maximal_df = store(
        duplicates_df.where(run_end > F.col("covered")).drop("covered"),
        "maximal-copies",
    )
    release(symbols_df, entries_df, matches_df)
    suffix_array.release()
    return maximal_df


def _with_min_prefix_lengths(lines_df: DataFrame, min_chars: int) -> DataFrame:
    """Add ``remaining`` and ``opening`` to each line, dropping segments shorter than ``min_chars``.

    ``remaining`` is the number of lines from this one to the end of the segment. ``opening`` is
    the length in lines of the minimum prefix, or null if the rest of the segment has none.
    """
    segment_window = Window.partitionBy(_SEGMENT_KEY)
    lines_df = lines_df.withColumn(
        "offset", F.sum("chars").over(segment_window.orderBy("line")) - F.col("chars")
    )
    total_chars = F.sum("chars").over(segment_window)
    lines_to_min_chars = F.count("*").over(
        segment_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    reverse_window = segment_window.orderBy(F.desc("line"))
    lines_to_non_blank = (
        F.min(F.when(F.col("visible"), F.col("line"))).over(reverse_window)
        - F.col("line")
        + 1
    )
    has_min_prefix = lines_to_non_blank.isNotNull() & (
        total_chars - F.col("offset") >= min_chars
    )
    lengths_df = lines_df.withColumns(
        {
            "total": total_chars,
            "remaining": F.max("line").over(segment_window) - F.col("line") + 1,
            "opening": F.when(
                has_min_prefix, F.greatest(lines_to_min_chars, lines_to_non_blank)
            ),
        }
    )
    return lengths_df.where(F.col("total") >= min_chars).drop(
        "total", "offset", "chars", "visible"
    )


def _with_lcp_intervals(suffix_array: SuffixArray, suffixes_df: DataFrame) -> DataFrame:
    """Return each ``rank`` with its earliest ``place`` and the LCP ``interval`` of its minimum prefix."""
    entries_df = suffixes_df.groupBy("rank", "symbol", "opening").agg(
        F.min("place").alias("place")
    )
    ordered_groups = OrderedGroups.of(entries_df, ["symbol"], "rank")
    adjacent_df = store(
        ordered_groups.with_earlier(
            previous=PrecedingAggregate.latest(F.col("rank"))
        ).rows,
        "adjacent",
    )
    has_previous = F.col("previous").isNotNull()
    lcp_df = suffix_array.with_common_prefix(
        adjacent_df.where(has_previous), "rank", "previous"
    )
    lcp_df = store(lcp_df, "common-prefixes")

    interval_start = F.when(F.zeroifnull("lcp") < F.col("opening"), F.col("rank"))
    ordered_groups = OrderedGroups.of(
        union_by_name([lcp_df, adjacent_df.where(~has_previous)]), ["symbol"], "rank"
    )
    intervals_df = ordered_groups.with_earlier(
        opened=PrecedingAggregate.maximum(interval_start)
    ).rows
    interval = F.coalesce(interval_start, "opened").alias("interval")
    intervals_df = store(intervals_df.select("rank", "place", interval), "intervals")
    release(adjacent_df, lcp_df)
    return intervals_df


def _filter_shared_intervals(entries_df: DataFrame) -> DataFrame:
    """Keep intervals with more than one entry, adding each interval's ``first`` position."""
    interval_stats_df = entries_df.groupBy("interval").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    return skew_join(entries_df, interval_stats_df.where("n > 1"), "interval", "inner")


def _find_duplicate_suffixes(
    suffixes_df: DataFrame, entries_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return suffixes that start a duplicate run, with its ``n_lines`` and ``first`` occurrence.

    Among identical suffixes, the earliest is a duplicate only for the length of its longest
    earlier match, if any. The others are duplicates in full.
    """
    ranks_df = skew_join(
        entries_df.selectExpr("rank", "place AS earliest"), matches_df, "rank"
    )
    duplicates_df = skew_join(suffixes_df, ranks_df, "rank", "inner").where(
        "place != earliest OR lcp IS NOT NULL"
    )
    return duplicates_df.selectExpr(
        *DOCUMENT_KEY,
        "line",
        "IF(place = earliest, lcp, remaining) AS n_lines",
        "IF(place = earliest OR lcp = remaining, first, earliest) AS first",
    )


def _join_remaining_lines(lines: Column, runs: Column) -> Column:
    """Concatenate the lines not covered by ``runs``, which must be in ascending order of end line."""

    def slice_gap(index: Column) -> Column:
        prev_run = F.get(runs, index - 1)
        next_run = F.get(runs, index)
        start = F.coalesce(prev_run["line"] + prev_run["n_lines"], F.lit(0))
        end = F.coalesce(next_run["line"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    return F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), slice_gap)), "\n"
    )
