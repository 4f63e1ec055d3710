"""Quality filtering: fixed thresholds, then robust outlier detection per language and source.

Each document that passes the fixed thresholds is mapped to a feature vector of transformed text
statistics. Each group's distribution is estimated by minimum covariance determinant, which is
robust to outliers, and a document is rejected if its Mahalanobis distance is too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    bind_once,
    store,
    text_hash,
    texts,
)
from cuadre.llm.mcd import (
    quantize_point,
    chi_squared_quantile,
    fit_mcd,
    squared_mahalanobis,
)
from cuadre.operators.joins import skew_join

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Feature expressions, transformed to be nearly independent of text length. Each maps to its scale:
# the difference treated as normal variation even in a group where the feature is constant.
_FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "ln(1 + n_symbols / n_words)": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.025,
    "n_dup_lines / n_lines": 0.15,
    "n_repeat_words / n_words": 0.1,
}
_WHITESPACE = r"\x20\x09-\x0D"
_REPEAT_WINDOW_WORDS = 8


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support: float = 0.6,
    significance: float = 1e-4,
    min_group: int = 50,
) -> DataFrame:
    """Return each row's statistics, ``base_failed``, Mahalanobis ``distance`` and ``kept`` flag.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated n-grams; its distance is then null. All
    other texts contribute to the estimates, and are kept unless their p-value under a normal
    distribution is below ``significance``. A group with fewer than ``min_group`` such texts falls
    back to the next coarser grouping: its language, and then the whole corpus.

    A null or empty text has no words and fails. A null language or source is a regular group
    value. Long texts are not truncated, and texts at equal distances get the same result.
    Duplicate rows are each counted and each produce an output row. Other columns are not read,
    and an empty input gives an empty result.
    """
    levels = range(len(groups), -1, -1)
    scopes = F.array(*(_group_id(docs, groups[:level]) for level in levels)).alias(
        "scopes"
    )
    stats = store(
        compute_text_statistics(texts(docs, text_hash(docs), scopes)), "statistics"
    )
    base_failed = F.expr(f"n_words < {max(min_words, 1)}") | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    point = quantize_point(
        *(F.expr(feature) / scale for feature, scale in _FEATURES.items())
    )
    df = stats.withColumns(
        {"base_failed": base_failed, "point": F.when(~base_failed, point)}
    )

    points = store(df.where(~base_failed).select("scopes", "point"), "points")
    fits = fit_mcd(
        points.select(F.explode("scopes").alias("group"), "point"),
        len(_FEATURES),
        support,
    )
    for index, level in enumerate(levels):
        eligible_fits = fits.where(F.col("n") >= (min_group if level else 0))
        eligible_fits = eligible_fits.select(
            "group", F.struct("centre", "precision").alias(f"fit_{level}")
        )
        df = skew_join(
            df.withColumn("group", F.col("scopes")[index]), eligible_fits, "group"
        )
    fit = F.coalesce(*(f"fit_{level}" for level in levels))
    df = df.withColumns({"centre": fit["centre"], "precision": fit["precision"]})
    df = df.withColumn(
        "distance", F.round(F.sqrt(squared_mahalanobis(len(_FEATURES))), 6)
    )

    threshold = chi_squared_quantile(1 - significance, len(_FEATURES)) ** 0.5
    is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(False)).alias("kept")
    group = F.col("scopes")[0].alias("group")
    return df.select(
        *DOCUMENT_KEY, group, *BASE_STATISTICS, "base_failed", is_inlier, "distance"
    )


def filter_by_quality(
    docs: DataFrame, groups: Sequence[str] = ("lang", "source"), **options
) -> DataFrame:
    """Return the unmodified rows that pass ``evaluate_quality`` with the same arguments."""
    rejected = evaluate_quality(docs, groups, **options).where("NOT kept")
    rejected = store(rejected.select(*DOCUMENT_KEY, "group").distinct(), "rejected")
    return join_results(
        docs, rejected, "left_anti", _group_id(docs, groups) == rejected["group"]
    )


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its counts, splitting words on ASCII whitespace and lines on ``\\n``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any 8-gram that occurs more than once in the text.
    """
    words = F.regexp_extract_all("text", F.lit(f"[^{_WHITESPACE}]+"), 0)
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    tokenized = df.withColumns({"words": words, "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    stats = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return stats.drop("text", "words", "lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted and compared as strings.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (_REPEAT_WINDOW_WORDS - 1))
    ngram_hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(hashes, start, _REPEAT_WINDOW_WORDS)),
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, _REPEAT_WINDOW_WORDS), " ").alias(
                "text"
            ),
            start.alias("at"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = F.transform(
            repeated_starts,
            lambda start, index: F.get(repeated_starts, index + 1) - start,
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WINDOW_WORDS)),
        )

    exact_count = bind_once(
        bind_once(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(words) - (
        _REPEAT_WINDOW_WORDS - 1
    )
    return (
        F.when(F.size(words) <= _REPEAT_WINDOW_WORDS, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )


def _group_id(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return a null-safe hash of the grouping columns."""
    hash_inputs = [
        expr for name in columns for expr in (docs[name].isNull(), docs[name])
    ]
    return F.xxhash64(F.lit(len(columns)), *hash_inputs)
