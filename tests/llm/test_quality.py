import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadre.llm.corpus import read_table
from cuadre.llm.mcd import quantize_point, chi_squared_quantile, fit_mcd
from cuadre.llm.quality import (
    BASE_STATISTICS,
    evaluate_quality,
    filter_by_quality,
    compute_text_statistics,
)
from cuadre.llm.queries import quality_verdicts
from tests.llm.support import documents, make_edge_case_rows, prose, run_reference_sql
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)


def test_text_statistics_match_known_values(spark):
    eight_words = "a b c d e f g h"
    cases = {
        "": (0, 0, 0, 0, 0),
        " é😀\u00a0x\t#*$ \x0b<|>\r\n": (3, 10, 6, 0, 0),
        "a\n\n \na\na \n\n \na": (4, 4, 0, 2, 0),
        "x " * 8: (8, 8, 0, 0, 0),
        "x " * 9: (9, 9, 0, 0, 9),
        f"{eight_words} i 1 2 {eight_words} i 3": (21, 21, 0, 0, 18),
        f"{eight_words} 1 {eight_words.upper()}": (17, 17, 0, 0, 0),
    }
    stats_df = compute_text_statistics(
        documents(spark, enumerate(cases), clashing=False)
    )
    assert "Python" not in get_executed_plan(stats_df)
    assert [
        row[1:] for row in collect_sorted_rows(stats_df, "doc_id", *BASE_STATISTICS)
    ] == [*cases.values()]


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_squared_quantile(0.5, 5) == pytest.approx(4.351, abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers_and_identical_points(spark):
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = np.random.default_rng(3).multivariate_normal([5, -5], covariance, 2000)
    rows = [
        *((1, x, y) for x, y in inliers.tolist()),
        *[(1, 45.0, -45.0)] * 1000,
        *[(2, 1.0, 1.0)] * 9,
    ]
    points_df = spark.createDataFrame(rows, "group long, x double, y double")
    points_df = points_df.select(
        "group", quantize_point(F.col("x"), F.col("y")).alias("point")
    )
    contaminated_fit, constant_fit = sorted(
        fit_mcd(points_df, 2, support=0.6).collect()
    )
    assert contaminated_fit.n == 3000
    assert contaminated_fit.centre == pytest.approx([5, -5], abs=1)
    assert np.linalg.inv(
        np.reshape(contaminated_fit.precision, (2, 2))
    ) == pytest.approx(covariance, rel=0.2)
    assert (constant_fit.centre, constant_fit.precision) == ([1, 1], [1, 0, 0, 1])


def test_outliers_are_detected_per_group(spark):
    def make_pipe_delimited_text(seed):
        return prose(seed).replace(" ", " | ")

    # Synthetic low-quality texts.
    low_quality_texts = [
        make_pipe_delimited_text(0),
        prose(0).upper(),
        " ".join(w for w in prose(0, 9).split() for _ in range(7)),
    ]
    inlier_rows = [
        *((n, prose(n), "en", "news") for n in range(100)),
        *((100 + n, make_pipe_delimited_text(n), "en", "tables") for n in range(55)),
        (200, prose("small group"), "en", "letters"),
        (201, prose("no labels"), None, None),
    ]
    outlier_rows = [
        (100 + n, text, "en", "news") for n, text in enumerate(low_quality_texts)
    ]
    docs_df = documents(spark, inlier_rows + outlier_rows)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(filtered_df, "doc_id", "text", "lang", "source"),
        inlier_rows,
    )


def test_evaluates_every_edge_case_row(spark):
    quality_df = evaluate_quality(documents(spark, make_edge_case_rows()))
    assert collect_sorted_rows(quality_df.where("n_words = 80"), "doc_id", "kept") == [
        (None, True),
        (9010, True),
        (9010, True),
        (9011, True),
        (9011, True),
    ]
    assert collect_sorted_rows(
        quality_df.where("base_failed"), "doc_id", "n_words", "kept", "distance"
    ) == [
        (doc_id, n_words, False, None)
        for doc_id, n_words in [
            (None, 0),
            (9000, 0),
            (9001, 0),
            (9002, 0),
            (9003, 1),
            (9005, 3),
        ]
    ]
    assert collect_sorted_rows(
        quality_df.where("doc_id = 9004"), "n_words", "base_failed"
    ) == [(30_000, False)]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_quality_labels(spark, sample_books):
    quality_df = quality_verdicts(spark, sample_books)
    actual = collect_sorted_rows(quality_df, "doc_id", *BASE_STATISTICS, "base_failed")
    assert_same_rows(actual, run_reference_sql("base_quality_statistics", sample_books))
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, sample_books, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05
