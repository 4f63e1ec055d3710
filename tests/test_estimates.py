"""Compare estimates with exact results, using enough rows that the sketches must approximate."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cuadre.plans.estimates import purchases as estimates
from cuadre.sources.books import Books
from cuadre.statements import build_statement
from tests.support.compare import sort_rows, collect_sorted_rows, run_sql


@pytest.fixture
def many_purchases(spark):
    return spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, 1, id % 50) AS idempresa",
        "IF(id < 3, 2, NULLIF(id % 2, 0)) AS idcuenta",
        "make_date(2023 + id % 2, 1, 1) AS fechaprov",
        "pmod(hash(id), 90000) AS nitprov",
        "IF(id < 3, 9999999999999999.99 - id, hash(id) * 0.01)::DECIMAL(18, 2) AS totalfact",
    )


def assert_counts_are_close(estimated_rows, exact_rows):
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated_rows, exact_rows):
        assert abs(estimated_count - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_supplier_counts_on_large_groups(many_purchases):
    exact_df = many_purchases.cube("idempresa", F.year("fechaprov")).agg(
        F.count("*"), F.count_distinct("nitprov")
    )
    assert_counts_are_close(
        collect_sorted_rows(estimates.estimate_suppliers(many_purchases)),
        collect_sorted_rows(exact_df),
    )


def test_approx_supplier_counts_on_edge_case_data(spark, awkward_books):
    _, exact_rows = run_sql(awkward_books, build_statement("exact_distinct_suppliers"))
    estimated_df = estimates.approx_distinct_suppliers(spark, awkward_books)
    assert_counts_are_close(collect_sorted_rows(estimated_df), sort_rows(exact_rows))


def test_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, awkward_books, many_purchases
):
    for purchases_df in (many_purchases, Books.open(spark, awkward_books).purchases):
        amounts_by_account = defaultdict(list)
        non_null_df = purchases_df.dropna(subset="totalfact")
        for account, amount in collect_sorted_rows(
            non_null_df, "idcuenta", "totalfact"
        ):
            amounts_by_account[account].append(amount)
        estimated_rows = estimates.estimate_quantiles(purchases_df).collect()
        assert len(estimated_rows) == len(amounts_by_account)
        for account, count, *quantiles in estimated_rows:
            sorted_amounts = amounts_by_account[account]
            tolerance = 0.001 * count + 1
            assert count == len(sorted_amounts)
            for probability, value in zip((0.5, 0.9, 0.99), quantiles):
                min_rank = bisect_left(sorted_amounts, value) + 1
                max_rank = bisect_right(sorted_amounts, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= probability * count
                    <= max_rank + tolerance
                )
