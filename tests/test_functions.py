import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.functions import dates, money, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return assert_cases


def test_folding_lowercases_and_strips_accents_but_preserves_whitespace(check):
    cases = {
        "PEÑA": "pena",
        "Pen\u0303a": "pena",
        " José S.A. ": " jose s.a. ",
        "Việt": "viet",
        "贸易": "贸易",
        "": "",
        None: None,
    }
    check(text.folded, cases)


def test_folding_matches_for_composed_and_decomposed_characters(spark):
    forms = [
        (char, unicodedata.normalize("NFD", char)) for char in map(chr, range(0x110000))
    ]
    pairs_df = spark.createDataFrame(
        [pair for pair in forms if pair[0] != pair[1]],
        "composed string, decomposed string",
    )
    assert (
        pairs_df.where(
            text.folded(pairs_df.composed) != text.folded(pairs_df.decomposed)
        ).collect()
        == []
    )


def test_folding_handles_mixed_script_names(check):
    cases = {
        "\u212bngel": "angel",
        "A\u30ac": "a\u30ab",
        "É😀\ud55c ": "e😀\u1112\u1161\u11ab ",
    }
    check(text.folded, cases)


def test_spanish_folding_preserves_enye_and_leading_spaces(check):
    cases = {
        "1-Ñ  ": "1-ñ",
        "1-N\u0303": "1-ñ",
        "1-N": "1-n",
        " 1-Á": " 1-a",
        "1\t": "1\t",
        None: None,
    }
    check(text.folded_spanish, cases)


def test_plain_name_keeps_only_ascii_letters_and_digits(check):
    check(text.plain_name, {'"Añil" & Cía. 2': "anilcia2", "贸易": "", None: None})


def test_person_name_fallback_requires_paternal_and_given_names(spark):
    people_df = spark.createDataFrame(
        [
            ("Full", None, None, None),
            (None, "Rojas", None, "Ana"),
            (None, None, "Paz", "Ana"),
        ],
        "full string, paternal string, maternal string, given string",
    )
    names = people_df.select(text.person_name(*map(F.col, people_df.columns))).collect()
    assert [name for (name,) in names] == ["Full", "Rojas  Ana", None]


def test_month_parsers_differ_in_strictness(check):
    expected_months = {
        "jULIO": (7, 7, 7),
        "007": (None, 7, 7),
        "12": (None, 12, 12),
        "13": (None, None, None),
        "0": (None, None, None),
        "9" * 30: (None, None, None),
        "Julio ": (None, None, 1),
        "7\n": (None, None, 1),
        "Setiembre": (None, None, 1),
        None: (None, None, 1),
    }
    for index, parser in enumerate(
        [dates.named_month, dates.written_month, dates.assumed_month]
    ):
        check(
            parser,
            {raw_value: months[index] for raw_value, months in expected_months.items()},
        )


def test_iso_day_parses_only_valid_iso_dates(check):
    invalid_dates = [
        "2025-02-29",
        "2025-2-3",
        "03/02/2025",
        "2025-02-03 ",
        "2025-02-03T10",
        "0000-01-01",
    ]
    check(
        dates.iso_day, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    )


def test_month_index_round_trips_to_first_of_month(check):
    cases = {date(2024, 12, 31): date(2024, 12, 1), date(2025, 1, 1): date(2025, 1, 1)}
    check(lambda day: dates.month_index_to_date(dates.month_index(day)), cases, "date")


def test_tax_rounds_half_away_from_zero(check):
    cases = {Decimal("0.50"): Decimal("0.07"), Decimal("-0.50"): Decimal("-0.07")}
    check(
        lambda amount: money.compute_tax(amount, money.VAT_RATE), cases, "decimal(18,2)"
    )


def test_float_sum_is_exact_to_the_cent(spark):
    amounts_df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "amount double")
    assert amounts_df.agg(money.sum_as_decimal("amount", 2)).first()[0] == 0.3


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_large_float_sum_is_independent_of_partitioning(spark, partitions):
    ids_df = spark.range(20_000, numPartitions=partitions)
    amounts_df = ids_df.selectExpr("CAST(10000000 + id * 0.00001 AS DOUBLE) AS amount")
    assert (
        amounts_df.agg(money.sum_as_decimal("amount", 5)).first()[0]
        == 200_000_001_999.9
    )
