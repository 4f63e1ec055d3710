import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cuadre.plans.audit import payment_matching
from cuadre.plans.audit.bank_cover import (
    ACCOUNT_KEY,
    get_all_invoices,
    with_invoice_kind,
)
from cuadre.sources.books import Books
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.work import track_shuffled_rows


def reference_fifo_allocation(invoices, payments):
    balances = {invoice_id: amount for _, _, invoice_id, amount in invoices}
    for payment_party, paid_on, payment_id, funds in sorted(payments):
        for invoice_party, issued_on, invoice_id, _ in sorted(invoices):
            if (
                invoice_party == payment_party
                and issued_on <= paid_on
                and (allocated := min(funds, balances[invoice_id]))
            ):
                balances[invoice_id] -= allocated
                funds -= allocated
                yield payment_id, invoice_id, allocated
        if funds:
            yield payment_id, None, funds


def test_oldest_first_matches_sequential_fifo_reference(spark):
    rng = random.Random(4)

    def generate_entries(count):
        days = [date(2025, 1, 1) + timedelta(rng.randrange(30)) for _ in range(count)]
        return [
            (
                rng.choice([1, 1, 1, 2, 3]),
                day,
                entry_id,
                Decimal(rng.randrange(1, 9)) / 2,
            )
            for entry_id, day in enumerate(days)
        ]

    def make_df(rows, key_col, amount_col):
        schema = f"nit_contraparte bigint, day date, {key_col} bigint, {amount_col} decimal(18,2)"
        return spark.createDataFrame(rows, schema).selectExpr(
            "*", "1L AS idempresa", "'venta' AS kind"
        )

    invoices = generate_entries(150)
    payments = generate_entries(150)
    matches = payment_matching.match_oldest_first(
        make_df(invoices, "invoice_id", "owed"), make_df(payments, "payment", "funds")
    )
    expected = sort_rows(reference_fifo_allocation(invoices, payments))
    assert (
        collect_sorted_rows(matches, "payment", "invoice_id", "allocated") == expected
    )


def test_amount_matching_takes_precedence_over_fifo_allocation(spark, make_books):
    invoice = {"idpuntoventa": 1, "nitprov": 5, "fechaprov": "2025-03-01"}
    payment = {
        "idempresa": 1,
        "nit_contraparte": 5,
        "tipo_transaccion": "Compra",
        "fecha": "2025-03-09",
    }
    books = make_books(
        puntoventa=[{"idempresa": 1}],
        compra=[
            {**invoice, "numfact": 1, "totalfact": 500},
            {**invoice, "totalfact": 100},
        ],
        bancarizacion_detalle=[
            {**payment, "monto_percibido": 430, "numfact": 1},
            *(
                {**payment, "monto_percibido": amount}
                for amount in ("33.33", "33.33", "33.34", 80)
            ),
            {**payment, "monto_percibido": 100, "fecha": "2025-02-28"},
        ],
    )
    matches = payment_matching.payment_auto_matching(spark, books)
    assert collect_sorted_rows(
        matches, "payment_id", "invoice_id", F.col("allocated").cast("int"), "method"
    ) == [
        (2, 2, 33, "instalment"),
        (3, 2, 33, "instalment"),
        (4, 2, 33, "instalment"),
        (5, None, 10, "unapplied"),
        (5, 1, 70, "oldest_first"),
        (6, None, 100, "unapplied"),
    ]


def test_equal_amounts_match_one_to_one_and_lump_sums_settle_multiple_invoices(
    spark, make_books
):
    invoices = {
        "2023-03-01": [5000],
        "2025-03-01": [700],
        "2025-03-02": [700],
        "2025-04-07": [11, 12, 14],
        "2025-05-31": [101, 103],
        "2025-06-01": [107, 2000],
        "2024-01-01": [333],
    }
    payment = {
        "idempresa": 1,
        "nit_contraparte": 5,
        "tipo_transaccion": "COMPRA",
        "fecha": "2025-07-01",
    }
    books = make_books(
        puntoventa=[{"idempresa": 1}],
        compra=[
            {"idpuntoventa": 1, "nitprov": 5, "fechaprov": day, "totalfact": amount}
            for day, amounts in invoices.items()
            for amount in amounts
        ],
        bancarizacion_detalle=[{**payment, "monto_percibido": 700}],
        extracto_bancario=[
            {**payment, "monto_percibido": paid} for paid in (700, 37, 210, 1980, 333)
        ],
    )
    matches = payment_matching.payment_auto_matching(spark, books)
    assert collect_sorted_rows(
        matches, "invoice_id", "payment_id", "allocated", "method"
    ) == [
        (2, 1, 700, "same_amount"),
        (3, 1, 700, "same_amount"),
        *(
            (invoice, 2, amount, "whole_month")
            for invoice, amount in [(4, 11), (5, 12), (6, 14)]
        ),
        (8, 3, 103, "several_invoices"),
        (9, 3, 107, "several_invoices"),
        (10, 4, 1980, "less_fee"),
        (11, 5, 333, "same_amount"),
    ]


def test_matches_consecutive_invoices_without_shuffling_unmatched_candidates(
    spark, make_books
):
    amounts = random.Random(5).sample(range(10**6, 10**9), 3000)
    runs = [range(0, 2), range(1021, 1025), range(2047, 2051), range(2997, 3000)]
    invoice = {"idpuntoventa": 1, "nitprov": 5, "fechaprov": "2025-03-01"}
    payment = {
        "idempresa": 1,
        "nit_contraparte": 5,
        "tipo_transaccion": "compra",
        "fecha": "2025-07-01",
    }
    books = make_books(
        puntoventa=[{"idempresa": 1}],
        compra=[{**invoice, "totalfact": amount} for amount in amounts],
        extracto_bancario=[
            {**payment, "monto_percibido": sum(amounts[n] for n in run)} for run in runs
        ],
    )
    with track_shuffled_rows(spark) as shuffled_row_counts:
        matches = payment_matching.payment_auto_matching(spark, books)
        matches = collect_sorted_rows(
            matches, "payment_id", "invoice_id", "allocated", "method"
        )
    assert matches == [
        (payment_id, n + 1, amounts[n], "several_invoices")
        for payment_id, run in enumerate(runs, start=1)
        for n in run
    ]
    assert sum(shuffled_row_counts) < 12 * len(amounts)


def test_allocations_preserve_payment_totals_and_never_overpay_invoices(
    spark, awkward_books
):
    books = Books.open(spark, awkward_books)
    paid, settled = Counter(), Counter()
    for row in payment_matching.payment_auto_matching(spark, books).collect():
        assert row["allocated"] > 0
        paid[row["source"], row["payment_id"]] += row["allocated"]
        if row["method"] != "unapplied":
            settled[row["kind"], row["invoice_id"]] += row["allocated"]
    unreferenced_df = payment_matching.uncited_payments(books)
    assert paid == dict(collect_sorted_rows(unreferenced_df, "payment", "funds"))
    invoices = payment_matching.open_invoices(
        get_all_invoices(books), books.payments
    ).collect()
    assert settled and settled <= Counter(
        {(i["kind"], i["invoice_id"]): i["owed"] for i in invoices}
    )


def test_recovers_matches_when_invoice_numbers_are_masked(spark, sample_books):
    books = Books.open(spark, sample_books)
    payments_df = with_invoice_kind(books.payments).where("monto_percibido > 0")
    ground_truth_df = payments_df.join(
        get_all_invoices(books), [*ACCOUNT_KEY, "numfact"]
    )
    expected = set(collect_sorted_rows(ground_truth_df, "iddetalle", "invoice_id"))

    books.payments = books.payments.withColumn("numfact", F.lit(None).cast("bigint"))
    matches = payment_matching.payment_auto_matching(spark, books)
    matches = matches.where(
        "source = 'bancarizacion_detalle' AND invoice_id IS NOT NULL"
    )
    masked_ids = {payment_id for payment_id, _ in expected}
    predicted = {
        pair
        for pair in collect_sorted_rows(matches, "payment_id", "invoice_id")
        if pair[0] in masked_ids
    }
    assert len(predicted & expected) >= 0.9 * len(expected)
    assert len(predicted & expected) >= 0.95 * len(predicted)

    amount_matches = set(
        collect_sorted_rows(
            matches.where("method <> 'oldest_first'"), "payment_id", "invoice_id"
        )
    )
    assert len(amount_matches & expected) >= 0.9 * len(expected)
    assert len(amount_matches & expected) >= 0.95 * len(amount_matches)
