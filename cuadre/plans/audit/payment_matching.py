"""Match bank payments that have no invoice reference to the invoices they most likely settle.

Payments and invoices are never cross joined within an account. They are unioned, sorted and
matched with running aggregates, so an account of any size costs one sort. Each invoice generates
many match candidates, so nearly all candidates whose amount was never paid are pruned at creation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY, MONEY_TOTAL, coalesce_zero
from cuadre.operators.dedup import first_per_key
from cuadre.operators.joins import skew_join, union_by_name
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.plans.audit.bank_cover import (
    ACCOUNT_KEY,
    get_all_invoices,
    with_payment_totals,
    with_invoice_kind,
)
from cuadre.sources.books import Books, Source
from cuadre.sources.schemas import id_column
from cuadre.sources.scratch import materialize

WALK_IN_BUYER = 0

# Typical bank fee, as a fraction of the amount.
BANK_FEE_RATE = Decimal("0.01")

# Sort by day. Within a day, invoices precede payments because their null payment sorts first.
_INVOICES_FIRST_ORDER = ["day", "payment", "invoice_id"]

# Ordered from highest to lowest confidence.
_MATCH_METHODS = [
    "same_amount",
    "whole_month",
    "several_invoices",
    "less_fee",
    "instalment",
]

_INVOICE_KEY = ["kind", "invoice_id"]
_CANDIDATE_KEY = ["kind", "method", "offer"]
_ALLOCATION_COLUMNS = ["payment", *ACCOUNT_KEY, "invoice_id", "allocated", "method"]

_BITMAP_WORDS = 32
_INVOICES_PER_BLOCK = 1024


def open_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return dated invoices of known accounts with a balance ``owed`` after referenced payments."""
    valid_invoices = invoices.dropna(subset=[*ACCOUNT_KEY, "day"]).where(
        (F.col("nit_contraparte") != WALK_IN_BUYER) & (F.col("amount") > 0)
    )
    owed = F.col("amount") - F.greatest("paid", F.lit(0))
    unsettled = with_payment_totals(valid_invoices, payments).where(owed > 0)
    return unsettled.select(
        *ACCOUNT_KEY, "invoice_id", "day", "amount", owed.cast(MONEY).alias("owed")
    )


def uncited_payments(books: Books) -> DataFrame:
    """Return statement lines and payments without an invoice number, where ``funds`` is positive.

    IDs can collide across the two tables, so ``payment`` is a struct of ``source`` and ``payment_id``.
    """
    sources = {
        "bancarizacion_detalle": books.payments.where(F.isnull("numfact")),
        "extracto_bancario": books.table("extracto_bancario"),
    }
    return union_by_name(
        with_invoice_kind(df).selectExpr(
            *ACCOUNT_KEY,
            f"struct('{name}' AS source, {id_column(name)} AS payment_id) AS payment",
            "to_date(fecha) AS day",
            "monto_percibido AS funds",
        )
        for name, df in sources.items()
    ).where(F.col("funds") > 0)


def _to_candidates(
    invoices: DataFrame, method: Column | str, part: Column, *key_cols: Column | str
) -> DataFrame:
    """Return each invoice's ``part`` of a candidate, the group of invoices sharing ``key_cols``."""
    return invoices.select(
        *ACCOUNT_KEY,
        "invoice_id",
        "day",
        "owed",
        F.lit(method).alias("method"),
        F.concat_ws("/", *key_cols).alias("offer"),
        part.cast(MONEY).alias("part"),
    ).where((F.col("part") > 0) & (F.col("part") <= F.col("owed")))


def _bitmap_position(amount: Column) -> tuple[Column, Column]:
    """Hash an amount to its word index and bit mask in the bitmap."""
    hashed = F.xxhash64(amount.try_cast(MONEY))
    word = F.pmod(F.shiftright(hashed, 6), _BITMAP_WORDS).cast("int")
    return word, F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, 64).cast("int")
    )


def _build_payment_bitmaps(payments: DataFrame) -> DataFrame:
    """Build a fixed-size bitmap (``marks``) of the payment amounts for each account."""
    word, bit = _bitmap_position(F.col("funds"))
    positions = payments.select(*ACCOUNT_KEY, word.alias("word"), bit.alias("bit"))
    words_sql = ", ".join(
        f"bit_or(IF(word = {i}, bit, 0))" for i in range(_BITMAP_WORDS)
    )
    return positions.groupBy(ACCOUNT_KEY).agg(F.expr(f"array({words_sql}) AS marks"))


def _bitmap_might_contain(amount: Column) -> Column:
    """Test whether an amount may have been paid. Allows false positives but no false negatives."""
    word, bit = _bitmap_position(amount)
    return F.col("marks")[word].bitwiseAND(bit) != 0


def _build_exact_candidates(invoices: DataFrame) -> DataFrame:
    return _to_candidates(invoices, "same_amount", F.col("owed"), "invoice_id")


def _build_fallback_candidates(
    invoices: DataFrame, payments: DataFrame, most_parts: int, fee_rate: Decimal
) -> DataFrame:
    """Build whole-month, consecutive-invoice, net-of-fee and instalment candidates."""
    owed = F.col("owed")
    amount = F.col("amount")
    position = F.col("place")
    splits = [
        (parts, nth)
        for parts in range(2, most_parts + 1)
        for nth in range(1, parts + 1)
    ]

    def build_candidate(
        method: str, funds: Column, *key_values: Column | int
    ) -> Column:
        key_array = (
            F.array(*map(F.lit, key_values)).cast("array<bigint>").alias("numbers")
        )
        return F.struct(
            F.lit(method).alias("way"),
            funds.cast(MONEY_TOTAL).alias("funds"),
            key_array,
        )

    candidates = [build_candidate("less_fee", (owed * (1 - fee_rate)).cast(MONEY))]
    for parts, nth in splits:
        # The last instalment absorbs the remainder from rounding the others down to cents.
        base_amount = F.floor(amount / parts, 2).cast(MONEY)
        instalment = (
            base_amount
            if nth < parts
            else (amount - base_amount * (parts - 1)).cast(MONEY)
        )
        candidates.append(build_candidate("instalment", instalment, parts, nth))
        candidates.append(
            build_candidate(
                "several_invoices", F.col(f"run_{parts}_{nth}"), parts, position - nth
            )
        )
    prefiltered = (
        _with_window_totals(invoices, payments, splits)
        .select("*", F.inline(F.array(*candidates)))
        .where(_bitmap_might_contain(F.col("funds")))
    )
    is_multi_invoice = F.col("way") == "several_invoices"
    key_prefix = F.when(is_multi_invoice, F.concat_ws("/", *ACCOUNT_KEY)).otherwise(
        F.col("invoice_id").cast("string")
    )
    part = F.when(is_multi_invoice, owed).otherwise(F.col("funds"))
    key_suffix = F.col("numbers")
    return union_by_name(
        [
            _to_candidates(
                _filter_paid_months(invoices, payments),
                "whole_month",
                owed,
                *ACCOUNT_KEY,
                "month",
            ),
            _to_candidates(
                prefiltered,
                F.col("way"),
                part,
                key_prefix,
                key_suffix.cast("array<string>"),
            ),
        ]
    )


def _filter_paid_months(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep the invoices of each ``month`` whose total equals a payment on the same account."""
    month_key = [*ACCOUNT_KEY, "month"]
    amount_key = [*ACCOUNT_KEY, "funds"]
    with_month = invoices.withColumn("month", F.trunc("day", "month"))
    monthly_totals = with_month.groupBy(month_key).agg(F.sum("owed").alias("funds"))
    paid_months = skew_join(
        monthly_totals, payments.select(amount_key).distinct(), amount_key, "left_semi"
    )
    return skew_join(with_month, paid_months.select(month_key), month_key, "left_semi")


def _with_window_totals(
    invoices: DataFrame, payments: DataFrame, splits: list[tuple[int, int]]
) -> DataFrame:
    """Add each invoice's position (``place``), account bitmap (``marks``) and sliding-window totals.

    ``run_<parts>_<nth>`` is the total owed on ``parts`` consecutive invoices, of which this is the
    ``nth``. Accounts are partitioned into blocks, and rows near a boundary are replicated to the
    adjacent block so that its windows are complete.
    """
    overlap = max((parts - 1 for parts, _ in splits), default=0)
    block_size = max(_INVOICES_PER_BLOCK, overlap + 1)
    block_key = [*ACCOUNT_KEY, "block"]
    ordered = OrderedGroups.of(invoices, ACCOUNT_KEY, "day", "invoice_id")
    replicated = ordered.with_earlier(place=PrecedingAggregate.count()).rows.withColumn(
        "block",
        F.expr(
            f"explode(sequence((place - {overlap}) DIV {block_size}, (place + {overlap}) DIV {block_size}))"
        ),
    )
    block_window = Window.partitionBy(block_key).orderBy("place")
    window_totals = {
        f"run_{parts}_{nth}": F.sum("owed").over(
            block_window.rowsBetween(1 - nth, parts - nth)
        )
        for parts, nth in splits
    }
    with_totals = replicated.withColumns(window_totals).where(
        f"block = place DIV {block_size}"
    )

    # Replicate the bitmap to each block so the join does not shuffle the invoices again.
    bitmaps = (
        invoices.groupBy(ACCOUNT_KEY)
        .count()
        .join(_build_payment_bitmaps(payments), ACCOUNT_KEY)
    )
    bitmaps = bitmaps.withColumn(
        "block", F.expr(f"explode(sequence(0L, (count - 1) DIV {block_size}))")
    )
    return with_totals.join(bitmaps.drop("count"), block_key)


def match_by_amount(candidate_parts: DataFrame, payments: DataFrame) -> DataFrame:
    """Match each payment to the latest preceding unmatched candidate with the same amount.

    Candidates may share invoices. Each invoice accepts matches in order of method confidence and
    then date, up to its outstanding balance. A match is kept only if all its invoices accept it.
    """
    candidate_parts = materialize(candidate_parts, "offered-parts")
    candidates = candidate_parts.groupBy(*ACCOUNT_KEY, "method", "offer").agg(
        F.sum("part").alias("funds"), F.max("day").alias("day")
    )
    method_rank = F.array_position(F.lit(_MATCH_METHODS), F.col("method"))
    best_matches = first_per_key(
        _pair_candidates_with_payments(candidates, payments), ["payment"], method_rank
    )
    matched_parts = skew_join(
        candidate_parts.drop("day"), best_matches, _CANDIDATE_KEY, "inner"
    )
    ranked = OrderedGroups.of(
        matched_parts.withColumn("sure", method_rank),
        _INVOICE_KEY,
        "sure",
        "day",
        "payment",
    )
    ranked = ranked.with_earlier(taken=PrecedingAggregate.total(F.col("part"))).rows
    rejected = ranked.where("taken + part > owed").select("payment")
    accepted = skew_join(ranked, rejected.distinct(), "payment", "left_anti")
    return accepted.withColumnRenamed("part", "allocated").select(_ALLOCATION_COLUMNS)


def _pair_candidates_with_payments(
    candidates: DataFrame, payments: DataFrame
) -> DataFrame:
    """Pair candidates with payments in LIFO order within each account, amount and method.

    A running count tracks the stack depth: a candidate increments it and a payment decrements it.
    Each payment pairs with the last candidate pushed at the depth that the payment pops.
    """
    amount_key = [*ACCOUNT_KEY, "funds"]
    match_key = [*ACCOUNT_KEY, "funds", "method"]
    candidates = skew_join(
        candidates, payments.select(amount_key).distinct(), amount_key, "left_semi"
    )
    candidates = materialize(candidates, "offers")
    eligible_payments = skew_join(
        payments, candidates.select(match_key).distinct(), amount_key, "inner"
    )
    sort_cols = ["day", "payment", "offer"]
    depth_delta = F.when(F.isnull("payment"), 1).otherwise(-1)
    events = OrderedGroups.of(
        union_by_name([candidates, eligible_payments]), match_key, *sort_cols
    )
    with_depth = events.with_earlier(
        level=PrecedingAggregate.total(depth_delta)
    ).rows.withColumn("level", F.col("level") + F.greatest(depth_delta, F.lit(0)))
    paired = OrderedGroups.of(with_depth, [*match_key, "level"], *sort_cols)
    paired = paired.with_earlier(taken=PrecedingAggregate.latest(F.col("offer"))).rows
    return paired.selectExpr(
        "kind", "method", "taken AS offer", "payment", "day"
    ).dropna()


def match_oldest_first(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate payments to each account's open invoices in FIFO order. Any excess is 'unapplied'.

    Invoices and payments are each mapped to consecutive spans of their cumulative amount. Each
    overlap between an invoice span and a payment span is an allocation.
    """
    spans = materialize(_build_cumulative_spans(invoices, payments), "spans")
    max_payment_end = (
        spans.where(F.isnotnull("payment"))
        .groupBy(ACCOUNT_KEY)
        .agg(F.max("end").alias("reach"))
    )
    covered_spans = skew_join(spans, max_payment_end, ACCOUNT_KEY, "inner").where(
        F.col("start") < F.least("end", "reach")
    )
    applied = _compute_span_overlaps(covered_spans).withColumn(
        "method", F.lit("oldest_first")
    )
    unapplied = spans.where(F.col("unapplied") > 0).withColumns(
        {"allocated": F.col("unapplied"), "method": F.lit("unapplied")}
    )
    return union_by_name([applied, unapplied]).select(_ALLOCATION_COLUMNS)


def _build_cumulative_spans(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the cumulative ``start`` and ``end`` of each invoice and payment within its account.

    Any amount paid beyond the total invoiced to date is ``unapplied`` and excluded from the span.
    The cumulative unapplied amount equals the running maximum of the overpayment.
    """
    funds = F.col("funds")
    prior_unapplied = coalesce_zero("set_aside")
    overpayment = F.greatest(F.col("paid") + funds - F.col("invoiced"), F.lit(0))
    ledger = (
        OrderedGroups.of(
            union_by_name([invoices, payments]), ACCOUNT_KEY, *_INVOICES_FIRST_ORDER
        )
        .with_earlier(
            invoiced=PrecedingAggregate.total(F.col("owed")),
            paid=PrecedingAggregate.total(funds),
        )
        .with_earlier(set_aside=PrecedingAggregate.maximum(overpayment))
        .rows.withColumn(
            "unapplied", F.greatest(overpayment - prior_unapplied, F.lit(0)).cast(MONEY)
        )
    )
    start = F.when(funds.isNull(), F.col("invoiced")).otherwise(
        F.col("paid") - prior_unapplied
    )
    length = F.coalesce(funds - F.col("unapplied"), "owed")
    return ledger.select(
        *ACCOUNT_KEY,
        "payment",
        "invoice_id",
        "unapplied",
        start.cast(MONEY_TOTAL).alias("start"),
        (start + length).cast(MONEY_TOTAL).alias("end"),
    )


def _compute_span_overlaps(spans: DataFrame) -> DataFrame:
    """Compute the overlap of the active payment span and invoice span at the start of each span."""
    current_span = {
        key: F.when(F.isnotnull(key), F.struct(F.col(key).alias("id"), "end"))
        for key in ("payment", "invoice_id")
    }
    ordered_spans = OrderedGroups.of(
        spans, ACCOUNT_KEY, "start", "payment"
    ).with_earlier(
        paying=PrecedingAggregate.latest(current_span["payment"]),
        invoice=PrecedingAggregate.latest(current_span["invoice_id"]),
    )
    payment = F.coalesce(current_span["payment"], "paying")
    invoice = F.coalesce(current_span["invoice_id"], "invoice")
    overlap = F.least(payment["end"], invoice["end"]) - F.col("start")
    return ordered_spans.rows.where(payment.isNotNull() & (overlap > 0)).select(
        *ACCOUNT_KEY,
        payment["id"].alias("payment"),
        invoice["id"].alias("invoice_id"),
        overlap.cast(MONEY).alias("allocated"),
    )


def allocate_payments(
    invoices: DataFrame, payments: DataFrame, most_parts: int, fee_rate: Decimal
) -> DataFrame:
    """Allocate ``uncited_payments`` to ``open_invoices``, first by amount and then in FIFO order.

    A payment's allocations sum to exactly its amount, no invoice receives more than its
    outstanding balance, and no invoice is matched to a payment dated before it.
    """
    payments = materialize(payments, "uncited-payments")
    invoices = skew_join(
        invoices, _build_payment_bitmaps(payments), ACCOUNT_KEY, "inner"
    )
    invoices = invoices.withColumn("marked", _bitmap_might_contain(F.col("owed"))).drop(
        "marks"
    )
    invoices = materialize(invoices, "open-invoices")
    candidates = _build_exact_candidates(invoices.where("marked"))
    exact_matches, invoices, payments = _allocate_candidates(
        candidates, invoices.drop("marked"), payments
    )

    invoices = materialize(invoices, "open-invoices")
    candidates = _build_fallback_candidates(invoices, payments, most_parts, fee_rate)
    fallback_matches, invoices, payments = _allocate_candidates(
        candidates, invoices, payments
    )
    return union_by_name(
        [exact_matches, fallback_matches, match_oldest_first(invoices, payments)]
    )


def _allocate_candidates(
    candidates: DataFrame, invoices: DataFrame, payments: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Match the candidates and return the allocations, remaining invoices and unmatched payments."""
    matched = materialize(match_by_amount(candidates, payments), "matched-by-amount")
    allocated_totals = matched.groupBy(_INVOICE_KEY).agg(
        F.sum("allocated").alias("taken"),
        F.expr("bool_or(method = 'less_fee') AS closed"),
    )
    invoices = (
        invoices.join(allocated_totals, _INVOICE_KEY, "left")
        .withColumn("owed", (F.col("owed") - coalesce_zero("taken")).cast(MONEY))
        .where("owed > 0 AND closed IS NOT TRUE")
        .drop("taken", "closed")
    )
    payments = payments.join(
        matched.select("payment").distinct(), "payment", "left_anti"
    )
    return matched, invoices, materialize(payments, "unmatched-payments")


def payment_auto_matching(
    spark: SparkSession,
    source: Source,
    most_parts: int = 4,
    fee_rate: Decimal = BANK_FEE_RATE,
) -> DataFrame:
    """Match unreferenced payments and statement lines to the invoices they most likely settle.

    Returns one row per payment and invoice, with the amount ``allocated`` and the ``method``. In
    descending confidence, the methods are 'same_amount', 'whole_month', 'several_invoices'
    (consecutive), 'less_fee', 'instalment', 'oldest_first' and 'unapplied' (no invoice).
    ``most_parts`` is the maximum number of consecutive invoices or instalments considered. There
    is no limit on the delay between an invoice and its payment.
    """
    books = Books.open(spark, source)
    invoices = open_invoices(get_all_invoices(books), books.payments)
    allocations = allocate_payments(
        invoices, uncited_payments(books), most_parts, fee_rate
    )
    return allocations.select("payment.*", *_ALLOCATION_COLUMNS[1:])
