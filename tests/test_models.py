"""Test models against simple baselines on held-out data and check for target leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadre.plans.models import accounts, anomalies, collection_risk, forecast, segments
from cuadre.sources.books import Books
from tests.support.compare import assert_same_rows, collect_sorted_rows


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_account_suggestions_match_or_beat_baseline_without_leakage(
    spark, sample_books, lake
):
    books = Books.open(spark, sample_books)
    suggestions = accounts.account_suggestion(spark, books, lake.root)
    scored = {row["idcompra"]: row for row in suggestions.collect()}
    account_counts = defaultdict(Counter)
    held_out = []
    for row in books.purchases.dropna(subset="idcuenta").collect():
        if row["fechaprov"] and row["fechaprov"] < date(2025, 7, 1):
            account_counts[row["nitprov"]][row["idcuenta"]] += 1
            assert row["idcompra"] not in scored
        else:
            held_out.append(row)
    top_account = {
        nit: counts.most_common(1)[0][0] for nit, counts in account_counts.items()
    }
    baseline_hits = sum(
        top_account.get(row["nitprov"]) == row["idcuenta"] for row in held_out
    )
    model_hits = sum(
        scored[row["idcompra"]]["suggested"] == row["idcuenta"] for row in held_out
    )
    assert model_hits >= baseline_hits
    assert all(0 < row["confidence"] < 1 for row in scored.values())

    masked_df = books.purchases.withColumn("idcuenta", F.lit(0))
    rescored_df = accounts.suggest_accounts(masked_df, lake.read("models/accounts"))
    columns = ("idcompra", "suggested")
    assert set(collect_sorted_rows(suggestions, *columns)) <= set(
        collect_sorted_rows(rescored_df, *columns)
    )


def test_purchase_without_features_gets_most_frequent_account(spark, make_books):
    labeled = [
        {"idcuenta": account, "fechaprov": "2025-01-01"} for account in (4, 7, 7)
    ]
    suggestions = accounts.account_suggestion(spark, make_books(compra=[*labeled, {}]))
    assert collect_sorted_rows(suggestions) == [(4, 7, 0.5, None)]


def test_forecasts_beat_naive_baseline_without_leakage(spark, sample_books):
    books = Books.open(spark, sample_books)
    forecasts = forecast.sales_forecast(spark, books).collect()
    totals = Counter()
    for sale in books.of_known_company(
        books.sales.dropna(subset="fechacliente")
    ).collect():
        totals[sale["idempresa"], sale["fechacliente"].replace(day=1)] += (
            sale["importetotal"] or 0
        )
    companies = {company for company, month in totals if month < date(2025, 10, 1)}
    assert len(forecasts) == 3 * len(companies)
    assert all(
        actual == totals[company, month] for company, month, _, actual in forecasts
    )
    assert all(0 <= row["forecast"] < math.inf for row in forecasts)
    model_error = sum(abs(row["forecast"] - float(row["actual"])) for row in forecasts)
    naive_error = sum(
        abs(totals[row["idempresa"], date(2025, 9, 1)] - row["actual"])
        for row in forecasts
    )
    assert model_error < 0.9 * float(naive_error)

    books.sales = books.sales.where("fechacliente < '2025-10-01'")
    train_only_forecasts = forecast.sales_forecast(spark, books).collect()
    assert_same_rows(
        [row[:3] for row in train_only_forecasts], [row[:3] for row in forecasts]
    )


def test_forecasts_capture_shared_seasonality_and_are_non_negative(spark, make_books):
    def get_invoice_count(month):
        return 30 if month == 12 else 10

    sales = [
        {
            "idpuntoventa": outlet,
            "fechacliente": date(year, month, 9),
            "importetotal": 100 * outlet,
        }
        for outlet in (1, 2, 3)
        for year in (2022, 2023, 2024, 2025)
        for month in range(1, 13)
        for _ in range(get_invoice_count(month))
    ]
    edge_case_sales = [
        {"idpuntoventa": 4, "fechacliente": "2025-09-30", "importetotal": -500},
        {"idpuntoventa": 5, "fechacliente": "2025-09-30"},
        {"idpuntoventa": 6, "fechacliente": "2025-10-01", "importetotal": 500},
        {"idpuntoventa": 1, "importetotal": 10**9},
    ]
    outlets = [{"idempresa": company} for company in range(1, 7)]
    books = make_books(ventaestandar=sales + edge_case_sales, puntoventa=outlets)
    forecasts = collect_sorted_rows(forecast.sales_forecast(spark, books))
    assert [company for company, *_ in forecasts] == sorted([1, 2, 3, 4, 5] * 3)
    for _, _, predicted, actual in forecasts:
        assert predicted == pytest.approx(float(actual), rel=0.25)


def test_risk_reflects_payment_history_and_is_neutral_without_history(
    spark, make_books
):
    unpaid_months = {1: 0, 2: 1, 3: 6, 4: 11, 5: 12}
    history = [
        {
            "idempresa": company,
            "ano": 2024,
            "cancelado": int(month >= unpaid),
            "total": 100,
        }
        for company, unpaid in unpaid_months.items()
        for month in range(12)
    ]
    ignored = [{"idempresa": 1, "cancelado": 0}, {"idempresa": 1, "ano": 2024}]
    recent = [
        {"idempresa": company, "ano": 2025, "total": -1}
        for company in (1, 2, None, 4, 5)
    ]
    books = make_books(seguimiento=history + ignored + recent)
    risks = [
        risk
        for _, risk, _ in collect_sorted_rows(
            collection_risk.unpaid_followup_risk(spark, books)
        )
    ]
    assert risks == sorted(set(risks)) and len(risks) == 5
    assert (
        risks[0] < 0.1 and risks[2] == pytest.approx(0.5, abs=0.05) and risks[4] > 0.9
    )


def test_segmentation_recovers_five_synthetic_tiers(spark):
    rng = random.Random(3)
    tiers = [company % 5 for company in range(150)]

    def make_activity_row(company, tier):
        count = 20**tier * rng.randrange(10, 13) if tier else 0
        return company, Decimal(count * 100 - 1), count, Decimal(count * 60), count

    companies = spark.createDataFrame(
        [make_activity_row(company, tier) for company, tier in enumerate(tiers)],
        ["idempresa", *segments.ACTIVITY_COLUMNS],
    )
    result_df = segments.segment_companies(companies, 5)
    assert collect_sorted_rows(result_df, "idempresa", "segment") == list(
        enumerate(tiers)
    )


def test_risk_auc_matches_unpaid_rate_baseline_without_leakage(
    spark, sample_books, lake
):
    followups = Books.open(spark, sample_books).followups
    scores = collection_risk.unpaid_followup_risk(spark, sample_books, lake.root)
    risk_by_id = dict(collect_sorted_rows(scores, "idsgto", "risk"))
    labeled = followups.dropna(subset=["cancelado", "ano"]).collect()
    history = defaultdict(list)
    for row in labeled:
        if row["ano"] < 2025:
            history[row["idempresa"]].append(row["cancelado"] != 1)
    global_history = sum(history.values(), [])
    held_out = [row for row in labeled if row["ano"] >= 2025]
    unpaid = [row["cancelado"] != 1 for row in held_out]
    baseline_scores = [
        np.mean(history.get(row["idempresa"], global_history)) for row in held_out
    ]
    model_scores = [risk_by_id[row["idsgto"]] for row in held_out]
    assert (
        area_under_roc(model_scores, unpaid)
        >= area_under_roc(baseline_scores, unpaid) - 0.02
    )
    assert all(0 < value < 1 for value in risk_by_id.values())

    masked_columns = dict.fromkeys(["cancelado", "pago", "updated_at"], F.lit(None))
    rescored_df = collection_risk.RiskModel.load(lake).score(
        followups.where("ano >= 2025").withColumns(masked_columns)
    )
    assert dict(collect_sorted_rows(rescored_df, "idsgto", "risk")) == risk_by_id


def test_segments_are_compact_and_companies_are_assigned_to_nearest_centroid(
    spark, sample_books
):
    companies = segments.company_segments(spark, sample_books).collect()
    points = np.log1p(
        np.maximum(np.array([row[2:] for row in companies], dtype=float), 0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in companies])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.5 * (points**2).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_activity_includes_null_amount_invoices_and_inactive_companies(
    spark, make_books
):
    books = make_books(
        empresa=[{}, {}],
        puntoventa=[{"idempresa": 1}, {"idempresa": 1}, {"idempresa": 9}],
        ventaestandar=[{"idpuntoventa": 1, "importetotal": -5}, {"idpuntoventa": 2}],
        compra=[
            {"idpuntoventa": 2, "totalfact": 7},
            {"idpuntoventa": 3, "totalfact": 9},
        ],
    )
    result_df = segments.company_segments(spark, books).drop("segment")
    assert collect_sorted_rows(result_df) == [(1, -5, 2, 7, 1), (2, 0, 0, 0, 0)]


def test_injected_anomalies_score_highest_with_correct_reason(spark, make_books):
    rng = random.Random(5)

    def make_normal_purchase():
        monday = date(2025, 1, 6) + timedelta(weeks=rng.randrange(40))
        supplier = rng.choice([1, 2])
        return {
            "idpuntoventa": 1,
            "nitprov": supplier,
            "idcuenta": supplier,
            "fechaprov": monday,
            "totalfact": rng.randrange(80, 120) * 10**supplier,
            "updated_at": str(monday + timedelta(rng.randrange(1, 4))),
        }

    injected = {
        "supplier": {"nitprov": 99},
        "account": {"idcuenta": 99},
        "amount": {"nitprov": 1, "idcuenta": 1, "totalfact": 10_000},
        "timing": {"fechaprov": "2025-03-02", "updated_at": "2025-12-01"},
    }
    purchases = [
        {**make_normal_purchase(), **overrides} for overrides in injected.values()
    ] + [make_normal_purchase() for _ in range(300)]
    books = make_books(compra=[*purchases, {}], puntoventa=[{"idempresa": 1}])
    scored = (
        anomalies.purchase_anomaly_scores(spark, books)
        .orderBy(F.desc("score"))
        .collect()
    )
    assert len(scored) == 305 and all(0 <= row["score"] < math.inf for row in scored)
    top_reasons = {row["idcompra"]: row["reason"] for row in scored[:4]}
    assert top_reasons == dict(enumerate(injected, start=1))
