"""Predict non-payment of tax follow-ups from company payment history and amounts due."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.operators.joins import skew_join
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.scratch import materialize_measured

_AMOUNT_COLUMNS = ["total", "ventas", "comision"]

# Pseudo-count of follow-ups used to shrink a company's unpaid rate towards the overall rate,
# so that a short payment history carries less weight than a long one.
_PRIOR_WEIGHT = 4

_RECORDS = "models/unpaid_records"
_WEIGHTS = "models/unpaid_weights"


@dataclass(frozen=True)
class RiskModel:
    """Per-company payment history (``records``) and logistic regression ``weights`` by feature.

    ``weights`` also holds the ``intercept`` and the overall unpaid rate, ``unpaid_share``.
    """

    records: DataFrame
    weights: dict[str, float]

    @classmethod
    def learn(cls, followups: DataFrame, lake: Lake) -> RiskModel:
        """Fit the model on follow-ups with a known outcome and save it to the lake."""
        labeled_df = followups.select(
            "idempresa", *_AMOUNT_COLUMNS, _is_unpaid().cast("int").alias("label")
        )
        counts = F.array(F.count("*"), coalesce_zero(F.sum("label")))
        outcomes, (labeled_count, unpaid_count) = materialize_measured(
            labeled_df.dropna(subset="label"), "outcomes", counts
        )
        payment_history = (
            outcomes.dropna(subset="idempresa")
            .groupBy("idempresa")
            .agg(F.count("*").alias("known"), F.sum("label").alias("left_unpaid"))
        )
        payment_history = lake.replace(_RECORDS, payment_history)

        unpaid_rate = (unpaid_count + 1) / (labeled_count + 2)
        weights = {
            "unpaid_share": unpaid_rate,
            "intercept": math.log(unpaid_rate / (1 - unpaid_rate)),
        }
        if 0 < unpaid_count < labeled_count:
            # Exclude each row's own label from its company's history to avoid target leakage.
            train_df = skew_join(outcomes, payment_history, "idempresa").withColumns(
                {
                    "known": F.col("known") - 1,
                    "left_unpaid": F.col("left_unpaid") - F.col("label"),
                }
            )
            weights |= _fit_logistic_regression(train_df, _feature_columns(unpaid_rate))
        weight_cols = [F.lit(weight).alias(name) for name, weight in weights.items()]
        lake.replace(_WEIGHTS, lake.spark.range(1, numPartitions=1).select(weight_cols))
        return cls(payment_history, weights)

    @classmethod
    def load(cls, lake: Lake) -> RiskModel:
        """Load the model that ``learn`` saved to the lake."""
        return cls(lake.read(_RECORDS), lake.read(_WEIGHTS).first().asDict())

    def score(self, followups: DataFrame) -> DataFrame:
        """Return each follow-up's predicted ``risk`` and actual ``unpaid`` status."""
        log_odds = self.weights["intercept"] + sum(
            feature * self.weights.get(name, 0.0)
            for name, feature in _feature_columns(self.weights["unpaid_share"]).items()
        )
        return skew_join(followups, self.records, "idempresa").select(
            "idsgto",
            (1 / (1 + F.exp(-log_odds))).alias("risk"),
            _is_unpaid().alias("unpaid"),
        )


def _is_unpaid() -> Column:
    return F.col("cancelado") != 1


def _feature_columns(overall_rate: float) -> dict[str, Column]:
    smoothed_rate = (coalesce_zero("left_unpaid") + _PRIOR_WEIGHT * overall_rate) / (
        coalesce_zero("known") + _PRIOR_WEIGHT
    )
    return {
        "record": F.log(smoothed_rate / (1 - smoothed_rate)),
        **{
            f"log_{amount}": F.log1p(F.greatest(amount, F.lit(0)))
            for amount in _AMOUNT_COLUMNS
        },
    }


def _fit_logistic_regression(
    train_df: DataFrame, features: dict[str, Column]
) -> dict[str, float]:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        assembler.transform(train_df.withColumns(features))
    )
    return {
        "intercept": model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def unpaid_followup_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    score_from_year: int = 2025,
) -> DataFrame:
    """Train a non-payment model and score recent follow-ups to prioritize collections."""
    followups = Books.open(spark, source).followups
    is_recent = F.col("ano") >= score_from_year
    model = RiskModel.learn(followups.where(~is_recent), Lake.at(spark, target))
    return model.score(followups.where(is_recent))
