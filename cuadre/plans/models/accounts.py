"""Suggest a purchase's ledger account based on how similar purchases were booked."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import folded
from cuadre.operators.joins import skew_join
from cuadre.sources.books import Books, Source
from cuadre.sources.lake import Lake
from cuadre.sources.scratch import materialize

# Features used to predict the account, in priority order: the supplier's tax id, its name, and
# the first word of its name, which usually indicates its industry ("Farmacia", "Imprenta").
MATCH_FEATURES = ["tax_id", "name", "trade"]
NO_MATCH = "none"


def _with_match_features(purchases: DataFrame) -> DataFrame:
    normalized_name = F.trim(folded(F.col("razonsocialprov")))
    named_df = purchases.withColumn(
        "name", F.when(F.trim("razonsocialprov") != "", normalized_name)
    )
    return named_df.withColumns(
        {
            "tax_id": F.col("nitprov").cast("string"),
            "trade": F.substring_index("name", " ", 1),
        }
    )


def learn_account_mappings(labeled_df: DataFrame) -> DataFrame:
    """Return the most frequent ``account`` and its ``confidence`` per ``clue`` and ``value``.

    ``clue`` holds the feature name. Ties are common for suppliers with few purchases and go to
    the account used most in the supplier's industry. Confidence is the account's share of
    purchases, smoothed by adding one to the denominator.
    """
    account_counts = labeled_df.groupBy(
        "nitprov", "razonsocialprov", "idcuenta"
    ).count()
    supplier_counts = materialize(
        _with_match_features(account_counts), "supplier-accounts"
    )
    industry_counts = supplier_counts.groupBy("trade", "idcuenta").agg(
        F.sum("count").alias("in_trade")
    )
    votes = (
        skew_join(supplier_counts, industry_counts, ["idcuenta", "trade"])
        .withColumn(NO_MATCH, F.lit(""))
        .unpivot(
            ["idcuenta", "count", "in_trade"],
            [*MATCH_FEATURES, NO_MATCH],
            "clue",
            "value",
        )
        .where(F.isnotnull("value"))
        .groupBy("clue", "value", "idcuenta")
        .agg(F.sum("count").alias("votes"), F.max("in_trade").alias("in_trade"))
    )
    return votes.groupBy("clue", "value").agg(
        F.max_by("idcuenta", F.struct("votes", "in_trade", "idcuenta")).alias(
            "account"
        ),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )


def suggest_accounts(purchases: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the ``booked`` account and a suggestion from the highest-priority matching feature."""
    prediction = F.struct("account", "confidence")
    df = _with_match_features(purchases)
    for feature in MATCH_FEATURES:
        feature_mappings = mappings.where(F.col("clue") == feature).select(
            "value", prediction
        )
        df = skew_join(df, feature_mappings.toDF(feature, f"by_{feature}"), feature)
    fallback = mappings.where(F.col("clue") == NO_MATCH).select(prediction).scalar()
    predicted_df = df.withColumn(
        "best", F.coalesce(*(f"by_{feature}" for feature in MATCH_FEATURES), fallback)
    )
    return predicted_df.select(
        "idcompra",
        F.col("best.account").alias("suggested"),
        F.coalesce("best.confidence", F.lit(0.0)).alias("confidence"),
        F.col("idcuenta").alias("booked"),
    )


def account_suggestion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    learn_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on booked purchases and suggest accounts for later and unclassified purchases.

    The mappings are written to ``models/accounts`` for reuse with ``suggest_accounts``.
    """
    purchases = Books.open(spark, source).purchases
    is_training_row = F.isnotnull("idcuenta") & (
        F.col("fechaprov") < learn_before
    ).eqNullSafe(True)
    mappings = learn_account_mappings(purchases.where(is_training_row))
    saved_mappings = Lake.at(spark, target).replace("models/accounts", mappings)
    return suggest_accounts(purchases.where(~is_training_row), saved_mappings)
