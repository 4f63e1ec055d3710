"""Anomaly scoring of each purchase relative to its company's other purchases.

Each component is a surprisal in nats: the negative log-likelihood of the purchase's value, in
excess of the company's baseline. The score is their sum. Profiles hold only counts and sums,
allowing leave-one-out statistics so that an outlier cannot mask itself by shifting the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.operators.joins import skew_join
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize

_COMPANY = ["idempresa"]
_SUPPLIER = [*_COMPANY, "nitprov"]
_ACCOUNT = [*_SUPPLIER, "idcuenta"]
_OUTPUT_COLUMNS = ["idcompra", *_ACCOUNT, "fechaprov", "totalfact"]
_WEEKDAY_COLUMNS = [f"weekday_{day}" for day in range(7)]

# Prior variance of log-scaled values, for groups with little history. 1.0 is a factor of e.
_PRIOR_VARIANCE = 1.0

# Degrees of freedom of the Student's t distribution used to model amounts and delays.
_DEGREES_OF_FREEDOM = 8


def _moment_aggregates(name: str) -> list[Column]:
    value = F.col(name)
    return [
        F.count(value).alias(f"{name}_n"),
        F.sum(value).alias(f"{name}_sum"),
        F.sum(value * value).alias(f"{name}_squares"),
    ]


def _build_profiles(purchases: DataFrame) -> DataFrame:
    """Aggregate by company, supplier and account, and join the supplier and company rollups.

    Each level's ``variety`` is the entropy of its distribution over the level below, i.e. the
    mean surprisal of its purchases.
    """
    account_stats = purchases.groupBy(_ACCOUNT).agg(
        F.count("*").alias("n"),
        *_moment_aggregates("size"),
        *_moment_aggregates("delay"),
        *(
            F.count_if(F.col("weekday") == day).alias(name)
            for day, name in enumerate(_WEEKDAY_COLUMNS)
        ),
    )
    profiles = level_stats = materialize(account_stats, "buying-habits")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in account_stats.columns
        if name not in _ACCOUNT
    ]
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    for level, keys in [("supplier", _SUPPLIER), ("company", _COMPANY)]:
        level_stats = level_stats.groupBy(keys).agg(
            *sum_exprs, entropy.alias("variety")
        )
        renames = {
            name: f"{level}_{name}" for name in level_stats.columns if name not in keys
        }
        profiles = skew_join(
            profiles, level_stats.withColumnsRenamed(renames), keys, match_nulls=True
        )
    return profiles


def _excess_surprisal(
    value_count: Column, total_count: Column, baseline: Column
) -> Column:
    """Return a categorical value's surprisal above ``baseline``. Counts include the current row."""
    return F.greatest(
        F.log(total_count) - F.log(value_count - 0.5) - baseline, F.lit(0.0)
    )


def _with_deviation_score(df: DataFrame, name: str, level: str) -> DataFrame:
    """Add ``odd_<name>``, the value's leave-one-out surprisal within its group at ``level``.

    The company mean is added as a pseudo-observation to handle suppliers with no history.
    """
    value, mean = F.col(name), F.col("mean")
    company_sum = F.col(f"company_{name}_sum")
    company_count = F.col(f"company_{name}_n")
    company_mean = F.coalesce(
        F.try_divide(company_sum - value, company_count - 1), value
    )
    count = F.when(value.isNotNull(), F.col(f"{level}_{name}_n"))
    loo_sum = F.col(f"{level}_{name}_sum") - value
    loo_sum_squares = F.col(f"{level}_{name}_squares") - value * value

    sum_squared_dev = F.greatest(
        loo_sum_squares - mean * (2 * loo_sum - (count - 1) * mean), F.lit(0.0)
    )
    z_squared = (
        (value - mean) * (value - mean) * count / (sum_squared_dev + _PRIOR_VARIANCE)
    )
    surprisal = (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / _DEGREES_OF_FREEDOM)
    with_mean_df = df.withColumn("mean", (loo_sum + company_mean) / count)
    return with_mean_df.withColumn(f"odd_{name}", coalesce_zero(surprisal))


def score_purchases(purchases: DataFrame) -> DataFrame:
    """Return four component scores per purchase, their sum (``score``) and argmax (``reason``).

    A null supplier or account is treated as its own category, and a null amount or date
    contributes zero. Purchases with no known company are scored as a single group.
    """
    features_df = purchases.select(
        *_OUTPUT_COLUMNS,
        F.asinh("totalfact").alias("size"),
        F.asinh(F.datediff("updated_at", "fechaprov")).alias("delay"),
        F.weekday("fechaprov").alias("weekday"),
    )
    features_df = materialize(features_df, "described-purchases")
    joined_df = skew_join(
        features_df, _build_profiles(features_df), _ACCOUNT, "inner", match_nulls=True
    )
    joined_df = _with_deviation_score(
        _with_deviation_score(joined_df, "size", "supplier"), "delay", "company"
    )

    weekday_count = F.array(*(f"company_{name}" for name in _WEEKDAY_COLUMNS))[
        F.col("weekday")
    ]
    weekday_surprisal = _excess_surprisal(
        weekday_count, F.col("company_delay_n"), F.log(F.lit(len(_WEEKDAY_COLUMNS)))
    )
    surprisals = {
        "supplier": _excess_surprisal(
            F.col("supplier_n"), F.col("company_n"), F.col("company_variety")
        ),
        "account": _excess_surprisal(
            F.col("n"), F.col("supplier_n"), F.col("supplier_variety")
        ),
        "amount": F.col("odd_size"),
        "timing": weekday_surprisal + F.col("odd_delay"),
    }
    scored_df = joined_df.select(
        *_OUTPUT_COLUMNS,
        *(
            surprisal.alias(f"{component}_score")
            for component, surprisal in surprisals.items()
        ),
    )
    scores = {component: F.col(f"{component}_score") for component in surprisals}
    max_score = F.greatest(*scores.values())
    reason = F.coalesce(
        *(F.when(score == max_score, component) for component, score in scores.items())
    )
    return scored_df.withColumns({"score": sum(scores.values()), "reason": reason})


def purchase_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every purchase by how unusual its supplier, account, amount and timing are."""
    books = Books.open(spark, source)
    return score_purchases(books.with_company(books.purchases))
