"""Forecast monthly sales per company.

Most clients issue too few invoices per month to estimate seasonality or trend. Seasonality is
therefore pooled across all companies, and only the level is estimated per company, as an
exponentially weighted average of deseasonalized sales. The decay and scale factors are tuned
by backtesting on the most recent months.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import month_index, month_index_to_date
from cuadre.functions.money import coalesce_zero, total
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize

# Hyperparameter search grid. Sales are skewed, so the forecast that minimizes absolute error
# is usually below the mean.
_DECAY_GRID = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95)
_SCALE_GRID = (0.6, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2)

# Pseudo-count of invoices used to shrink each month's seasonal factor towards 1.
_SEASONAL_PRIOR_WEIGHT = 50


@dataclass(frozen=True)
class SmoothingParams:
    """Exponential smoothing parameters: monthly decay (``memory``) and multiplier (``scale``)."""

    memory: float = 0.8
    scale: float = 1.0


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sum ``sales`` and count ``invoices`` per company and ``month`` index, omitting empty months."""
    return sales.groupBy("idempresa", month_index("fechacliente").alias("month")).agg(
        total("importetotal").alias("sales"), F.count("*").alias("invoices")
    )


def compute_seasonal_factors(history: DataFrame) -> list[float]:
    """Return January to December seasonal factors, relative to a centered 12-month moving average.

    Uses invoice counts instead of amounts so that one large invoice is not read as seasonality.
    """
    counts = dict(history.groupBy("month").sum("invoices").collect())
    observed_counts = [_SEASONAL_PRIOR_WEIGHT] * 12
    expected_counts = [_SEASONAL_PRIOR_WEIGHT] * 12
    for month, invoice_count in counts.items():
        if month - 6 in counts and month + 6 in counts:
            window_sum = sum(counts.get(month + offset, 0) for offset in range(-5, 6))
            observed_counts[month % 12] += invoice_count
            expected_counts[month % 12] += (
                window_sum + (counts[month - 6] + counts[month + 6]) / 2
            ) / 12
    return [
        observed / expected
        for observed, expected in zip(observed_counts, expected_counts)
    ]


def _compute_baseline_forecasts(
    monthly_df: DataFrame, start: int, horizon: int, decay_factors: list[float]
) -> DataFrame:
    """Return ``expected`` and ``actual`` sales per company, decay factor and month from ``start``.

    Forecasts use only months before ``start``. After a company's first sale, months without
    sales count as zero.
    """
    month, decay = F.col("month"), F.col("memory")
    history = monthly_df.where(month < start)
    seasonal_factor = F.lit(compute_seasonal_factors(history))[F.pmod(month, 12)]
    weighted_sum = F.sum(
        F.pow(decay, start - 1 - month)
        * F.col("sales").cast("double")
        / seasonal_factor
    )
    total_weight = (1 - F.pow(decay, start - F.min(month))) / (1 - decay)
    return (
        history.withColumn("memory", F.explode(F.lit(decay_factors)))
        .groupBy("idempresa", "memory")
        .agg(F.greatest(weighted_sum / total_weight, F.lit(0.0)).alias("level"))
        .withColumn("month", F.explode(F.lit(list(range(start, start + horizon)))))
        .join(
            monthly_df.where(month.between(start, start + horizon)),
            ["idempresa", "month"],
            "left",
        )
        .withColumns(
            {
                "expected": F.col("level") * seasonal_factor,
                "actual": coalesce_zero("sales"),
            }
        )
    )


def tune_smoothing_params(
    monthly_df: DataFrame, start: int, horizon: int
) -> SmoothingParams:
    """Grid search for the lowest absolute error over the ``horizon`` months before ``start``."""
    backtest_df = _compute_baseline_forecasts(
        monthly_df, start - horizon, horizon, list(_DECAY_GRID)
    )
    abs_error = F.abs(F.col("expected") * F.col("scale") - F.col("actual"))
    best = (
        backtest_df.withColumn("scale", F.explode(F.lit(list(_SCALE_GRID))))
        .groupBy("memory", "scale")
        .agg(F.sum(abs_error).cast("float").alias("error"))
        .orderBy("error", F.abs(F.col("scale") - 1), "scale", F.desc("memory"))
        .first()
    )
    return SmoothingParams(best["memory"], best["scale"]) if best else SmoothingParams()


def forecast_sales(
    monthly_df: DataFrame, start: int, horizon: int, params: SmoothingParams
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` sales to date for each company with sales history."""
    return _compute_baseline_forecasts(
        monthly_df, start, horizon, [params.memory]
    ).select(
        "idempresa",
        month_index_to_date(F.col("month")).alias("periodo"),
        (F.col("expected") * params.scale).alias("forecast"),
        "actual",
    )


def sales_forecast(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2025, 10, 1),
    horizon: int = 3,
) -> DataFrame:
    """Forecast each company's monthly sales for the next quarter, to plan its tax payments."""
    books = Books.open(spark, source)
    sales = books.of_known_company(books.sales.where(F.isnotnull("fechacliente")))
    monthly_df = materialize(monthly_sales(sales), "monthly-sales")
    start = first_month.year * 12 + first_month.month - 1
    return forecast_sales(
        monthly_df, start, horizon, tune_smoothing_params(monthly_df, start, horizon)
    )
