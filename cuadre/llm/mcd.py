"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits a group's mean and
covariance to the points nearest under the current fit, which lowers the determinant. Here, one
aggregation sums the moments into narrow distance bands and the nearest bands are combined, so a
group's points are never sorted or collected. C-steps run from two initial estimates until they
converge. The fit with the lower determinant is selected and refitted to all of its inliers.

Every covariance is regularized by adding the identity matrix, so points should be scaled such
that a difference of 1 is normal variation. This keeps the covariance invertible when most points
share a coordinate value or are identical.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.corpus import materialize_with_metric
from cuadre.operators.dedup import first_per_key
from cuadre.operators.joins import skew_join
from cuadre.sources.scratch import release

_BANDS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 50
_INLIER_QUANTILE = 0.975
_MAX_BROADCAST_FITS = 20_000


def quantize_point(*coordinates: Column) -> Column:
    """Round coordinates to multiples of 1/16, for exact sums in any order and low cardinality."""
    return F.array(*(F.rint(coordinate * 16) / 16 for coordinate in coordinates))


def fit_mcd(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit the ``point`` column per ``group``, returning ``n``, ``centre`` and ``precision``.

    The raw estimate uses the fraction ``support`` of each group, so it is robust to the rest
    being outliers. The result carries a broadcast hint if its row count is small enough.
    """
    fits, (num_fits, num_unconverged) = _stored(_initial_estimates(points, dimensions))
    for _ in range(_MAX_ITERATIONS):
        if not num_unconverged:
            break
        previous_fits = fits
        distances = _with_distance(
            points, _broadcast_if_small(previous_fits, num_fits), dimensions
        )
        fits, (num_fits, num_unconverged) = _stored(
            _concentration_step(distances, dimensions, support)
        )
        release(previous_fits)

    best_fits = first_per_key(fits, ["group"], "log_det", "start")
    distances = _with_distance(
        points, _broadcast_if_small(best_fits, num_fits), dimensions
    )
    threshold = chi_squared_quantile(_INLIER_QUANTILE, dimensions)
    inliers = distances.where(F.col("distance") <= threshold).groupBy("group", "n")
    sums = inliers.agg(
        *(F.sum(term).alias(name) for name, term in _moments(dimensions).items())
    )
    final_fits = _fit_from_moments(
        sums.withColumn("former", F.lit(0.0)), dimensions, _INLIER_QUANTILE
    )
    final_fits, (num_fits, _) = _stored(final_fits)
    release(fits)
    return _broadcast_if_small(
        final_fits.select("group", "n", "centre", "precision"), num_fits
    )


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * `precision`[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + step for step in range(400))
    return sum(
        exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1)) for shape in shapes
    )


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return two initial fits per group: the classical estimate and the median ball estimate."""
    sums = points.groupBy("group").agg(
        F.count("*").alias("n"),
        F.array(*(F.median(F.col("point")[i]) for i in range(dimensions))).alias(
            "medians"
        ),
        *(F.sum(term).alias(name) for name, term in _moments(dimensions).items()),
    )
    identity = F.lit([float(i == j) for i, j in product(range(dimensions), repeat=2)])
    classical = F.struct(F.lit(0).alias("start"), "centre", "precision")
    median_ball = F.struct(
        F.lit(1).alias("start"),
        F.col("medians").alias("centre"),
        identity.alias("precision"),
    )
    initial_fits = _fit_from_moments(sums, dimensions, 1.0).select(
        "group", "n", F.inline(F.array(classical, median_ball))
    )
    null_double = F.lit(None).cast("double")
    return initial_fits.withColumns({"log_det": null_double, "former": null_double})


def _concentration_step(
    distances: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit to the nearest points. The band at the support cutoff gets a fractional weight."""
    moments = _moments(dimensions)
    fit_keys = ["group", "start", "n", "former"]
    band = F.floor(_BANDS_PER_DOUBLING * F.log2(1 + F.col("distance")))
    banded = distances.withColumns({"band": band, "former": F.col("log_det")})
    band_sums = banded.groupBy(*fit_keys, "band").agg(
        *(F.sum(t).alias(n) for n, t in moments.items())
    )
    band_window = Window.partitionBy("group", "start").orderBy("band")
    preceding_mass = F.sum("mass").over(band_window) - F.col("mass")
    band_weight = (F.ceil(support * F.col("n")) - preceding_mass) / F.col("mass")
    support_bands = band_sums.withColumn(
        "part", F.least(band_weight, F.lit(1.0))
    ).where("part > 0")
    sums = support_bands.groupBy(fit_keys).agg(
        *(F.sum(F.col("part") * F.col(n)).alias(n) for n in moments)
    )
    return _fit_from_moments(sums, dimensions, support)


def _moments(dimensions: int) -> dict[str, Column]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    return {
        "mass": F.lit(1.0),
        **{f"sum_{i}": F.expr(f"point[{i}]") for i in range(dimensions)},
        **{f"sum_{i}_{j}": F.expr(f"point[{i}] * point[{j}]") for i, j in pairs},
    }


def _fit_from_moments(sums: DataFrame, dimensions: int, fraction: float) -> DataFrame:
    """Replace moments with ``centre``, ``precision`` and ``log_det`` via Gauss-Jordan elimination.

    The covariance is first scaled by a consistency factor, which corrects for the variance lost
    when a normal sample is truncated to its central ``fraction``.
    """
    consistency_factor = fraction / _chi_squared_cdf(
        chi_squared_quantile(fraction, dimensions), dimensions + 2
    )
    covariance_sql = ", ".join(
        f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / mass) / mass"
        f" + {int(i == j)}"
        for i, j in product(range(dimensions), repeat=2)
    )
    row = f"(cell div {dimensions})"
    column = f"(cell % {dimensions})"
    pivot = f"m.cells[k * {dimensions + 1}]"
    gauss_jordan_sql = f"""aggregate(
        sequence(0, {dimensions - 1}),
        named_struct('cells', array({covariance_sql}), 'log_det', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (value, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                WHEN {row} = k THEN value / {pivot}
                WHEN {column} = k THEN -value / {pivot}
                ELSE value - m.cells[{row} * {dimensions} + k]
                    * m.cells[k * {dimensions} + {column}] / {pivot} END),
            'log_det', m.log_det + ln({pivot})))"""
    centre = F.array(*(F.expr(f"sum_{i} / mass") for i in range(dimensions)))
    inverse = F.inline(F.array(F.expr(gauss_jordan_sql))).alias("precision", "log_det")
    return sums.select("*", centre.alias("centre"), inverse).drop(*_moments(dimensions))


def _with_distance(points: DataFrame, fits: DataFrame, dimensions: int) -> DataFrame:
    return skew_join(points, fits, "group", "inner").withColumn(
        "distance", squared_mahalanobis(dimensions)
    )


def _stored(fits: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Materialize the fits and return them with their total and unconverged counts."""
    is_unconverged = F.coalesce(
        F.col("former") - F.col("log_det") > _CONVERGENCE_TOLERANCE, F.lit(True)
    )
    return materialize_with_metric(
        fits, "fits", F.struct(F.count("*"), F.count_if(is_unconverged))
    )


def _broadcast_if_small(fits: DataFrame, num_fits: int) -> DataFrame:
    return F.broadcast(fits) if num_fits <= _MAX_BROADCAST_FITS else fits
