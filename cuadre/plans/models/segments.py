"""Cluster client companies by the value and frequency of their sales and purchases."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero, total
from cuadre.operators.joins import union_by_name
from cuadre.sources.books import Books, Source
from cuadre.sources.scratch import materialize_measured

ACTIVITY_COLUMNS = ["ventas", "n_ventas", "compras", "n_compras"]


def company_activity(books: Books) -> DataFrame:
    """Return sales and purchase totals and counts per company, defaulting to zero."""
    sales = books.sales.select(
        "idpuntoventa", coalesce_zero("importetotal").alias("sold")
    )
    purchases = books.purchases.select(
        "idpuntoventa", coalesce_zero("totalfact").alias("bought")
    )
    outlet_totals = (
        union_by_name([sales, purchases])
        .groupBy("idpuntoventa")
        .agg(
            total("sold").alias("ventas"),
            F.count("sold").alias("n_ventas"),
            total("bought").alias("compras"),
            F.count("bought").alias("n_compras"),
        )
    )
    company_totals = (
        books.of_known_company(outlet_totals)
        .groupBy("idempresa")
        .agg(
            total("ventas").alias("ventas"),
            F.sum("n_ventas").alias("n_ventas"),
            total("compras").alias("compras"),
            F.sum("n_compras").alias("n_compras"),
        )
    )
    companies = books.table("empresa").select("idempresa").distinct()
    return companies.join(company_totals, "idempresa", "left").select(
        "idempresa",
        *(coalesce_zero(measure).alias(measure) for measure in ACTIVITY_COLUMNS),
    )


def segment_companies(activity: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` column using k-means on standardized, log-transformed activity features.

    Segments are numbered in ascending order of activity.
    """
    activity, company_count = materialize_measured(
        activity, "company-activity", F.count("*")
    )
    if not company_count:
        return activity.select(
            "idempresa", F.lit(0).alias("segment"), *ACTIVITY_COLUMNS
        )
    log_features = F.array(
        *(F.log1p(F.greatest(measure, F.lit(0))) for measure in ACTIVITY_COLUMNS)
    )
    features_df = activity.withColumn("logarithms", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        KMeans(k=num_segments, seed=1, maxIter=100, tol=5e-3, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    centroid_sums = [centroid.sum() for centroid in model.stages[-1].clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        "idempresa", segment.alias("segment"), *ACTIVITY_COLUMNS
    )


def company_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster clients into service tiers by invoice value and count."""
    return segment_companies(company_activity(Books.open(spark, source)), segments)
