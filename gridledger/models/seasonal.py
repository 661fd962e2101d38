"""Cluster plants by their monthly generation profile, normalized by annual output."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.domain import REPORT_YEAR
from gridledger.operators.groups import join_group_values
from gridledger.plans.output import aggregate_plant_years
from gridledger.plans.selections import filter_by_year
from gridledger.schemas import TableProvider
from gridledger.scratch import materialize
from gridledger.session import run_concurrently

_MONTHS = range(12)


def build_seasonal_profiles(
    tables: TableProvider, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute monthly shares of annual generation for plants with twelve non-negative months."""
    total_sql = " + ".join(f"sums[{m}]" for m in _MONTHS)
    shares_sql = ", ".join(f"double(sums[{m}]) / double(total)" for m in _MONTHS)
    return (
        aggregate_plant_years(filter_by_year(tables["production"], year))
        .selectExpr("*", f"{total_sql} AS total")
        .filter(" AND ".join(["total > 0", *(f"sums[{m}] >= 0" for m in _MONTHS)]))
        .selectExpr(
            "plant_id",
            "int(array_position(sums, array_max(sums))) AS peak_month",
            f"array({shares_sql}) AS profile",
        )
    )


def _fit_best_model(
    features_df: DataFrame, num_clusters: int, num_inits: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            solver="row",
            predictionCol="cluster_id",
        )
        return kmeans.fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, *(partial(fit, seed) for seed in range(num_inits))
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_profiles(
    tables: TableProvider,
    year: int = REPORT_YEAR,
    num_clusters: int = 6,
    num_inits: int = 3,
) -> DataFrame:
    """Assign each plant to a k-means cluster, using the best of ``num_inits`` initializations.

    ``distance`` is the Euclidean distance from the plant's profile to its cluster centroid.
    """
    profiles = materialize(build_seasonal_profiles(tables, year))
    if profiles.isEmpty():
        return profiles.selectExpr(
            "plant_id", "peak_month", "0 AS cluster_id", "0D AS distance"
        )
    features_df = profiles.withColumn("features", array_to_vector(profiles["profile"]))
    assignments = _fit_best_model(features_df, num_clusters, num_inits).transform(
        features_df
    )
    centroids = assignments.groupBy("cluster_id").agg(
        *(expr(f"avg(profile[{m}]) AS centre_{m}") for m in _MONTHS)
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{m}] - centre_{m}, 2)" for m in _MONTHS
    )
    return join_group_values(
        assignments, materialize(centroids), ["cluster_id"]
    ).selectExpr(
        "plant_id",
        "peak_month",
        "cluster_id",
        f"sqrt({squared_distance_sql}) AS distance",
    )
