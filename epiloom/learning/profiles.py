"""K-means clustering of locations and a PCA-based index over the six mobility measures."""

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from epiloom.functions.aggregates import mean_columns, sum_columns
from epiloom.operators.reuse import materialize, materialize_with_metric
from epiloom.session import run_concurrently
from epiloom.sources.feeds import clean_mobility, read_feed
from epiloom.sources.schemas import MOBILITY_MEASURES, MOBILITY_LOCATION_KEY
from epiloom.sources.warehouse import Warehouse

CLUSTER_PROFILES_TABLE = "models.mobility_clusters"
INDEX_WEIGHTS_TABLE = "models.mobility_index_weights"

NUM_CLUSTERS = 4

# K-means can converge to a poor local optimum, so keep the best of several runs. A run has
# converged once no centroid moves by more than TOLERANCE percentage points.
NUM_INITIALIZATIONS = 5
TOLERANCE = 0.05

_MEASURE_PAIRS = list(combinations_with_replacement(MOBILITY_MEASURES, 2))


def cluster_places(
    mobility: DataFrame, clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return the mean measures and k-means `cluster` of each location that has all six means."""
    profiles, num_locations = materialize_with_metric(
        clean_mobility(mobility)
        .groupBy(*MOBILITY_LOCATION_KEY)
        .agg(*mean_columns(MOBILITY_MEASURES))
        .dropna(subset=MOBILITY_MEASURES),
        count("*"),
    )
    if not num_locations:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*MOBILITY_MEASURES)))
    fit_tasks = (
        partial(_fit_kmeans, points, clusters, seed * NUM_INITIALIZATIONS + run)
        for run in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(points.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    # Only the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(k=clusters, seed=seed, maxIter=100, tol=TOLERANCE, solver="row")
    return kmeans.setPredictionCol("cluster").fit(points)


def compute_daily_moments(mobility: DataFrame) -> DataFrame:
    """Compute sums and cross-product sums per date and country, over rows with all six measures.

    These give both the covariance matrix and every group's mean score, so the feed is read once.
    """
    complete_rows = clean_mobility(mobility).dropna(subset=MOBILITY_MEASURES)
    return (
        complete_rows.withColumns(
            {name: col(name).cast("double") for name in MOBILITY_MEASURES}
        )
        .groupBy("date", "country_region")
        .agg(
            count("*").alias("feed_rows"),
            *sum_columns(MOBILITY_MEASURES),
            *(F.sum(col(a) * col(b)).alias(f"{a}_by_{b}") for a, b in _MEASURE_PAIRS),
        )
    )


def compute_first_principal_component(
    moments: DataFrame,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the six means, the first component's weights and its explained variance ratio.

    The workplaces weight is made non-negative, so a lower index means lower workplace mobility.
    """
    totals = (
        moments.agg(*sum_columns(moments.drop("date", "country_region").columns))
        .fillna(0)
        .first()
    )
    num_rows = max(totals.feed_rows, 1)
    means = np.array([totals[name] for name in MOBILITY_MEASURES]) / num_rows
    gram = np.zeros((len(means), len(means)))
    gram[np.triu_indices(len(means))] = [
        totals[f"{a}_by_{b}"] for a, b in _MEASURE_PAIRS
    ]
    variances, components = np.linalg.eigh(
        gram / num_rows - np.outer(means, means), UPLO="U"
    )
    weights = components[:, -1]
    if weights[MOBILITY_MEASURES.index("workplaces")] < 0:
        weights = -weights
    return (
        means,
        weights,
        float(variances[-1] / variances.sum()) if variances[-1] > 0 else 0.0,
    )


def mobility_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Cluster locations by mobility change, and store each cluster's size and mean profile."""
    clustered = cluster_places(
        read_feed(spark, data_dir, "mobility_raw"), clusters, seed
    )
    profiles = clustered.groupBy("cluster").agg(
        count("*").alias("places"), *mean_columns(MOBILITY_MEASURES)
    )
    Warehouse.at(spark, output).replace(CLUSTER_PROFILES_TABLE, profiles)
    return clustered


def mobility_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the six measures to one PCA index per country and date, and store its weights."""
    moments = materialize(
        compute_daily_moments(read_feed(spark, data_dir, "mobility_raw"))
    )
    means, weights, variance_ratio = compute_first_principal_component(moments)
    terms = list(zip(MOBILITY_MEASURES, means.tolist(), weights.tolist()))
    weights_table = pa.table(
        {"measure": MOBILITY_MEASURES, "mean": means, "weight": weights}
    )
    weights_df = spark.createDataFrame(weights_table).withColumn(
        "variance_share", lit(variance_ratio)
    )
    Warehouse.at(spark, output).replace(INDEX_WEIGHTS_TABLE, weights_df.coalesce(1))
    index = sum(
        weight * (col(name) / col("feed_rows") - mean) for name, mean, weight in terms
    )
    return moments.select(
        "date", "country_region", "feed_rows", index.alias("mobility_index")
    )
