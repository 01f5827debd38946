"""Imputation of the transit values that the mobility source suppresses for small locations.

A global regression predicts transit from the other five measures. A per-location residual
correction is then fitted on the days with observed transit values.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from epiloom.functions.aggregates import mean_columns
from epiloom.learning.linear import fit_regression
from epiloom.operators.joins import null_safe_join
from epiloom.operators.reuse import materialize, materialize_with_metric
from epiloom.sources.feeds import clean_mobility, read_feed
from epiloom.sources.schemas import MOBILITY_MEASURES, MOBILITY_LOCATION_KEY

log = logging.getLogger(__name__)

# Transit values on these days of the month are held out from training to measure the error.
HOLDOUT_DAYS = (10, 20, 30)

# Shrink each location's correction towards zero using zero-residual pseudo-observations: two days
# at baseline and two days with transit down 50%.
PRIOR_DAYS = 2
PRIOR_CHANGE = -50.0

MIN_PERCENT_CHANGE = -100.0

_PREDICTOR_MEASURES = [
    measure for measure in MOBILITY_MEASURES if measure != "transit_stations"
]
_FEATURES = [
    *_PREDICTOR_MEASURES,
    *(f"country_{measure}" for measure in _PREDICTOR_MEASURES),
]


def impute_transit(mobility: DataFrame) -> DataFrame:
    """Return an `estimate` for each location-day whose `actual` transit is missing or held out."""
    features = materialize(_build_place_day_features(clean_mobility(mobility)))
    label = when(~_is_holdout(), col("actual"))
    model = fit_regression(features.filter(label.isNotNull()), _FEATURES, label)
    scored = features.select(
        *MOBILITY_LOCATION_KEY, "date", "actual", model.score().alias("general")
    )
    corrections = materialize(_fit_place_residuals(scored.filter(label.isNotNull())))
    global_pred = col("general")
    corrected = global_pred + zeroifnull(col("offset") + col("slope") * global_pred)
    estimate = greatest(corrected, lit(MIN_PERCENT_CHANGE)).alias("estimate")
    to_impute = null_safe_join(
        scored.filter(label.isNull()), corrections, MOBILITY_LOCATION_KEY, "left"
    )
    return to_impute.select(*MOBILITY_LOCATION_KEY, "date", "actual", estimate)


def holdout_error_metrics() -> Column:
    """Aggregate imputed rows into the holdout count, RMSE and standard deviation of `actual`."""
    return struct(
        count("actual").alias("rows"),
        sqrt(avg((col("estimate") - col("actual")) ** 2)).alias(
            "root_mean_squared_error"
        ),
        stddev_pop("actual").alias("standard_deviation"),
    )


def _is_holdout() -> Column:
    return dayofmonth("date").isin(*HOLDOUT_DAYS)


def _build_place_day_features(mobility: DataFrame) -> DataFrame:
    """Compute daily means per location, filling null predictors with the country's daily mean."""
    join_keys = ["country_region", "date"]
    location_means = mobility.groupBy(*MOBILITY_LOCATION_KEY, "date").agg(
        avg("transit_stations").alias("actual"), *mean_columns(_PREDICTOR_MEASURES)
    )
    country_means = mobility.groupBy(*join_keys).agg(
        *(
            coalesce(avg(measure), lit(0.0)).alias(f"country_{measure}")
            for measure in _PREDICTOR_MEASURES
        )
    )
    return null_safe_join(
        location_means, materialize(country_means), join_keys
    ).withColumns(
        {
            measure: coalesce(measure, f"country_{measure}")
            for measure in _PREDICTOR_MEASURES
        }
    )


def _fit_place_residuals(observed: DataFrame) -> DataFrame:
    """Regress each location's residuals on the global prediction (`general`) by least squares."""
    global_pred = col("general")
    residual = col("actual") - global_pred

    def smoothed_mean(value: Column, prior: float = 0.0) -> Column:
        return (F.sum(value) + PRIOR_DAYS * prior) / (count("*") + 2 * PRIOR_DAYS)

    mean_pred = smoothed_mean(global_pred, PRIOR_CHANGE)
    variance = (
        smoothed_mean(global_pred * global_pred, PRIOR_CHANGE**2)
        - mean_pred * mean_pred
    )
    slope = (
        smoothed_mean(global_pred * residual) - mean_pred * smoothed_mean(residual)
    ) / variance
    return observed.groupBy(*MOBILITY_LOCATION_KEY).agg(
        slope.alias("slope"),
        (smoothed_mean(residual) - slope * mean_pred).alias("offset"),
    )


def mobility_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed transit values and log the error on held-out days."""
    imputed = impute_transit(read_feed(spark, data_dir, "mobility_raw"))
    materialized, metrics = materialize_with_metric(imputed, holdout_error_metrics())
    log.info("transit on held-out days: %s", metrics.asDict())
    return materialized
