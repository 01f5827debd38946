"""Per-state estimates of the reported case fatality ratio and case-to-death delay.

A distributed lag model fits each county's daily new deaths as a weighted sum of its new cases on
that day and the previous 28, with one set of non-negative weights per state. Least squares needs
only the Gram matrix of these 30 variables, so counties are pre-aggregated within their partitions
and each state's task receives only small matrices.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct, unix_date

from epiloom.functions.codes import parse_positive_code
from epiloom.functions.dates import change_over_days
from epiloom.session import register_module_by_value
from epiloom.sources.feeds import read_feed

register_module_by_value(__name__)

MAX_LAG_DAYS = 28

_STATE = "state_fips_code"
_COUNTY = "county_fips_code"
_LAGS = np.arange(MAX_LAG_DAYS + 1, dtype=np.int32)
_MOMENTS_SCHEMA = f"{_STATE} long, observations long, products array<double>"
_DELAYS_SCHEMA = f"{_STATE} long, lag_days int, observations long, weight double, fatality_ratio double"


def compute_daily_increases(counties: DataFrame) -> DataFrame:
    """Compute the day-over-day change in maximum `cases` and `deaths` per county and `day`."""
    county_keys = [_STATE, _COUNTY]
    metrics = {"cases": "confirmed_cases", "deaths": "deaths"}
    increases = (
        change_over_days(1, metric, county_keys).alias(metric) for metric in metrics
    )
    return (
        counties.withColumns({key: parse_positive_code(key) for key in county_keys})
        .dropna(subset=[*county_keys, "date"])
        .groupBy(*county_keys, "date")
        .agg(
            *(
                F.max(column).cast("double").alias(metric)
                for metric, column in metrics.items()
            )
        )
        .select(*county_keys, unix_date("date").alias("day"), *increases)
    )


def estimate_death_delays(counties: DataFrame) -> DataFrame:
    """Fit a `weight` per lag for each state with observations; these sum to its fatality ratio."""
    days = sort_array(collect_list(struct("day", "cases", "deaths"))).alias("days")
    series = compute_daily_increases(counties).groupBy(_STATE, _COUNTY).agg(days)
    return (
        series.mapInArrow(_accumulate_moments, _MOMENTS_SCHEMA)
        .groupBy(_STATE)
        .applyInArrow(_fit_delay_weights, _DELAYS_SCHEMA)
    )


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize w'Gw - 2w't subject to w >= 0, using the Lawson-Hanson active-set method."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    gram = gram / np.outer(scale, scale)
    target = target / scale
    weights = np.zeros(len(target))
    free = np.zeros(len(target), bool)
    for _ in range(30 * len(target)):
        neg_gradient = np.where(free, -np.inf, target - gram @ weights)
        if neg_gradient.max() <= 1e-10 * np.abs(target).max():
            break
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(target))
            candidate[free] = np.linalg.lstsq(gram[np.ix_(free, free)], target[free])[0]
            if not (infeasible := np.flatnonzero(candidate < 0)).size:
                break
            # Step towards the candidate until a weight reaches zero, then add it to the active set.
            step_sizes = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            free[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    return weights / scale


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        observations, gram_by_state = defaultdict(int), defaultdict(float)
        for state, series in zip(batch[_STATE].to_pylist(), batch["days"]):
            days, cases, deaths = (
                c.to_numpy(zero_copy_only=False) for c in series.values.flatten()
            )
            if (observed := ~np.isnan(deaths)).any():
                lagged_days = days[observed, None] - _LAGS
                idx = np.searchsorted(days, lagged_days)
                lagged_cases = np.where(
                    days[idx] == lagged_days, np.nan_to_num(cases)[idx], 0
                )
                samples = np.column_stack([lagged_cases, deaths[observed]])
                observations[state] += len(samples)
                gram_by_state[state] += samples.T @ samples
        if observations:
            flattened = [matrix.ravel() for matrix in gram_by_state.values()]
            states = list(observations)
            counts = list(observations.values())
            yield pa.record_batch(
                {_STATE: states, "observations": counts, "products": flattened}
            )


def _fit_delay_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num_lags = len(_LAGS)
    observations = 0
    gram = np.zeros((num_lags + 1, num_lags + 1))
    for batch in batches:
        state = batch[_STATE][0].as_py()
        observations += batch["observations"].to_numpy().sum()
        gram += (
            batch["products"].flatten().to_numpy().reshape(-1, *gram.shape).sum(axis=0)
        )
    weights = non_negative_least_squares(
        gram[:num_lags, :num_lags], gram[:num_lags, num_lags]
    )
    yield pa.record_batch(
        {
            _STATE: np.full(num_lags, state),
            "lag_days": _LAGS,
            "observations": np.full(num_lags, observations),
            "weight": weights,
            "fatality_ratio": np.full(num_lags, weights.sum()),
        }
    )


def case_to_death_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per state the fraction of cases followed by a death at each lag of 0 to 28 days."""
    return estimate_death_delays(read_feed(spark, data_dir, "county_raw"))
