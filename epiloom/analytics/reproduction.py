"""Estimation of the reproduction number R, the average number of secondary infections per case.

This follows Cori, Ferguson, Fraser and Cauchemez (2013), "A new framework and software to estimate
time-varying reproduction numbers during epidemics". Incidence is modeled as Poisson with mean R
times the infectiousness of earlier cases. With a conjugate gamma prior, the posterior of R over a
week is also a gamma distribution and can be computed from window sums alone.

Reported counts are overdispersed relative to Poisson, especially when a backlog is cleared. As in a
quasi-Poisson model, each week's cases and exposure are therefore divided by that week's dispersion.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
)

from epiloom.analytics.counties import (
    COUNTY_KEY,
    get_daily_county_counts,
    enforce_monotonic_counts,
)
from epiloom.functions.dates import time_series_window
from epiloom.sources.feeds import read_feed

# Serial interval: days between successive cases (Nishiura, Linton and Akhmetzhanov, 2020).
SERIAL_MEAN_DAYS = 4.7
SERIAL_SD_DAYS = 2.9

# Weakly informative gamma prior with mean 5 and standard deviation 5, as in Cori et al.
PRIOR_SHAPE = 1.0
PRIOR_RATE = 0.2

WINDOW_DAYS = 7
CREDIBLE_MASS = 0.95

# This many dispersion-adjusted cases limit the posterior coefficient of variation to 0.3.
MIN_RELIABLE_CASES = 11


def discretize_serial_interval(mean: float, sd: float) -> list[float]:
    """Discretize a gamma serial interval into normalized weights for lags of 1, 2, ... days."""
    shape, scale = (mean / sd) ** 2, sd**2 / mean
    days = range(1, math.ceil(mean + 5 * sd) + 1)
    density = [
        math.exp((shape - 1) * math.log(day / mean) - (day - mean) / scale)
        for day in days
    ]
    return [value / sum(density) for value in density]


def compute_daily_incidence(counts: DataFrame) -> DataFrame:
    """Compute non-negative `new_cases` for each day after a county's first report.

    Downward corrections are applied first, and increases are distributed evenly across date gaps.
    """
    county_window = time_series_window([COUNTY_KEY])
    elapsed_days = datediff("date", lag("date").over(county_window))
    delta = col("repaired") - lag("repaired").over(county_window)
    intervals = enforce_monotonic_counts(counts).withColumns(
        {"days": elapsed_days, "new_cases": delta / elapsed_days}
    )
    interval_dates = sequence(date_sub("date", col("days") - 1), "date")
    return intervals.select(
        COUNTY_KEY, explode(interval_dates).alias("date"), "new_cases"
    )


def estimate_reproduction_numbers(
    incidence: DataFrame,
    serial_mean: float = SERIAL_MEAN_DAYS,
    serial_sd: float = SERIAL_SD_DAYS,
) -> DataFrame:
    """Estimate the posterior mean and 95% credible interval of R over a trailing 7-day window.

    Only dates with a full window and positive total infectiousness are returned. `reliable` is
    false when counts are so low or overdispersed that the prior strongly influences the estimate.
    """
    county_window = time_series_window([COUNTY_KEY])
    infectiousness = sum(
        weight * lag("new_cases", lag_days, 0.0).over(county_window)
        for lag_days, weight in enumerate(
            discretize_serial_interval(serial_mean, serial_sd), start=1
        )
    )
    rolling_window = county_window.rowsBetween(1 - WINDOW_DAYS, 0)
    rolling_sums = incidence.withColumn("infectiousness", infectiousness).select(
        COUNTY_KEY,
        "date",
        F.sum("new_cases").over(rolling_window).alias("week_cases"),
        F.sum("infectiousness").over(rolling_window).alias("exposure"),
        F.sum(try_divide(col("new_cases") ** 2, "infectiousness"))
        .over(rolling_window)
        .alias("squares"),
        row_number().over(county_window).alias("days_known"),
    )
    cases = col("week_cases")
    exposure = col("exposure")
    # Pearson's chi-squared statistic for observed vs. expected daily counts, in expanded form.
    chi_squared = try_divide(col("squares") * exposure, cases) - cases
    dispersion = greatest(chi_squared / (WINDOW_DAYS - 1), lit(1.0))
    shape = PRIOR_SHAPE + cases / dispersion
    rate = PRIOR_RATE + exposure / dispersion
    tail_probability = (1 - CREDIBLE_MASS) / 2
    return rolling_sums.filter(
        (col("days_known") >= WINDOW_DAYS) & (exposure > 0)
    ).select(
        COUNTY_KEY,
        "date",
        "week_cases",
        (shape / rate).alias("r_mean"),
        _gamma_quantile(shape, rate, tail_probability).alias("r_lower"),
        _gamma_quantile(shape, rate, 1 - tail_probability).alias("r_upper"),
        (least(cases, exposure) / dispersion >= MIN_RELIABLE_CASES).alias("reliable"),
    )


def _gamma_quantile(shape: Column, rate: Column, probability: float) -> Column:
    # Wilson-Hilferty approximation: the cube root of a gamma variable is approximately normal.
    variance = 1 / (9 * shape)
    cube_root = 1 - variance + NormalDist().inv_cdf(probability) * sqrt(variance)
    return shape / rate * cube_root * cube_root * cube_root


def county_reproduction_number(
    spark: SparkSession,
    data_dir: str,
    serial_mean: float = SERIAL_MEAN_DAYS,
    serial_sd: float = SERIAL_SD_DAYS,
) -> DataFrame:
    """Estimate each county's daily reproduction number with a 95% credible interval."""
    counts = get_daily_county_counts(read_feed(spark, data_dir, "county_raw"))
    return estimate_reproduction_numbers(
        compute_daily_incidence(counts), serial_mean, serial_sd
    )
