"""Weekly feature engineering for the county forecast models.

Each row is a county on a Sunday, the forecast `origin`. Features use only data dated on or before
the origin; only the target, `next_week`, uses later data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    last,
    lit,
    log1p,
    struct,
    tanh,
    weekday,
    when,
)

from epiloom.analytics.combined import COUNTY_NAME_KEYS, get_us_county_mobility
from epiloom.analytics.counties import COUNTY_KEY
from epiloom.functions.codes import parse_positive_code
from epiloom.functions.dates import SUNDAY, date_range_window, is_sunday, week_end
from epiloom.operators.joins import null_safe_join

# Mobility features cover the week ending on the origin and the two preceding weeks.
MOBILITY_LAG_WEEKS = (0, 1, 2)

# Number of days at the end of a week used to detect accelerating case growth.
RECENT_DAYS = 3

# Below this many new cases a week, noise dominates any trend.
LOW_CASE_COUNT = 10

FEATURES = (
    "level",
    "total",
    "scarcity",
    "silent",
    "silent_total",
    "growth_1",
    "growth_2",
    "late_growth",
    "steady_growth_1",
    "steady_growth_2",
    "steady_late_growth",
    *(
        f"{scope}_work_{lag}"
        for scope in ("county", "state")
        for lag in MOBILITY_LAG_WEEKS
    ),
)


def build_county_week_features(counties: DataFrame, mobility: DataFrame) -> DataFrame:
    """Build the `FEATURES`, `last_week` and `next_week` columns for each county and Sunday.

    A row requires counts on its origin and a week earlier. `next_week` is null until observed.
    """
    cases = _compute_weekly_cases(counties)
    county_mobility = _compute_weekly_workplace_mobility(mobility)
    state_mobility = county_mobility.groupBy("state", "origin").agg(
        *(
            avg(f"county_work_{lag}").alias(f"state_work_{lag}")
            for lag in MOBILITY_LAG_WEEKS
        )
    )
    joined = null_safe_join(
        cases, county_mobility, [*COUNTY_NAME_KEYS, "origin"], "left"
    )
    joined = null_safe_join(joined, state_mobility, ["state", "origin"], "left")
    features = joined.withColumns(_case_features() | _mobility_features())
    return features.select(COUNTY_KEY, "origin", "last_week", "next_week", *FEATURES)


def _compute_weekly_cases(counties: DataFrame) -> DataFrame:
    has_names = col("state").isNotNull() & col("county_name").isNotNull()
    counts = (
        counties.filter(weekday("date").isin(SUNDAY, SUNDAY - RECENT_DAYS))
        .withColumn(COUNTY_KEY, parse_positive_code(COUNTY_KEY))
        .dropna(subset=[COUNTY_KEY, "confirmed_cases"])
        .groupBy(COUNTY_KEY, "date")
        .agg(
            F.max("confirmed_cases").alias("confirmed"),
            F.max(when(has_names, struct(*COUNTY_NAME_KEYS))).alias("name"),
        )
    )
    expanding_window = date_range_window([COUNTY_KEY], Window.unboundedPreceding, 0)

    def new_cases_between(*day_offsets: int) -> Column:
        before, after = (
            F.max("confirmed").over(date_range_window([COUNTY_KEY], d, d))
            for d in day_offsets
        )
        return when(after < before, 0).otherwise(after - before)

    weeks = counts.select(
        COUNTY_KEY,
        col("date").alias("origin"),
        "confirmed",
        last("name", ignorenulls=True).over(expanding_window).alias("name"),
        new_cases_between(0, 7).alias("next_week"),
        new_cases_between(-7, 0).alias("last_week"),
        new_cases_between(-14, -7).alias("week_before"),
        new_cases_between(-21, -14).alias("two_weeks_before"),
        new_cases_between(-RECENT_DAYS, 0).alias("late_days"),
    )
    return weeks.filter(is_sunday("origin") & col("last_week").isNotNull()).select(
        "*", "name.*"
    )


def _compute_weekly_workplace_mobility(mobility: DataFrame) -> DataFrame:
    """Average the workplace change per county and origin for each of `MOBILITY_LAG_WEEKS`."""
    by_lag = {
        lag: when(col("weeks_ago") == lag, col("work")) for lag in MOBILITY_LAG_WEEKS
    }
    return (
        get_us_county_mobility(mobility)
        .groupBy(*COUNTY_NAME_KEYS, week_end("date").alias("week_end"))
        .agg(avg("workplaces").alias("work"))
        .withColumn("weeks_ago", explode(lit(list(MOBILITY_LAG_WEEKS))))
        .groupBy(
            *COUNTY_NAME_KEYS,
            date_add("week_end", 7 * col("weeks_ago")).alias("origin"),
        )
        .agg(*(F.max(expr).alias(f"county_work_{lag}") for lag, expr in by_lag.items()))
    )


def _case_features() -> dict[str, Column]:
    log_weekly = log1p("last_week")
    log_total = log1p(greatest("confirmed", lit(0)))
    no_new_cases = (col("last_week") == 0).cast("double")
    features = {
        "level": log_weekly,
        "total": log_total,
        "scarcity": greatest(log1p(lit(LOW_CASE_COUNT)) - log_weekly, lit(0.0)),
        "silent": no_new_cases,
        "silent_total": no_new_cases * log_total,
    }
    growth_rates = {
        "growth_1": log_weekly - log1p("week_before"),
        "growth_2": log_weekly - log1p("two_weeks_before"),
        "late_growth": log1p("late_days") - log1p(col("last_week") / 7 * RECENT_DAYS),
    }
    for name, growth in growth_rates.items():
        features[name] = coalesce(growth, lit(0.0))
        # Moderate growth tends to persist, while a spike is usually a reporting backlog and
        # reverts. A tanh-damped copy lets a linear model treat the two differently.
        features[f"steady_{name}"] = tanh(features[name])
    return features


def _mobility_features() -> dict[str, Column]:
    """Fill missing county mobility with the state mean, and missing state means with 0 (baseline)."""
    features = {}
    for lag in MOBILITY_LAG_WEEKS:
        county_col = f"county_work_{lag}"
        state_col = f"state_work_{lag}"
        features[county_col] = coalesce(county_col, state_col, lit(0.0))
        features[state_col] = coalesce(state_col, lit(0.0))
    return features
