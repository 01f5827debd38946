"""One-week-ahead county forecasts of new cases and surge risk.

Both models are trained on all weeks complete as of a cutoff date and evaluated on later weeks.
"""

import datetime
import logging
from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from epiloom.analytics.counties import COUNTY_KEY
from epiloom.functions.dates import SUNDAY
from epiloom.learning.county_weeks import FEATURES, build_county_week_features
from epiloom.learning.linear import LinearModel, fit_classifier, fit_regression
from epiloom.operators.reuse import materialize
from epiloom.session import run_concurrently
from epiloom.sources.feeds import read_feed
from epiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST_MODEL = "models.case_forecast"
SURGE_MODEL = "models.surge_risk"

DEFAULT_CUTOFF = datetime.date(2020, 5, 3)

# Epidemic dynamics drift, so sample weights decay exponentially with age at this half-life.
HALF_LIFE_WEEKS = 2.0

# A surge is at least 10 new cases and a week-over-week increase of at least 25%.
SURGE_MIN_CASES = 10
SURGE_FACTOR = 1.25

_COUNTY_WEEK_COLUMNS = (COUNTY_KEY, "origin", "last_week", "next_week")


def fit_forecast(
    weeks: DataFrame, cutoff: datetime.date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> LinearModel:
    """Fit a regression that predicts the week-over-week log change in new cases."""
    log_change = log1p("next_week") - log1p("last_week")
    weight = _recency_weight(cutoff, half_life_weeks)
    return fit_regression(
        _select_training_weeks(weeks, cutoff), FEATURES, log_change, weight
    )


def forecast(weeks: DataFrame, model: LinearModel) -> DataFrame:
    """Return the `predicted` new cases for the week after each origin."""
    return weeks.select(*_COUNTY_WEEK_COLUMNS, _predict_cases(model))


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute log error of the model and of a naive last-week baseline."""
    errors = (
        avg(F.abs(log1p(prediction_col) - log1p("next_week"))).alias(name)
        for name, prediction_col in (
            ("model", "predicted"),
            ("repeating_last_week", "last_week"),
        )
    )
    return forecasts.agg(*errors).first().asDict()


def fit_surge_risk(
    weeks: DataFrame, cutoff: datetime.date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> LinearModel:
    """Fit a classifier for the probability of a surge in the week after an origin."""
    weight = _recency_weight(cutoff, half_life_weeks)
    return fit_classifier(
        _select_training_weeks(weeks, cutoff), FEATURES, _is_surge(), weight
    )


def predict_surge_risks(weeks: DataFrame, model: LinearModel) -> DataFrame:
    """Return the surge `risk` for the week after each origin, with the outcome where known."""
    return weeks.select(
        *_COUNTY_WEEK_COLUMNS,
        _is_surge().alias("surged"),
        model.probability().alias("risk"),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute ROC AUC: the probability that a surge week is ranked above a non-surge week."""
    labelled = predictions.select("risk", col("surged").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def _predict_cases(model: LinearModel) -> Column:
    cases = expm1(log1p("last_week") + model.score())
    max_count = lit(2.0**63)
    return least(greatest(cases, lit(0.0)), max_count).alias("predicted")


def _is_surge() -> Column:
    return col("next_week") >= greatest(
        lit(SURGE_MIN_CASES), SURGE_FACTOR * col("last_week")
    )


def _select_training_weeks(weeks: DataFrame, cutoff: datetime.date) -> DataFrame:
    return weeks.filter(
        col("next_week").isNotNull() & (date_add("origin", 7) <= cutoff)
    )


def _recency_weight(cutoff: datetime.date, half_life_weeks: float) -> Column:
    weeks_ago = datediff(lit(cutoff), "origin") / 7 - 1
    return F.pow(lit(0.5), weeks_ago / half_life_weeks)


def _load_county_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = (
        read_feed(spark, data_dir, feed) for feed in ("county_raw", "mobility_raw")
    )
    return materialize(build_county_week_features(*feeds))


def _select_holdout_weeks(weeks: DataFrame, cutoff: datetime.date) -> DataFrame:
    return weeks.filter(col("next_week").isNotNull() & (col("origin") >= cutoff))


def county_case_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Fit and save the next-week case forecast, and evaluate it on weeks from the cutoff on."""
    weeks = _load_county_week_features(spark, data_dir)
    model = fit_forecast(weeks, cutoff, half_life_weeks)
    predictions = forecast(_select_holdout_weeks(weeks, cutoff), model)
    _, errors = run_concurrently(
        spark,
        lambda: model.save(Warehouse.at(spark, output), FORECAST_MODEL),
        lambda: compute_forecast_errors(predictions),
    )
    log.info("mean absolute error of ln(1 + new cases) from %s on: %s", cutoff, errors)
    return predictions


def county_surge_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Fit and save the next-week surge classifier, and evaluate it on weeks from the cutoff on."""
    weeks = _load_county_week_features(spark, data_dir)
    model = fit_surge_risk(weeks, cutoff, half_life_weeks)
    predictions = predict_surge_risks(_select_holdout_weeks(weeks, cutoff), model)
    _, auc = run_concurrently(
        spark,
        lambda: model.save(Warehouse.at(spark, output), SURGE_MODEL),
        lambda: area_under_roc(predictions),
    )
    log.info("area under the ROC curve from %s on: %.3f", cutoff, auc)
    return predictions


def county_outlook(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: datetime.date | None = None,
) -> DataFrame:
    """Predict each county's new cases and surge risk for the week after a given Sunday.

    `origin` defaults to the latest Sunday on which any county can be scored, which requires counts
    on that day and a week earlier. Models are loaded from the warehouse; a missing model is fitted
    and saved first.
    """
    if origin and origin.weekday() != SUNDAY:
        raise ValueError(f"the origin {origin} is not a Sunday")
    warehouse = Warehouse.at(spark, output)
    weeks = _load_county_week_features(spark, data_dir)
    origin = origin or weeks.agg(F.max("origin")).first()[0] or DEFAULT_CUTOFF

    def load_or_fit(
        name: str, fit: Callable[[DataFrame, datetime.date], LinearModel]
    ) -> LinearModel:
        if warehouse.exists(name):
            return LinearModel.load(warehouse, name)
        model = fit(weeks, origin)
        model.save(warehouse, name)
        return model

    predicted = _predict_cases(load_or_fit(FORECAST_MODEL, fit_forecast))
    risk = load_or_fit(SURGE_MODEL, fit_surge_risk).probability().alias("risk")
    origin_features = weeks.filter(col("origin") == origin)
    return origin_features.select(COUNTY_KEY, "origin", "last_week", predicted, risk)
