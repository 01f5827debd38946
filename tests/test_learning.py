"""Test the ML models for holdout accuracy and data leakage."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, dayofmonth, when

from epiloom.analytics.counties import get_daily_county_counts
from epiloom.learning import forecasts, imputation, profiles
from epiloom.learning.county_weeks import build_county_week_features
from epiloom.learning.linear import LinearModel
from epiloom.sources.feeds import clean_mobility, read_feed
from epiloom.sources.schemas import (
    MOBILITY_COLUMNS,
    MOBILITY_MEASURES,
    MOBILITY_LOCATION_KEY,
)
from tests.comparing import assert_tables_equal, collect_tuples
from tests.feeds import (
    county_row,
    day,
    make_feed_df,
    mobility_row,
    generate_dirty_feeds,
    write_feeds,
)

MEASURES = list(MOBILITY_MEASURES)
PLACE = list(MOBILITY_LOCATION_KEY)
WEEK = datetime.timedelta(weeks=1)
WEEK_COLUMNS = ["county_fips_code", "origin", "last_week", "next_week"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_baseline(spark, tables, scale):
    forecast_df = forecasts.county_case_forecast(spark, str(tables / scale))
    log_cases = np.log1p(
        forecast_df.select("predicted", "last_week", "next_week").toPandas()
    )
    model_mae, naive_mae = (
        (log_cases[column] - log_cases.next_week).abs().mean()
        for column in log_cases.columns[:2]
    )
    assert model_mae < 0.95 * naive_mae
    assert list(
        forecasts.compute_forecast_errors(forecast_df).values()
    ) == pytest.approx([model_mae, naive_mae])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_surge_risk_auc_exceeds_threshold(spark, tables, scale):
    risk_df = forecasts.county_surge_risk(spark, str(tables / scale))
    risk_pdf = risk_df.toPandas()
    risks = risk_pdf.risk.values
    auc = np.greater.outer(risks[risk_pdf.surged], risks[~risk_pdf.surged]).mean()
    assert auc > 0.7
    assert forecasts.area_under_roc(risk_df) == pytest.approx(auc, abs=0.01)


def test_every_county_week_with_three_consecutive_counts_is_scored(spark, odd_dir):
    counts = get_daily_county_counts(read_feed(spark, odd_dir, "county_raw")).collect()
    totals = {(fips, date): confirmed for fips, date, confirmed in counts}
    expected = sorted(
        (
            fips,
            date,
            max(current - totals[fips, date - WEEK], 0),
            max(totals[fips, date + WEEK] - current, 0),
        )
        for (fips, date), current in totals.items()
        if date in (day(28), day(35))
        and {(fips, date - WEEK), (fips, date + WEEK)} <= totals.keys()
    )
    predictions = collect_tuples(
        forecasts.county_case_forecast(spark, odd_dir, cutoff=day(28))
    )
    assert sorted(row[:4] for row in predictions) == expected
    assert all(0 <= row[4] < np.inf for row in predictions)
    risks = collect_tuples(forecasts.county_surge_risk(spark, odd_dir, cutoff=day(28)))
    assert sorted(row[:4] for row in risks) == expected
    for *_, last_week, next_week, surged, risk in risks:
        assert (
            surged == (next_week >= 10 and next_week >= 1.25 * last_week)
            and 0 <= risk <= 1
        )


def test_forecast_does_not_leak_future_data(spark, warehouse, odd_dir):
    cutoff = day(28)
    counties_df = read_feed(spark, odd_dir, "county_raw")
    mobility_df = read_feed(spark, odd_dir, "mobility_raw")

    def perturb_after_cutoff(df, **overrides):
        is_after_cutoff = col("date") > cutoff
        return df.withColumns(
            {c: when(is_after_cutoff, v).otherwise(df[c]) for c, v in overrides.items()}
        )

    def forecast_at_cutoff(df, model):
        return forecasts.forecast(df.where(df.origin == cutoff), model).drop(
            "next_week"
        )

    features_df = build_county_week_features(counties_df, mobility_df)
    forecasts.fit_forecast(features_df, cutoff).save(warehouse, "models.m")
    perturbed_df = build_county_week_features(
        perturb_after_cutoff(counties_df, confirmed_cases=10**6, county_name="Renamed"),
        perturb_after_cutoff(mobility_df, **{MOBILITY_COLUMNS["workplaces"]: 500}),
    )
    assert_tables_equal(
        forecast_at_cutoff(
            features_df, LinearModel.load(warehouse, "models.m")
        ).toArrow(),
        forecast_at_cutoff(
            perturbed_df, forecasts.fit_forecast(perturbed_df, cutoff)
        ).toArrow(),
    )


def test_forecast_falls_back_to_last_week_without_training_data(spark, odd_dir):
    forecast_pdf = forecasts.county_case_forecast(
        spark, odd_dir, cutoff=day(7)
    ).toPandas()
    assert len(forecast_pdf) > 0
    np.testing.assert_allclose(
        forecast_pdf.predicted, forecast_pdf.last_week, atol=1e-6
    )


def test_outlook_scores_incomplete_week_with_saved_models(
    spark, warehouse, odd_dir, tmp_path
):
    options = {"output": warehouse.root, "cutoff": day(28)}
    forecast_df = forecasts.county_case_forecast(spark, odd_dir, **options)
    backtest_df = forecast_df.join(
        forecasts.county_surge_risk(spark, odd_dir, **options), WEEK_COLUMNS
    )

    feeds = generate_dirty_feeds()
    feeds["county_raw"] = [
        row for row in feeds["county_raw"] if (row["date"] or day(0)) < day(38)
    ]
    outlook_df = forecasts.county_outlook(
        spark, write_feeds(tmp_path, **feeds), warehouse.root
    )
    expected_df = backtest_df.where(col("origin") == day(35)).select(
        *outlook_df.columns
    )
    assert outlook_df.count() >= expected_df.count() > 0
    assert_tables_equal(
        outlook_df.join(expected_df, WEEK_COLUMNS[0], "semi").toArrow(),
        expected_df.toArrow(),
    )


def test_training_includes_oldest_weeks(spark, tmp_path):
    # Cases double every week at first. The next week that can be predicted is a year later.
    totals = {0: 0, 7: 100, 14: 300, 21: 700, 364: 1000, 371: 1200, 378: 1600}
    rows = [
        county_row("1", "A", "TX", "48", day(n), total) for n, total in totals.items()
    ]
    data_dir = write_feeds(tmp_path, county_raw=rows)
    forecast_df = forecasts.county_case_forecast(
        spark, data_dir, cutoff=day(371), half_life_weeks=50
    )
    # A model trained without the early weeks would just predict last week's count.
    assert forecast_df.first().predicted > 1.5 * forecast_df.first().last_week


def test_outlook_origin_ignores_spurious_rows_on_later_sundays(
    spark, warehouse, odd_dir, tmp_path
):
    feeds = generate_dirty_feeds()
    feeds["county_raw"].append(county_row(None, None, None, None, day(70)))
    feeds["county_raw"].append(county_row("9", None, None, None, day(77), 1))
    baseline = forecasts.county_outlook(spark, odd_dir, warehouse.root).toArrow()
    perturbed_df = forecasts.county_outlook(
        spark, write_feeds(tmp_path, **feeds), warehouse.root
    )
    assert len(baseline) > 0
    assert_tables_equal(perturbed_df.toArrow(), baseline)
    earlier_outlook_df = forecasts.county_outlook(
        spark, odd_dir, warehouse.root, origin=day(21)
    )
    assert {row.origin for row in earlier_outlook_df.collect()} == {day(21)}
    with pytest.raises(ValueError, match="not a Sunday"):
        forecasts.county_outlook(spark, odd_dir, origin=day(22))


def test_transit_imputation_has_low_holdout_rmse(spark, sample_dir):
    holdout_pdf = (
        imputation.mobility_imputation(spark, sample_dir)
        .dropna(subset="actual")
        .toPandas()
    )
    rmse = np.sqrt(((holdout_pdf.estimate - holdout_pdf.actual) ** 2).mean())
    assert len(holdout_pdf) > 500 and rmse < 0.35 * holdout_pdf.actual.std()


def test_imputation_covers_all_missing_days_without_holdout_leakage(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir, "mobility_raw")
    feed_df = feed_df.union(
        make_feed_df(spark, "mobility_raw", [mobility_row("", "Bare", "", "", day(1))])
    )
    daily_means = (
        clean_mobility(feed_df)
        .groupBy(*PLACE, "date")
        .agg(avg("transit_stations"))
        .collect()
    )
    imputed_df = imputation.impute_transit(feed_df)
    expected = [
        tuple(row)
        for row in daily_means
        if row[-1] is None or row.date.day in (10, 20, 30)
    ]
    assert sorted(collect_tuples(imputed_df.drop("estimate")), key=str) == sorted(
        expected, key=str
    )
    assert all(-100 <= row.estimate < np.inf for row in imputed_df.collect())

    transit_column = MOBILITY_COLUMNS["transit_stations"]
    perturbed_transit = when(dayofmonth("date") % 10 == 0, 900).otherwise(
        feed_df[transit_column]
    )
    reimputed_df = imputation.impute_transit(
        feed_df.withColumn(transit_column, perturbed_transit)
    )
    assert_tables_equal(
        reimputed_df.drop("actual").toArrow(), imputed_df.drop("actual").toArrow()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_have_low_inertia_and_centroids_are_saved(
    spark, warehouse, tables, scale
):
    data_dir = str(tables / scale)
    feed_pdf = (
        clean_mobility(read_feed(spark, data_dir, "mobility_raw")).toArrow().to_pandas()
    )
    expected_pdf = feed_pdf.groupby(PLACE, dropna=False)[MEASURES].mean().dropna()
    places_pdf = profiles.mobility_profile_clusters(
        spark, data_dir, warehouse.root
    ).toPandas()
    np.testing.assert_allclose(places_pdf.sort_values(PLACE)[MEASURES], expected_pdf)

    points = places_pdf[MEASURES].values
    centroids = places_pdf.groupby("cluster")[MEASURES].mean()
    squared_distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == places_pdf.cluster).mean() >= 0.98
    inertia = squared_distances[np.arange(len(points)), places_pdf.cluster].sum()
    assert inertia <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    stored_pdf = (
        warehouse.table(profiles.CLUSTER_PROFILES_TABLE).orderBy("cluster").toPandas()
    )
    np.testing.assert_allclose(stored_pdf[MEASURES], centroids)
    assert list(stored_pdf.places) == list(places_pdf.groupby("cluster").size())


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    values = dict.fromkeys(MEASURES, -5)
    rows = [
        mobility_row("NA", "Norland", region, None, day(0), **values)
        for region in (None, "")
    ]
    clustered_df = profiles.cluster_places(make_feed_df(spark, "mobility_raw", rows))
    assert [row.cluster for row in clustered_df.collect()] == [0, 0]


@pytest.mark.parametrize("feeds", ["odd_dir", "sample_dir"])
def test_mobility_index_matches_first_principal_component(
    spark, warehouse, request, feeds
):
    data_dir = request.getfixturevalue(feeds)
    feed_pdf = clean_mobility(read_feed(spark, data_dir, "mobility_raw")).toPandas()
    feed_pdf = feed_pdf.dropna(subset=MEASURES)
    centred_pdf = feed_pdf[MEASURES] - feed_pdf[MEASURES].mean()
    _, singular_values, components = np.linalg.svd(centred_pdf, full_matrices=False)
    weights = components[0] * np.sign(components[0][MEASURES.index("workplaces")])
    scores = (centred_pdf @ weights).groupby([feed_pdf.date, feed_pdf.country_region])
    expected_pdf = scores.agg(feed_rows="size", mobility_index="mean").reset_index()

    index_df = profiles.mobility_index(spark, data_dir, warehouse.root)
    pd.testing.assert_frame_equal(
        index_df.orderBy("date", "country_region").toPandas(), expected_pdf
    )
    stored_pdf = (
        warehouse.table(profiles.INDEX_WEIGHTS_TABLE)
        .toPandas()
        .set_index("measure")
        .loc[MEASURES]
    )
    np.testing.assert_allclose(stored_pdf.weight, weights)
    np.testing.assert_allclose(
        stored_pdf.variance_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )
