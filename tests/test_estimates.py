"""Test sketches, sampling and reproduction number estimates against exact or known results."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from epiloom.analytics import mobility, reproduction
from epiloom.analytics.counties import get_daily_county_counts
from epiloom.quality import completeness
from epiloom.sources.feeds import clean_mobility, has_country_and_date, read_feed
from epiloom.sources.schemas import MOBILITY_MEASURES, MOBILITY_LOCATION_KEY
from tests.comparing import bag, collect_tuples
from tests.feeds import county_row, day, make_feed_df


@pytest.mark.parametrize("feeds", ["odd_dir", "sample_dir"])
def test_approx_place_counts_are_close_to_exact_counts(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    places = defaultdict(set)
    for row in (
        read_feed(spark, data_dir, "case_raw").where(has_country_and_date()).collect()
    ):
        monday = row.date.fromordinal(row.date.toordinal() - row.date.weekday())
        for period in (
            ("day", row.date),
            ("week", monday),
            ("month", row.date.replace(day=1)),
        ):
            places[row.country_region, *period].add((row.province_state, row.admin2))
    estimates = collect_tuples(completeness.approx_reporting_places(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(places)
    for *period, estimate in estimates:
        assert estimate == pytest.approx(len(places[tuple(period)]), rel=0.05, abs=2)


def test_high_cardinality_estimate_ignores_duplicates_and_partitioning(spark):
    def estimate_place_counts(num_copies, num_partitions):
        cases_df = spark.range(
            0, 30_000 * num_copies, numPartitions=num_partitions
        ).select(
            lit("US").alias("country_region"),
            lit(None).cast("string").alias("province_state"),
            (col("id") % 30_000).cast("string").alias("admin2"),
            lit(day(0)).alias("date"),
        )
        return bag(
            completeness.estimate_places_per_period(
                completeness.daily_place_sketches(cases_df)
            )
        )

    baseline = estimate_place_counts(1, 1)
    assert estimate_place_counts(3, 7) == baseline
    assert all(row[-1] == pytest.approx(30_000, rel=0.03) for row in baseline)


def test_approx_quantiles_are_within_rank_tolerance(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir, "mobility_raw")
    large_group_df = spark.range(60_000).select(
        lit("Norland").alias("country_region"),
        lit(day(0)).alias("date"),
        (xxhash64("id") % 100_000).alias(feed_df.columns[-1]),
    )
    feed_df = feed_df.unionByName(large_group_df, allowMissingColumns=True)
    groups = defaultdict(list)
    for row in clean_mobility(feed_df).collect():
        for measure in MOBILITY_MEASURES:
            if row[measure] is not None:
                groups[row.date, row.country_region, measure].append(row[measure])

    rows = mobility.compute_daily_quantiles(feed_df).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(groups[row[:3]])
        assert row.value_count == len(values) and row.p10 <= row.p50 <= row.p90
        for name, quantile in mobility.QUANTILES.items():
            min_rank = values.index(row[name]) + 1
            max_rank = bisect.bisect(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_stratified_sample_keeps_full_series_for_ten_percent_of_places(
    spark, warehouse, odd_dir
):
    feed_df = read_feed(spark, odd_dir, "mobility_raw").where(has_country_and_date())
    rows_per_place = bag(feed_df.select(*MOBILITY_LOCATION_KEY))
    place_counts = Counter(country for country, *_ in rows_per_place)
    sample = mobility.mobility_place_sample(spark, odd_dir, warehouse.root).collect()

    sample_sizes = {
        country: math.ceil(count / 10) for country, count in place_counts.items()
    }
    assert Counter(row.country_region for row in sample) == sample_sizes
    for row in sample:
        assert row.feed_rows == rows_per_place[row[:3]]
        assert (
            row.weight
            == place_counts[row.country_region] / sample_sizes[row.country_region]
        )
    sampled_places = {row[:3] for row in sample}
    stored = bag(warehouse.table(mobility.MOBILITY_SAMPLE_TABLE).drop("weight"))
    assert stored == Counter(
        row for row in collect_tuples(feed_df) if row[1:4] in sampled_places
    )


def test_incidence_interpolates_gaps_and_applies_downward_corrections(spark):
    totals = {0: 10, 1: 50, 2: 14, 5: 20}
    rows = [
        county_row("1", "A", "TX", "48", day(n), total) for n, total in totals.items()
    ]
    incidence_df = reproduction.compute_daily_incidence(
        get_daily_county_counts(make_feed_df(spark, "county_raw", rows))
    )
    assert sorted(collect_tuples(incidence_df)) == [
        (1, day(n), x) for n, x in enumerate([4, 0, 2, 2, 2], 1)
    ]


def test_intervals_cover_true_reproduction_number_in_simulated_outbreaks(spark):
    rng = np.random.default_rng(0)
    weights = reproduction.discretize_serial_interval(4.7, 2.9)
    assert sum(lag * weight for lag, weight in enumerate(weights, 1)) == pytest.approx(
        4.7, abs=0.1
    )
    r_by_county = dict(enumerate(rng.uniform(0.8, 1.6, 200), start=1))
    rows = []
    for fips, r in r_by_county.items():
        cases = [0, 200]
        while len(cases) < 40:
            cases.append(
                rng.poisson(r * sum(w * c for w, c in zip(weights, cases[::-1])))
            )
        totals = enumerate(np.cumsum(cases).tolist())
        rows += [
            county_row(str(fips), "A", "TX", "48", day(n), total) for n, total in totals
        ]

    incidence_df = reproduction.compute_daily_incidence(
        get_daily_county_counts(make_feed_df(spark, "county_raw", rows))
    )
    estimates_pdf = (
        reproduction.estimate_reproduction_numbers(incidence_df)
        .where(col("date") > day(8))
        .toPandas()
    )
    true_r = estimates_pdf.county_fips_code.map(r_by_county)
    assert len(estimates_pdf) == 200 * 31
    assert (
        0.92
        < true_r.between(estimates_pdf.r_lower, estimates_pdf.r_upper).mean()
        < 0.98
    )
    assert (estimates_pdf.r_mean - true_r).abs().mean() < 0.06


def test_reporting_backlog_spike_is_flagged_unreliable(spark):
    totals = [50 * n + (900 if n >= 40 else 0) for n in range(41)]
    rows = [
        county_row("1", "A", "TX", "48", day(n), total)
        for n, total in enumerate(totals)
    ]
    incidence_df = reproduction.compute_daily_incidence(
        get_daily_county_counts(make_feed_df(spark, "county_raw", rows))
    )
    steady, backlog = (
        reproduction.estimate_reproduction_numbers(incidence_df).orderBy("date").tail(2)
    )
    assert steady.reliable and steady.r_mean == pytest.approx(1, abs=0.01)
    assert not backlog.reliable and backlog.r_lower < 1 < backlog.r_upper


def test_reproduction_intervals_are_ordered_and_finite_on_dirty_data(spark, odd_dir):
    estimates = reproduction.county_reproduction_number(spark, odd_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) > 0
    assert all(
        0 < row.r_lower < row.r_mean < row.r_upper < math.inf for row in estimates
    )
