import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.learning.death_delays import (
    estimate_death_delays,
    non_negative_least_squares,
)
from tests.feeds import county_row, day, make_feed_df


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 40))
def test_nnls_solution_satisfies_kkt_conditions(seed, n_rows):
    rng = np.random.default_rng(seed)
    cases = rng.integers(-1, 4, (n_rows, 12)) * rng.choice([0, 1, 1000], 12)
    cases[:, 1], deaths = cases[:, 0], rng.integers(-3, 9, n_rows)
    weights = non_negative_least_squares(cases.T @ cases, cases.T @ deaths)
    neg_gradient = cases.T @ (deaths - cases @ weights)
    assert (
        (weights >= 0).all()
        and (neg_gradient < 1e-3).all()
        and (abs(neg_gradient[weights > 0]) < 1e-3).all()
    )


def test_recovers_known_delays_from_synthetic_data(spark):
    rows = []
    for county in (1, 2):
        cases = (
            100 * np.random.default_rng(county).integers(0, 9, 70) * (np.arange(70) > 0)
        )
        deaths = np.convolve(cases // 100, [0, 0, 0, 2, *[0] * 24, 1])[:70]
        totals = zip(cases.cumsum().tolist(), deaths.cumsum().tolist())
        rows += [
            county_row(str(county), "A", "TX", "48", day(n), *t)
            for n, t in enumerate(totals)
        ]
    null_case_rows = [
        county_row("3", "B", "UT", " 49", day(n), None, n) for n in (0, 1, 3)
    ]
    nonconsecutive_rows = [
        county_row("4", "C", "OH", "39", day(n), 1, 1) for n in (0, 2)
    ]
    feed_df = make_feed_df(
        spark, "county_raw", rows + rows[:9] + null_case_rows + nonconsecutive_rows
    )

    actual = (
        estimate_death_delays(feed_df).orderBy("state_fips_code", "lag_days").collect()
    )
    assert [row[:3] for row in actual] == [
        (state, lag, count)
        for state, count in ((48, 138), (49, 1))
        for lag in range(29)
    ]
    expected_weights = [{3: 0.02, 28: 0.01}.get(i, 0) for i in range(58)]
    assert [row.weight for row in actual] == pytest.approx(expected_weights, abs=1e-9)
    assert actual[0].fatality_ratio == pytest.approx(0.03)
