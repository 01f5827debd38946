"""Test quality checks, analyses and extracts on small synthetic feeds against hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from epiloom.cli import jobs
from tests.comparing import collect_tuples
from tests.feeds import (
    case_row,
    county_row,
    day,
    mobility_row,
    make_timestamp,
    write_feeds,
)

US = "United States"


def make_county_rows(counts: dict[int, int], code: str = "1") -> list[dict]:
    return [
        county_row(code, "Alder County", "TX", "48", day(n), c)
        for n, c in counts.items()
    ]


def make_workplace_mobility_rows(
    changes: dict[int, int], county: str | None = "Alder County"
) -> list[dict]:
    place = "US", US, "Texas", county
    return [
        mobility_row(*place, day(n), workplaces=change) for n, change in changes.items()
    ]


def make_geocoded_case_rows(
    fips: str, latitude: float, counts: dict[int, int], name: str = ""
) -> list[dict]:
    place = {
        "fips": fips,
        "admin2": name or fips,
        "latitude": latitude,
        "longitude": 5.0,
    }
    return [
        case_row("Texas", "US", day(n), count, **place) for n, count in counts.items()
    ]


SPELLING_FEEDS = {
    "case_raw": [
        case_row("Texas", "US", day(0), 10, fips="01", admin2="Alder", deaths=1),
        case_row("Texas", "US", day(0), 30, fips="01", admin2="Alder", deaths=1),
        case_row("Texas", "US", day(3), 150, fips="01", admin2="Alder"),
        case_row("Elm, tx", "US", day(0), 10),
        case_row("Tex", "asUS", day(0)),
        case_row(None, "Vélor, South", day(3), 7),
        case_row("Lost", None, day(0), 9),
    ],
    "case_updates": [
        case_row(
            None,
            "US",
            day(0),
            update_id=update_id,
            received_at=make_timestamp(delay_days),
        )
        for update_id, delay_days in ((1, 0.5), (1, 0.5), (2, 4), (3, 4.9), (4, 4))
    ],
    "county_raw": [
        *make_county_rows({0: 26, 1: 40}),
        county_row(" 01", "Adler", "tx", "48", day(1), 35),
    ],
    "mobility_raw": [
        *make_workplace_mobility_rows({1: -20, 4: -40}),
        *make_workplace_mobility_rows({1: -10}, None),
        *make_workplace_mobility_rows({2: 0}, "Aldr Parish"),
        mobility_row("VS", "South Velor", None, None, None),
    ],
}
TIME_SERIES_FEEDS = {
    "county_raw": make_county_rows({0: 10, 1: 24, 3: 17, 7: 31})
    + make_county_rows({0: 1, 7: 23}, "2"),
    "mobility_raw": make_workplace_mobility_rows(
        {**dict.fromkeys(range(6), -30), 6: -44, 7: -29, 8: -90}
    ),
}
SPIKE_FEEDS = {
    "county_raw": make_county_rows({**{n: 4 * n for n in range(8)}, 8: 49, 9: 69})
}
DOUBLING_FEEDS = {"county_raw": make_county_rows({n: 2**n for n in range(1, 8)})}

# (New cases + 1) doubles after a week of +10% workplace mobility and halves after a week of -10%.
_NEW_CASES = [0, *[1, 3] * 6]
GROWTH_FEEDS = {
    "county_raw": make_county_rows(
        {7 * week: sum(_NEW_CASES[: week + 1]) for week in range(13)}
    ),
    "mobility_raw": make_workplace_mobility_rows(
        {7 * week: 10 * (-1) ** week for week in range(11)}
    ),
}
LAG_FEEDS = {
    "case_raw": [
        case_row(None, "US", day(7 * n), 2 ** (n * (n + 1) // 2)) for n in range(4)
    ],
    "mobility_raw": make_workplace_mobility_rows({5: -10, 12: -20, 19: -30}),
}

# 0.06 degrees of latitude is under 7 km, so the first three counties form a chain of neighbors.
SPATIAL_FEEDS = {
    "case_raw": [
        *make_geocoded_case_rows("1", 40.0, {0: 100, 7: 300}),
        *make_geocoded_case_rows("2", 40.06, {0: 0, 2: 100, 7: 150}),
        *make_geocoded_case_rows("3", 40.12, {0: 0, 7: 100}),
        *make_geocoded_case_rows("4", 45.0, {0: 0}, "old"),
        *make_geocoded_case_rows("04", 45.0, {7: 500}, "new"),
    ]
}

# Job name -> (input feeds, columns to compare, all expected rows).
EXAMPLES = {
    "place_key_collisions": (SPELLING_FEEDS, "*", [("case", "TexasUS", 2, 4, 4)]),
    "unmatched_countries": (
        SPELLING_FEEDS,
        "country_region suggestion",
        [
            ("asUS", None),
            ("Vélor, South", "South Velor"),
            ("South Velor", "Vélor, South"),
        ],
    ),
    "unresolved_us_places": (
        SPELLING_FEEDS,
        "*",
        [("Elm, tx", "unknown_code", 1, day(0), day(0), 10)],
    ),
    "county_code_conflicts": (
        SPELLING_FEEDS,
        "code label feed_rows is_most_used",
        [(1, "Alder County", 2, True), (1, "Adler", 1, False)]
        + [(48, "TX", 2, True), (48, "tx", 1, False)],
    ),
    "repeated_reports": (
        SPELLING_FEEDS,
        "*",
        [("US", "Texas", "Alder", day(0), 2, 2, 10)],
    ),
    "mobility_reporting_gaps": (
        SPELLING_FEEDS,
        "*",
        [(US, "Texas", "Alder County", day(2), day(3), 2)],
    ),
    "state_feed_reconciliation": (
        SPELLING_FEEDS,
        "case_confirmed county_confirmed difference found_in",
        [(40, 26, 14, "both"), (None, 40, None, "county"), (150, None, None, "case")],
    ),
    "county_feed_reconciliation": (SPELLING_FEEDS, "*", [(1, 1, 1, 1, 1, 4)]),
    "county_name_crosswalk": (
        SPELLING_FEEDS,
        "*",
        [("Texas", "Alder County", 1, 0), ("Texas", "Aldr Parish", 1, 1)],
    ),
    "case_reporting_delays": (
        SPELLING_FEEDS,
        "*",
        [("US", 0, 1, 0.25), ("US", 4, 3, 1.0)],
    ),
    "state_cases_vs_mobility": (
        SPELLING_FEEDS,
        "confirmed workplaces",
        [(26, None), (40, -10.0)],
    ),
    "county_daily_panel": (
        SPELLING_FEEDS,
        "confirmed mobility_date workplaces",
        [(26, None, None), (40, day(1), -20.0), (35, None, None)],
    ),
    "case_rollup": (
        SPELLING_FEEDS,
        "level confirmed fatality_ratio",
        [
            ("world", 50, 0.04),
            ("country", 50, 0.04),
            ("province", 40, 0.05),
            ("province", 10, None),
        ]
        + [
            (level, count, None)
            for level in ("country", "province")
            for count in (None, 150, 7)
        ]
        + [("world", 157, None)],
    ),
    "mobility_by_level": (
        SPELLING_FEEDS,
        "week_start level feed_rows workplaces",
        [(day(1), "district", 3, -20.0), (day(1), "region", 1, -10.0)],
    ),
    "latest_place_snapshot": (
        SPELLING_FEEDS,
        "province_state confirmed days_behind",
        [("Texas", 150, 0), ("Elm, tx", 10, 3), ("Tex", None, 3), (None, 7, 0)],
    ),
    "country_totals_filled": (
        SPELLING_FEEDS,
        "date confirmed places_carried",
        [
            (day(0), 40, 0),
            (day(1), 30, 1),
            (day(2), 30, 1),
            (day(3), 150, 0),
            (day(3), 7, 0),
        ],
    ),
    "outbreak_aligned_curves": (
        SPELLING_FEEDS,
        "*",
        [("US", "Texas", 0, day(3), 150, 1.0)],
    ),
    "feed_row_counts": (
        SPELLING_FEEDS,
        "*",
        [("case_raw", 7), ("county_raw", 3), ("mobility_raw", 5)],
    ),
    "keyless_case_rows": (SPELLING_FEEDS, "*", [(1,)]),
    "country_codes": (SPELLING_FEEDS, "*", [(US, "US"), ("South Velor", "VS")]),
    "code_spellings": (
        SPELLING_FEEDS,
        "code feed_rows read_as",
        [("1", 2, 1), (" 01", 1, 1), ("48", 3, 48)],
    ),
    "county_feed_postal_codes": (
        SPELLING_FEEDS,
        "postal_code state",
        [("TX", "Texas"), ("tx", None)],
    ),
    "case_feed_postal_codes": (
        SPELLING_FEEDS,
        "city_county postal_code",
        [("Elm", "tx")],
    ),
    "query_feeds": (SPELLING_FEEDS, "*", [("Texas", 3, 150), ("Elm, tx", 1, 10)]),
    "state_dim_clean": (SPELLING_FEEDS, "*", [(48, "Texas"), (48, None)]),
    "county_dim": (SPELLING_FEEDS, "*", [(1, "Alder County"), (1, "Adler")]),
    "case_location_clean": (
        SPELLING_FEEDS,
        "country_region",
        [*zip([US, US, "asUS", "Vélor, South", None])],
    ),
    "case_us_location_clean": (
        SPELLING_FEEDS,
        "city_county province_state",
        [(None, "Texas"), ("Elm", None)],
    ),
    "county_daily_new_cases": (
        TIME_SERIES_FEEDS,
        "confirmed new_cases avg_7d",
        [(10, None, None), (24, 14, 2.0), (17, -7, 1.0), (31, 14, 3.0)]
        + [(1, None, None), (23, 22, 22 / 7)],
    ),
    "county_counts_repair": (
        TIME_SERIES_FEEDS,
        "reported repaired",
        [(10, 10), (24, 17), (17, 17), (31, 31), (1, 1), (23, 23)],
    ),
    "weekly_top_counties": (
        TIME_SERIES_FEEDS,
        "*",
        [(48, day(7), 1, 2, 22), (48, day(7), 2, 1, 21)],
    ),
    "mobility_drop_spells": (
        TIME_SERIES_FEEDS,
        "spell_end spell_days lowest mean_change",
        [(day(6), 7, -44, -32)],
    ),
    "county_reporting_spikes": (SPIKE_FEEDS, "*", [(1, day(8), 21, 4.0)]),
    "county_doubling_time": (DOUBLING_FEEDS, "*", [(1, day(7), 7, 2.0, 1.0)]),
    "mobility_growth_regression": (
        GROWTH_FEEDS,
        "*",
        [("TX", 11, math.log(2) / 10, 0.0, 1.0)],
    ),
    "mobility_case_lag_correlation": (LAG_FEEDS, "*", [(US, 2, 3, -1.0)]),
    "place_alias_groups": (
        SPATIAL_FEEDS,
        "admin2 current_admin2 group_size",
        [
            ("1", "1", 1),
            ("2", "2", 1),
            ("3", "3", 1),
            ("old", "new", 2),
            ("new", "new", 2),
        ],
    ),
    "outbreak_clusters": (
        SPATIAL_FEEDS,
        "fips new_cases cluster_id cluster_size",
        [(1, 200, 1, 3), (2, 150, 1, 3), (3, 100, 1, 3), (4, 500, 4, 1)],
    ),
    "outbreak_spread_paths": (
        SPATIAL_FEEDS,
        "fips parent_fips origin_fips hops",
        [(1, None, 1, 0), (2, 1, 1, 1), (3, 2, 1, 2), (4, None, 4, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all example jobs concurrently and yield their futures, keyed by job name."""

    def collect_job_rows(job, data_dir: str, columns: str) -> list[tuple]:
        return collect_tuples(job(spark, data_dir).select(columns.split()))

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures, all_jobs = {}, jobs()
        for name, (feeds, columns, _) in EXAMPLES.items():
            data_dir = write_feeds(tmp_path_factory.mktemp(name), **feeds)
            futures[name] = pool.submit(
                collect_job_rows, all_jobs[name], data_dir, columns
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    expected = [
        pytest.approx(row, abs=1e-9) for row in sorted(EXAMPLES[name][2], key=str)
    ]
    assert sorted(results[name].result(), key=str) == expected
