"""Tests for the standard reports, using small synthetic feeds and hand-computed results."""

import math

import pytest

from epiloom.plans import inspection, lineage, models, refresh, tables, views
from epiloom.reports import definitions, history, latest, stored
from epiloom.sources.schemas import MOBILITY_MEASURES
from tests.comparing import bag, collect_tuples
from tests.feeds import (
    HEADER,
    case_row,
    county_row,
    csv_lines,
    day,
    mobility_row,
    make_timestamp,
    write_feeds,
)

FIRST = day(0)
SECOND = day(1)
US = "United States"

CASES = [
    case_row("Texas", "US", SECOND, 10, admin2="Travis", deaths=1, active=9),
    case_row("Texas", "US", SECOND, 20, admin2="Harris", deaths=2, active=18),
    case_row("Travis County, TX", "US", FIRST, 3, deaths=0, recovered=0),
    case_row("Lackland, TX (ship)", "US", FIRST, 2, deaths=0, recovered=1),
    case_row("Washington, D.C.", "US", FIRST, 1, deaths=0, recovered=0),
    case_row("California", "US", SECOND, 7, deaths=1, recovered=2, active=4),
    case_row(None, "Korea, South", SECOND, 50, deaths=5, recovered=5, active=40),
    case_row(None, "Namibia", SECOND, 4, deaths=0, recovered=0, active=4),
    case_row("Nowhere", None, SECOND, 99, deaths=9, recovered=9, active=81),
]
MOBILITY = [
    mobility_row("US", US, None, None, SECOND, workplaces=-10, residential=4),
    mobility_row("US", US, "Texas", None, SECOND, workplaces=-20, residential=8),
    mobility_row("US", US, "Texas", "Travis County", SECOND, workplaces=-60),
    mobility_row("US", US, "Texas", None, FIRST, workplaces=-2, residential=1),
    mobility_row(
        "KR", "South Korea", None, "Seoul", SECOND, workplaces=-5, residential=2
    ),
    mobility_row("NA", "Namibia", None, None, SECOND, workplaces=-8, residential=2),
    mobility_row(None, "Namibia", "Khomas", None, SECOND, workplaces=-4, residential=6),
]
COUNTIES = [
    county_row("48453", "Travis County", "TX", "48", FIRST, 4, 0),
    county_row("48453", "Travis County", "TX", "48", SECOND, 11, 1),
    county_row("48201", "Harris County", "TX", "48", SECOND, 21, 2),
    county_row("00000", "Statewide Unallocated", "TX", "48", SECOND, 1, 0),
    county_row("00000", "Unassigned", "AL", "01", SECOND, 5, 0),
    county_row("99001", "Unknown County", "ZZ", "99", FIRST, 6, 0),
]

US_CROSS = [(SECOND, US, 37, -30.0, 6.0), (FIRST, US, 6, -2.0, 1.0)]

# Expected rows for each job, in order, excluding the four measures that are null in these feeds.
EXPECTED = {
    (latest.world_cases, views.v_world_cases): [
        (SECOND, "Korea, South", 50, 5, 5, 40),
        (SECOND, "Namibia", 4, 0, 0, 4),
        (SECOND, US, 37, 4, 2, 31),
        (FIRST, US, 6, 0, 1, None),
    ],
    (latest.world_mobility, views.v_world_mobility): [
        (SECOND, "Namibia", -6.0, 4.0),
        (SECOND, "South Korea", -5.0, 2.0),
        (SECOND, US, -30.0, 6.0),
        (FIRST, US, -2.0, 1.0),
    ],
    (latest.world_cases_vs_mobility,): [
        (SECOND, "Namibia", 4, -8.0, 2.0),
        (SECOND, "Namibia", 4, -4.0, 6.0),
        *US_CROSS,
    ],
    (views.v_world_cross,): [(SECOND, "Namibia", 4, -6.0, 4.0), *US_CROSS],
    (latest.country_cases,): [(SECOND, 37, 4, 2, 31), (FIRST, 6, 0, 1, None)],
    (latest.country_mobility, views.v_us_mobility): [
        (SECOND, -30.0, 6.0),
        (FIRST, -2.0, 1.0),
    ],
    (latest.us_cases_by_state, views.v_us_cases_by_state): [
        (SECOND, "Texas", 30, 3),
        (FIRST, "Texas", 3, 0),
    ],
    (latest.state_cases, views.publish_state_view): [
        (SECOND, 30, 3, None, 27),
        (FIRST, 5, 0, 1, None),
    ],
    (latest.state_mobility, views.v_tx_mobility): [
        (SECOND, -40.0, 8.0),
        (FIRST, -2.0, 1.0),
    ],
    (latest.state_cases_by_county, views.v_tx_cases_by_county): [
        (SECOND, "Harris County", 21, 2),
        (SECOND, "Statewide Unallocated", 1, 0),
        (SECOND, "Travis County", 11, 1),
        (SECOND, "Unassigned", 1, 0),
        (FIRST, "Travis County", 4, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    feeds_dir = tmp_path_factory.mktemp("by_hand")
    return write_feeds(
        feeds_dir, case_raw=CASES, mobility_raw=MOBILITY, county_raw=COUNTIES
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        pytest.param(job, rows, id=job.__name__)
        for jobs, rows in EXPECTED.items()
        for job in jobs
    ],
)
def test_report_returns_expected_rows_in_order(spark, data_dir, job, rows):
    assert collect_tuples(job(spark, data_dir).drop(*MOBILITY_MEASURES[:4])) == rows


def test_case_listing_is_sorted_with_null_names_first(spark, odd_dir):
    def get_sort_key(row):
        days_ago = math.inf if row.date is None else (FIRST - row.date).days
        return (
            days_ago,
            row.country_region,
            row.province_state is not None,
            row.province_state,
        )

    sort_keys = list(
        map(get_sort_key, history.place_case_listing(spark, odd_dir).collect())
    )
    assert sort_keys == sorted(sort_keys)


def test_model_row_counts(spark, data_dir):
    assert set(collect_tuples(inspection.model_row_counts(spark, data_dir))) == {
        ("mobility_keyed", 7, 0),
        ("mobility_location", 6, 0),
        ("mobility_fact", 7, 0),
        ("case_keyed", 9, 1),
        ("case_location_detail", 9, 1),
        ("case_location", 8, 1),
        ("case_us_location", 5, 0),
        ("case_fact", 9, 1),
    }


def test_parameters_override_default_location(spark, data_dir):
    assert collect_tuples(latest.country_cases(spark, data_dir, "Namibia")) == [
        (SECOND, 4, 0, 0, 4)
    ]
    assert collect_tuples(views.publish_state_view(spark, data_dir, code="CA")) == [
        (SECOND, 7, 1, 2, 4)
    ]
    alabama_df = latest.state_cases_by_county(spark, data_dir, "Alabama", rows=1)
    assert collect_tuples(alabama_df) == [(SECOND, "Statewide Unallocated", 5, 0)]


def test_parameters_are_safe_from_sql_injection(spark, warehouse, tmp_path):
    # A synthetic name containing every character with special meaning in a SQL statement.
    country = "d'Ivoire \\' OR true -- {x} ${spark.app.name} :country"
    data_dir = write_feeds(
        tmp_path, case_raw=[*CASES, case_row(None, country, FIRST, 8)]
    )
    report = definitions.COUNTRY_CASES
    views.build_missing_tables(warehouse, data_dir, [report])
    view = warehouse.replace_view(
        "views.v", report.view_query(warehouse, country=country)
    )
    assert collect_tuples(view) == [(FIRST, 8, None, None, None)]
    assert bag(report.history(warehouse, country=country)) == bag(view)
    with pytest.raises(TypeError):
        report.history(warehouse, state="Texas")


def test_views_reflect_rebuilt_tables(spark, warehouse, data_dir, tmp_path):
    views.publish_views(spark, data_dir, warehouse.root)
    query = "SELECT sum(confirmed) FROM epiloom_views.v_world_cases"
    assert collect_tuples(spark.sql(query)) == [(97,)]
    subset_dir = write_feeds(tmp_path / "fewer", case_raw=CASES[:2])
    models.case_model_build(spark, subset_dir, warehouse.root)
    assert collect_tuples(spark.sql(query)) == [(30,)]


def test_publishing_and_reporting_do_not_modify_refreshed_model(
    spark, warehouse, tmp_path
):
    delivery = csv_lines(
        "a.csv", make_timestamp(3), HEADER, f"US,{US},Texas,,{day(2)},,,,,-9,"
    )
    feeds = {"case_raw": CASES, "mobility_raw": MOBILITY, "county_raw": COUNTIES}
    job_args = (
        spark,
        write_feeds(tmp_path, **feeds, mobility_csv=delivery),
        warehouse.root,
    )
    refresh.full_refresh(*job_args)
    versions = {
        name: warehouse.versions(name).current() for name in warehouse.table_names()
    }
    for name in (*views.VIEWS, "publish_views", "publish_state_view"):
        getattr(views, name)(*job_args)
    all_rows = stored.stored_model_reports(*job_args).orderBy("row_no").collect()
    assert {name: warehouse.versions(name).current() for name in versions} == versions

    def get_rows(report: str, *columns: str) -> list[tuple]:
        return [
            tuple(row[name] for name in columns)
            for row in all_rows
            if row.report == report
        ]

    assert {row.report for row in all_rows} == set(stored.STANDARD_REPORTS)
    assert get_rows("state_mobility", "row_no", "workplaces") == [
        (1, -9.0),
        (2, -40.0),
        (3, -2.0),
    ]
    assert get_rows("us_cases", "place", "active", "parks") == [
        (None, 31, None),
        (None, None, None),
    ]
    by_county = EXPECTED[latest.state_cases_by_county, views.v_tx_cases_by_county]
    assert (
        get_rows("state_cases_by_county", "date", "place", "confirmed", "deaths")
        == by_county
    )

    warehouse.replace(
        tables.MOBILITY_FACT, warehouse.table(tables.MOBILITY_FACT).limit(2)
    )
    counts = set(collect_tuples(inspection.model_row_counts(*job_args)))
    assert {("mobility_keyed", 8, 0), ("mobility_fact", 2, 0)} <= counts


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_combined_reports_match_standalone_reports(warehouse, request, folder):
    lineage.store_missing(warehouse, request.getfixturevalue(folder), lineage.LINEAGE)
    all_rows = stored.run_standard_reports(warehouse).orderBy("row_no").collect()
    for name, (report, row_limit, place_col) in stored.STANDARD_REPORTS.items():
        standalone_df = report.latest(warehouse, row_limit)
        columns = [
            "place" if column == place_col else column
            for column in standalone_df.columns
        ]
        actual = [
            tuple(row[column] for column in columns)
            for row in all_rows
            if row.report == name
        ]
        assert actual == collect_tuples(standalone_df), name


def test_combined_reports_share_fact_table_scans(warehouse, data_dir, scans):
    views.build_missing_tables(warehouse, data_dir, views.VIEWS.values())
    standalone_scans = scans(
        lambda: definitions.WORLD_MOBILITY.latest(warehouse, 1).collect()
    )
    combined_scans = scans(lambda: stored.run_standard_reports(warehouse).collect())
    assert combined_scans["mobility_fact"] == standalone_scans["mobility_fact"]
    assert combined_scans["case_fact"] == 2


def test_county_rows_are_counted_once_when_fips_codes_have_conflicting_names(
    spark, tmp_path
):
    rows = [
        county_row("1", "Alder", "TX", "48", FIRST, 1),
        county_row("1", "Alder", "tx", "48", FIRST, 2),
        county_row("1", "Adler", None, "48", FIRST, 4),
        county_row("2", None, "OK", "48", FIRST, 8),
        county_row(None, "Lost", "TX", "48", FIRST, 16),
        county_row("1", "Birch", "ZZ", "99", FIRST, 32),
    ]
    data_dir = write_feeds(tmp_path, county_raw=rows)
    county_df = history.county_case_history(spark, data_dir).select(
        "confirmed", "state", "county"
    )
    assert sorted(collect_tuples(county_df)) == [
        *((cases, "Texas", "Alder") for cases in (1, 2, 4)),
        *((cases, "Texas", None) for cases in (8, 16)),
        (32, None, "Birch"),
    ]
    state_df = history.county_feed_state_history(spark, data_dir).select(
        "state", "confirmed"
    )
    assert set(collect_tuples(state_df)) == {("Texas", 31), (None, 32)}


def test_filtered_report_includes_rows_with_same_concatenated_location_key(
    spark, tmp_path
):
    case_rows = [case_row("Texas", "US", FIRST, 1), case_row("Tex", "asUS", FIRST, 2)]
    mobility_rows = [
        mobility_row("US", US, "Texas", None, FIRST, parks=1),
        mobility_row("US", US, None, "Texas", FIRST, parks=5),
    ]
    data_dir = write_feeds(tmp_path, case_raw=case_rows, mobility_raw=mobility_rows)
    assert latest.state_cases(spark, data_dir).first().confirmed == 3
    assert latest.country_cases(spark, data_dir).first().confirmed == 3
    assert latest.state_mobility(spark, data_dir).first().parks == 3.0
