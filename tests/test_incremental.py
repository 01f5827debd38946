"""Test that merge results are independent of batching, input order, reruns and failures."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from epiloom.incremental import dimensions, late_data, merges, totals
from epiloom.plans import lineage, tables, views
from epiloom.sources.feeds import has_country_and_date, read_feed
from tests.comparing import (
    assert_matches_expected_sql,
    bag,
    get_physical_plan,
    measure_shuffle_bytes,
    collect_tuples,
)
from tests.conftest import SimulatedJobFailure
from tests.feeds import (
    HEADER,
    case_row,
    csv_lines,
    day,
    make_feed_df,
    mobility_row,
    make_timestamp,
    generate_dirty_feeds,
    write_feeds,
)

LOCATION_DATE_ROWS = [
    (f"{place:0100d}", day(offset)) for place in range(40) for offset in range(210)
]


@pytest.fixture(scope="module")
def halves(tmp_path_factory):
    """Create two data directories, each with the full raw feeds and half of the late-arriving data."""
    feeds = generate_dirty_feeds()
    return [
        write_feeds(
            tmp_path_factory.mktemp("half"),
            **feeds
            | {feed: feeds[feed][half::2] for feed in ("case_updates", "mobility_csv")},
        )
        for half in (0, 1)
    ]


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write 30 weeks of data with synthetic 100-byte place names and few duplicates or updates."""
    name, date = LOCATION_DATE_ROWS[0]
    cases = [
        case_row(place, "US", report_date, 1)
        for place, report_date in LOCATION_DATE_ROWS
    ]
    return write_feeds(
        tmp_path_factory.mktemp("long"),
        case_raw=[*cases, case_row(name, "US", day(1), 7)],
        case_updates=[
            case_row(
                name,
                "US",
                day(offset),
                5,
                update_id=offset,
                received_at=make_timestamp(300),
            )
            for offset in range(0, 220, 7)
        ],
        mobility_raw=[
            mobility_row("US", "United States", place, None, report_date, workplaces=1)
            for place, report_date in LOCATION_DATE_ROWS
        ],
        mobility_csv=csv_lines(
            "a", make_timestamp(300), HEADER, f"US,United States,{name},,{date},,,,,9,"
        ),
    )


@pytest.fixture
def shuffled_by_writes(monkeypatch) -> list[float]:
    """Record the shuffle bytes of each Parquet write during the test."""
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_bytes


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.case_updates_merge, merges.CASE_REPORTS_TABLE),
        (merges.mobility_delivery_merge, merges.MOBILITY_CURRENT_TABLE),
        (dimensions.case_location_upsert, dimensions.CASE_LOCATION_ADDED_TABLE),
        (totals.world_cases_incremental, totals.WORLD_TOTALS_TABLE),
        (late_data.late_data_refresh, tables.CASE_FACT),
    ],
)
def test_results_are_unaffected_by_batching_failures_and_reruns(
    spark, warehouse, odd_dir, halves, stop_before_publishing, job, table
):
    job(spark, halves[1], warehouse.root)
    rows_before = bag(warehouse.table(table))
    stop_before_publishing(table)
    with pytest.raises(SimulatedJobFailure):
        job(spark, halves[0], warehouse.root)
    assert bag(warehouse.table(table)) == rows_before

    assert_matches_expected_sql(job, job(spark, halves[0], warehouse.root), odd_dir)
    snapshot = {name: bag(warehouse.table(name)) for name in warehouse.table_names()}
    job(spark, odd_dir, warehouse.root)
    assert {name: bag(warehouse.table(name)) for name in snapshot} == snapshot


def test_merge_rewrites_only_affected_partition_and_quarantines_invalid_rows(
    spark, warehouse, odd_dir
):
    cases_df = read_feed(spark, odd_dir, "case_raw")
    merges.store_case_reports(warehouse, cases_df)
    files_before = set(warehouse.table(merges.CASE_REPORTS_TABLE).inputFiles())
    updates = [
        case_row("New", "US", day(2), 1, update_id=1, received_at=make_timestamp(3)),
        *[case_row("New", None, day(20), 1, update_id=2, received_at=make_timestamp(3))]
        * 2,
    ]
    merges.merge_case_updates(warehouse, make_feed_df(spark, "case_updates", updates))

    changed_files = files_before ^ set(
        warehouse.table(merges.CASE_REPORTS_TABLE).inputFiles()
    )
    assert changed_files and all(
        f"week_start={day(1)}" in file for file in changed_files
    )
    rejected_count = warehouse.table(merges.REJECTED_CASE_REPORTS_TABLE).count()
    assert rejected_count == cases_df.filter(~has_country_and_date()).count() + 1


def test_merge_counts_rejected_lines_by_reason(spark, warehouse, odd_dir):
    merges.store_mobility(warehouse, read_feed(spark, odd_dir, "mobility_raw"))
    dirty_lines_df = read_feed(spark, odd_dir, "mobility_csv").filter(
        col("line_no") > 151
    )
    assert merges.merge_deliveries(warehouse, dirty_lines_df) == {
        "malformed": 3,
        "wrong_field_count": 3,
        "repeated_header": 1,
        "wrong_type": 7,
        "no_country_or_date": 2,
    }


def test_total_becomes_null_when_last_value_is_retracted(spark, warehouse):
    raw_df = make_feed_df(spark, "case_raw", [case_row(None, "US", day(0), 5)] * 2)
    running_totals = totals.RunningTotals(warehouse, "totals.t", raw_df)
    running_totals.start()

    def apply_update(update_id, confirmed):
        update = case_row(
            None,
            "US",
            day(0),
            confirmed,
            update_id=update_id,
            received_at=make_timestamp(1),
        )
        running_totals.apply(make_feed_df(spark, "case_updates", [update]))
        return collect_tuples(
            warehouse.table(running_totals.table).select("confirmed", "updated_reports")
        )

    assert warehouse.table(running_totals.table).first().confirmed == 10
    assert apply_update(2, 7) == [(7, 1)]
    assert apply_update(1, 99) == [(7, 1)]
    assert apply_update(3, None) == [(None, 1)]


def test_update_batch_scans_only_affected_week_partition(
    spark, warehouse, odd_dir, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    running_totals = totals.RunningTotals(
        warehouse, "totals.t", read_feed(spark, odd_dir, "case_raw")
    )
    running_totals.start()
    plans, original_append = [], warehouse.append

    def record_and_append(name, df, load_no):
        plans.append(get_physical_plan(df))
        return original_append(name, df, load_no)

    monkeypatch.setattr(warehouse, "append", record_and_append)
    update = case_row(
        "Texas", "US", day(10), 1, update_id=1, received_at=make_timestamp(11)
    )
    running_totals.apply(make_feed_df(spark, "case_updates", [update]))
    (plan,) = plans
    assert "case_raw" not in plan
    assert set(re.findall(r"/week_start=([0-9-]+)", plan)) == {str(day(8))}


def test_upsert_appends_to_dimension_used_by_views(spark, warehouse, tmp_path):
    update = case_row(
        "Ohio", "US", day(1), 1, update_id=1, received_at=make_timestamp(2)
    )
    raw_row = case_row("Utah", "US", day(0))
    data_dir = write_feeds(tmp_path, case_raw=[raw_row], case_updates=[update])
    views.v_world_cases(spark, data_dir, warehouse.root)
    files_before = set(warehouse.table(tables.CASE_LOCATION_CLEAN).inputFiles())
    dimensions.case_location_upsert(spark, data_dir, warehouse.root)
    dimension_df = warehouse.table(tables.CASE_LOCATION_CLEAN)
    assert set(collect_tuples(dimension_df.drop("id"))) == {
        ("Ohio", "United States"),
        ("Utah", "United States"),
    }
    assert files_before < set(dimension_df.inputFiles())


def test_late_data_preserves_rows_added_by_rebuild(spark, warehouse):
    def rebuild_and_apply_updates(
        day_offsets: list[int], updates: list[dict]
    ) -> list[int]:
        rows = [case_row(None, "US", day(offset), offset) for offset in day_offsets]
        keyed_df = tables.with_case_key(make_feed_df(spark, "case_raw", rows))
        warehouse.replace(tables.CASE_KEYED, keyed_df)
        views.build_missing_tables(
            warehouse, "no feeds", [views.VIEWS["v_world_cases"]]
        )
        late_data.apply_case_updates(
            warehouse, make_feed_df(spark, "case_updates", updates)
        )
        return sorted(
            row.confirmed for row in warehouse.table(tables.CASE_FACT).collect()
        )

    update = case_row(
        None, "US", day(1), 50, update_id=1, received_at=make_timestamp(2)
    )
    assert rebuild_and_apply_updates([1, 2], [update]) == [2, 50]
    assert rebuild_and_apply_updates([1, 2, 3], []) == [2, 3, 50]


def test_late_data_does_not_shuffle_full_history(
    spark, long_history, shuffled_by_writes
):
    job = late_data.late_data_refresh
    assert_matches_expected_sql(job, job(spark, long_history), long_history)
    assert 0 < sum(shuffled_by_writes) < 100 * len(LOCATION_DATE_ROWS)


def test_missing_dimensions_share_one_feed_scan(spark, warehouse, odd_dir, scans):
    scan_counts = scans(lineage.store_missing, warehouse, odd_dir, lineage.LINEAGE)
    assert [scan_counts[name] for name in ("case_raw", "mobility_raw")] == [1, 1]
    assert [
        scan_counts[name] for name in ("case_keyed", "mobility_keyed", "county_raw")
    ] == [2, 2, 2]
    build_from_feeds = lineage.from_feeds(spark, odd_dir)
    for name in lineage.LINEAGE:
        assert warehouse.table(name).dtypes == build_from_feeds(name).dtypes
        assert bag(warehouse.table(name)) == bag(build_from_feeds(name))


def test_late_data_scans_csv_once_and_adds_locations_from_accepted_lines(
    spark, warehouse, tmp_path, scans
):
    # Synthetic lines: a duplicate, a missing date, a missing country, a wrong type and an empty line.
    lines = [
        *["NA,Norland,a,,2020-03-02,1,2,3,4,5,6"] * 2,
        "NA,Norland,b,,,1,2,3,4,5,6",
        "NA,,c,,2020-03-02,1,2,3,4,5,6",
        "NA,Norland,d,,2020-03-02,x,2,3,4,5,6",
        "",
    ]
    data_dir = write_feeds(
        tmp_path, mobility_csv=csv_lines("a", make_timestamp(3), HEADER, *lines)
    )
    assert (
        scans(late_data.late_data_refresh, spark, data_dir, warehouse.root)[
            "mobility_csv"
        ]
        == 1
    )

    regions_df = warehouse.table(tables.MOBILITY_LOCATION).select("sub_region_1")
    assert sorted(collect_tuples(regions_df)) == [("a",), ("b",), ("c",)]
    assert warehouse.table(tables.MOBILITY_FACT).count() == 1
    assert warehouse.table(merges.REJECTED_MOBILITY_LINES_TABLE).count() == 4


def test_merge_shuffles_only_reports_with_conflicting_keys(
    spark, long_history, shuffled_by_writes
):
    job = merges.case_updates_merge
    assert_matches_expected_sql(job, job(spark, long_history), long_history)
    assert 0 < sum(shuffled_by_writes) < 100 * len(LOCATION_DATE_ROWS)
