"""Tests that streams match the batch result across multiple deliveries and a mid-batch failure."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epiloom import cli
from epiloom.plans.tables import case_locations
from epiloom.sources.feeds import read_feed
from epiloom.streaming import cases, counties, mobility, pairs
from tests.comparing import assert_matches_expected_sql, bag, collect_tuples
from tests.feeds import (
    HEADER,
    county_row,
    day,
    make_feed_df,
    make_feed_table,
    generate_dirty_feeds,
)

NUM_DELIVERIES = 3

# Each streaming job, paired with the last table it writes in a micro-batch.
STREAMS = [
    (mobility.stream_mobility_ingest, mobility.LIVE_STAGING.load_log),
    (mobility.stream_mobility_windows, mobility.STATE_WINDOWS),
    (cases.stream_case_model, cases.LIVE_CASE_FACT),
    (cases.stream_world_cases, cases.LIVE_WORLD_CASES),
    (cases.stream_revision_monitor, cases.REVISION_COUNTS),
    (counties.stream_county_milestones, counties.COUNTY_MILESTONES),
    (pairs.stream_cases_vs_mobility, pairs.PAIRS),
]


@pytest.fixture
def arrive(tmp_path):
    """Provide a function that writes deliveries of each streamed feed and returns the directory."""
    feeds = generate_dirty_feeds()
    data_dir = tmp_path / "feeds"
    data_dir.mkdir()
    pq.write_table(
        make_feed_table("case_raw", feeds.pop("case_raw")),
        data_dir / "case_raw.parquet",
    )
    for feed in feeds:
        (data_dir / f"{feed}.parquet").mkdir()

    def write_deliveries(*delivery_ids: int) -> str:
        for delivery_id in delivery_ids:
            for feed, rows in feeds.items():
                table = make_feed_table(feed, rows[delivery_id::NUM_DELIVERIES])
                pq.write_table(
                    table, data_dir / f"{feed}.parquet" / f"{delivery_id}.parquet"
                )
        return str(data_dir)

    return write_deliveries


@pytest.mark.parametrize(("job", "last_table"), STREAMS)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, warehouse, odd_dir, arrive, stop_before_publishing, job, last_table
):
    assert job(spark, arrive(), warehouse.root).count() == 0
    assert job(spark, arrive(2), warehouse.root).count() > 0
    stop_before_publishing(last_table)
    with pytest.raises(StreamingQueryException):
        job(spark, arrive(0), warehouse.root)
    assert_matches_expected_sql(job, job(spark, arrive(1), warehouse.root), odd_dir)
    assert_matches_expected_sql(job, job(spark, arrive(), warehouse.root), odd_dir)
    assert spark.streams.active == []


def test_failed_stream_resumes_after_table_compaction(
    spark, warehouse, odd_dir, arrive, stop_before_publishing, capsys
):
    job = pairs.stream_cases_vs_mobility
    for delivery_id in (0, 1):
        job(spark, arrive(delivery_id), warehouse.root)
    stop_before_publishing(pairs.PAIRS)
    with pytest.raises(StreamingQueryException):
        job(spark, arrive(2), warehouse.root)
    warehouse.replace("live.not_appended", spark.range(3))

    sizes_before = warehouse.file_sizes(pairs.MOBILITY_SEEN)
    cli.main(["compact", warehouse.root])
    sizes_after = warehouse.file_sizes(pairs.MOBILITY_SEEN)
    assert (sorted(sizes_before), sorted(sizes_after)) == ([0, 1, 2], [0, 2])
    assert len(sizes_after[0]) == 1 and sizes_after[2] == sizes_before[2]
    reported_tables = {
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    }
    assert reported_tables == {pairs.PAIRS, pairs.CASES_SEEN, pairs.MOBILITY_SEEN}
    assert_matches_expected_sql(job, job(spark, arrive(), warehouse.root), odd_dir)


def test_each_location_is_inserted_once(spark, warehouse, odd_dir, arrive):
    for delivery_ids in ((0,), (1, 2)):
        cases.stream_case_model(spark, arrive(*delivery_ids), warehouse.root)
    stored_df = warehouse.table(cases.LIVE_CASE_LOCATION).drop("load_no")
    assert bag(stored_df) == bag(
        case_locations(read_feed(spark, odd_dir, "case_updates"))
    )


def test_stream_leaves_session_config_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll
    counties.stream_county_milestones(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_csv_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    def run_ingest():
        return set(
            collect_tuples(
                mobility.stream_mobility_ingest(spark, str(tmp_path), warehouse.root)
            )
        )

    landing_dir = tmp_path / "mobility_csv"
    landing_dir.mkdir()
    assert run_ingest() == set()
    (landing_dir / "a.csv").write_text(
        f'{HEADER}\nNO,"Nor\nland",,,2020-03-02,1,,,,,\nbad\n'
    )
    assert run_ingest() == {("a.csv", 1, 1, day(1), day(1))}
    (landing_dir / "b.csv").write_text(HEADER)
    assert run_ingest() == {
        ("a.csv", 1, 1, day(1), day(1)),
        ("b.csv", 0, 0, None, None),
    }


def test_milestone_upsert_rewrites_only_changed_week_partitions(spark, warehouse):
    def upsert_and_list_files(*days_by_county):
        rows = [
            county_row(code, "A", "TX", "48", day(n), 100) for code, n in days_by_county
        ]
        milestones_df = counties.compute_milestones(
            make_feed_df(spark, "county_raw", rows)
        )
        counties.upsert_milestones(warehouse, milestones_df)
        return set(warehouse.table(counties.COUNTY_MILESTONES).inputFiles())

    initial_files = upsert_and_list_files(("1", 8), ("2", 15))
    assert upsert_and_list_files(("1", 8)) == initial_files
    (unchanged_file,) = upsert_and_list_files(("1", 8), ("2", 1)) & initial_files
    assert f"week_start={day(8)}" in unchanged_file
    stored_df = warehouse.table(counties.COUNTY_MILESTONES).select(
        "county_fips_code", "reached_on"
    )
    assert sorted(collect_tuples(stored_df)) == [(1, day(8)), (2, day(1))]
