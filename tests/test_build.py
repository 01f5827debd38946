"""Tests for the write side effects and reports of the model, cleaning and refresh jobs."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, isnull, lit, struct

from epiloom.analytics import combined
from epiloom.plans import (
    build_reports,
    catalog,
    cleaning,
    inspection,
    lineage,
    models,
    refresh,
    tables,
    transform,
)
from epiloom.plans.ingest import MOBILITY_STAGING
from epiloom.quality import validation
from epiloom.sources.dumps import read_dump
from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import BIGINT, SchemaMismatchError, build_schema
from tests.comparing import assert_matches_expected_sql, bag
from tests.conftest import SimulatedJobFailure
from tests.feeds import case_row, county_row, day, make_feed_df, write_feeds


def local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


@pytest.mark.parametrize(
    ("build", "feed", "keyed_table", "table_count"),
    [
        (models.build_case_model, "case_raw", tables.CASE_KEYED, 5),
        (models.build_mobility_model, "mobility_raw", tables.MOBILITY_KEYED, 3),
        (models.build_county_model, "county_raw", None, 3),
    ],
)
def test_model_build_writes_and_reports_all_tables(
    spark, warehouse, odd_dir, build, feed, keyed_table, table_count
):
    feed_df = read_feed(spark, odd_dir, feed).withColumn(
        "source notes", array(struct("date"))
    )
    build(warehouse, feed_df.limit(3))
    report = build(warehouse, feed_df)
    report.row_counts.pop(models.UNREADABLE_CODES, None)

    assert len(report.row_counts) == table_count
    for name, count in report.row_counts.items():
        expected = bag(lineage.from_feeds(spark, odd_dir)(name))
        assert bag(warehouse.table(name).drop("source notes")) == expected
        assert count == expected.total()
    assert all(0 < len(preview) <= 12 for preview in report.previews.values())
    if keyed_table:
        assert warehouse.table(keyed_table).columns == ["id", *feed_df.columns]
        assert (
            report.null_id_counts[keyed_table]
            == feed_df.filter("country_region IS NULL").count()
        )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("build", "feed"),
    [
        (models.build_case_model, "case_raw"),
        (models.build_mobility_model, "mobility_raw"),
        (models.build_county_model, "county_raw"),
    ],
)
def test_reported_counts_match_stored_tables(warehouse, request, folder, build, feed):
    report = build(
        warehouse, read_feed(warehouse.spark, request.getfixturevalue(folder), feed)
    )
    stored_tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    assert report.row_counts == {name: df.count() for name, df in stored_tables.items()}
    assert report.null_id_counts == {
        name: df.filter(isnull(df[0])).count()
        for name, df in stored_tables.items()
        if name in inspection.TABLES_WITH_HASHED_KEYS
    }


def test_location_preview_preserves_duplicates(spark, warehouse):
    locations = [(None, None)] * 2 + [("b", "US")] * 9 + [("a", "US"), ("c", "US")]
    feed_df = make_feed_df(
        spark, "case_raw", [case_row(*location, day(0)) for location in locations]
    )
    preview = models.build_case_model(warehouse, feed_df).previews["first places"]
    assert [row.province_state for row in preview] == [None, None, "a", "b", "b"]
    keyed_df = warehouse.table(tables.CASE_KEYED)
    assert (
        preview
        == build_reports.preview_location_keys(keyed_df, *tables.CASE_NAMES).collect()
    )


def test_refresh_scans_each_feed_once_for_locations_and_once_for_facts(
    warehouse, odd_dir, scans
):
    scan_counts = scans(refresh.refresh, warehouse, odd_dir)
    assert [
        scan_counts[name] for name in ("case_keyed", "mobility_keyed", "county_raw")
    ] == [2, 2, 2]
    assert scan_counts["case_fact"] == scan_counts["county_fact"] == 0


def test_unparseable_codes_are_reported_or_raise_in_strict_mode(spark, warehouse):
    rows = [
        county_row("1.0", "A", "TX", "48", day(0)),
        county_row(None, "B", "TX", " 48", day(0)),
    ]
    feed_df = make_feed_df(spark, "county_raw", rows)
    with pytest.raises(models.UnreadableCodesError, match="1.0"):
        models.build_county_model(warehouse, feed_df, strict=True)
    assert not local(warehouse.root).exists()
    report = models.build_county_model(warehouse, feed_df)
    assert report.previews[models.UNREADABLE_CODES] == [("county_fips_code", "1.0", 1)]
    models.build_county_model(
        warehouse, make_feed_df(spark, "county_raw", rows[1:]), strict=True
    )


def test_all_unparseable_codes_are_recorded(spark, warehouse):
    rows = [county_row(f"x{i % 30}", "A", "TX", "48", day(0)) for i in range(60)]
    report = models.build_county_model(
        warehouse, make_feed_df(spark, "county_raw", rows)
    )
    assert report.row_counts[models.UNREADABLE_CODES] == 30
    expected = {("county_fips_code", f"x{i}", 2): 1 for i in range(30)}
    assert bag(warehouse.table(models.UNREADABLE_CODES)) == expected


def test_valid_only_build_excludes_quarantined_rows(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path, case_raw=[case_row(None, "US", day(0), n) for n in (3, -1)]
    )
    assert bag(
        models.case_model_build(spark, data_dir, valid_only=True).select("confirmed")
    ) == {(3,): 1}


def test_catalog_table_schemas_are_validated_before_writing(spark, warehouse, odd_dir):
    read_feed(spark, odd_dir, "case_raw").createOrReplaceTempView("some_cases")
    with pytest.raises(SchemaMismatchError, match="some_cases: county_fips_code"):
        catalog.model_catalog_tables(warehouse, "some_cases", "some_cases")
    assert not local(warehouse.root).exists()


def test_valid_and_quarantined_rows_reconcile_with_feed(spark, warehouse, odd_dir):
    feed_df = read_feed(spark, odd_dir, "case_raw")
    failures_by_rule = validation.validate_cases(warehouse, feed_df)
    valid_df, quarantined_df = map(
        warehouse.table, (validation.CASE_VALID, validation.CASE_QUARANTINE)
    )
    assert bag(valid_df) + bag(quarantined_df.drop("reasons")) == bag(feed_df)
    assert failures_by_rule == Counter(
        rule for row in quarantined_df.collect() for rule in row.reasons.split(",")
    )
    with pytest.raises(SchemaMismatchError):
        validation.validate_cases(
            warehouse, feed_df.withColumn("date", lit("2020-03-01"))
        )


def test_export_overwrites_previous_output(spark, warehouse, odd_dir, empty_dir):
    for data_dir in (odd_dir, empty_dir):
        panel_df = combined.county_daily_panel(spark, data_dir, warehouse.root)
        assert bag(
            spark.read.parquet(warehouse.folder(combined.COUNTY_PANEL_TABLE))
        ) == bag(panel_df)
    assert panel_df.isEmpty()


def test_cleaning_rerun_overwrites_table_and_preserves_previous_dumps(spark, warehouse):
    job, dumps = cleaning.STATE_CODES, []
    for row in ((48, "TX"), (1, "al")):
        warehouse.replace(job.source, spark.createDataFrame([row], job.schema))
        dumps.append(job.run(warehouse))
    assert warehouse.table(job.target).collect() == [(1, None)]
    dumped_rows = [read_dump(spark, dump, job.schema).collect() for dump in dumps]
    assert dumped_rows == [[(48, "Texas")], [(1, None)]]


def test_trial_run_uses_same_sample_for_all_outputs(spark, warehouse, odd_dir):
    preview_df = cleaning.clean_trial_run(spark, odd_dir, warehouse.root, rows=12)
    jobs = cleaning.CLEANING_JOBS
    assert warehouse.table_names() == sorted(job.trial_target for job in jobs.values())
    for name, job in jobs.items():
        (dump,) = local(warehouse.root).glob(f"output/*/{job.trial_target}")
        source_df = lineage.from_feeds(spark, odd_dir)(job.source)
        sample_df = read_dump(spark, f"{dump}/input", source_df.schema)
        cleaned_df = warehouse.table(job.trial_target)
        assert len(bag(sample_df)) == 12 and bag(sample_df) <= bag(source_df)
        assert bag(cleaned_df) == bag(job.apply(sample_df))
        assert bag(cleaned_df) == bag(read_dump(spark, f"{dump}/cleaned", job.schema))

        key, *_, column = job.columns
        job_preview_df = preview_df.filter(col("job") == name)
        assert bag(job_preview_df.select("id", "raw_value")) == bag(
            sample_df.select(key, column)
        )
        assert bag(job_preview_df.select("id", "clean_value")) == bag(
            cleaned_df.select(key, column)
        )
    assert bag(preview_df.filter("job = 'country'").select("clean_value")) == {
        ("United States",): 12
    }
    counties_df = (
        warehouse.table(cleaning.US_PLACES.trial_target)
        .select("id", "city_county")
        .dropna()
    )
    assert bag(preview_df.select("id", "city_county").dropna()) == bag(counties_df)


def test_key_backfill_is_idempotent(spark, warehouse, odd_dir):
    backfilled = bag(models.case_key_backfill(spark, odd_dir, warehouse.root))
    assert (
        bag(models.backfill_keys(warehouse, models.CASE_BACKFILL, "province_state"))
        == backfilled
    )
    assert not warehouse.exists(tables.CASE_KEYED)


def test_preview_returns_subset_of_feed(spark, odd_dir):
    preview = bag(inspection.feed_preview(spark, odd_dir))
    assert preview.total() == 12 and preview <= bag(
        read_feed(spark, odd_dir, "mobility_raw")
    )


def test_failed_transform_leaves_output_table_unchanged(warehouse):
    def run_transform(rule):
        query = "SELECT id FROM range(4)"
        schema = build_schema(n=BIGINT)
        return transform.transform_records(
            warehouse, query, rule, "layer.numbers", schema
        )

    assert (
        run_transform(lambda record: [{"n": n} for n in range(record["id"])]).count()
        == 6
    )
    with pytest.raises(PythonException, match="emitted str for n"):
        run_transform(lambda record: [{"n": "one"}])
    assert warehouse.table("layer.numbers").count() == 6


def test_refresh_validates_all_feed_schemas_before_writing(spark, warehouse, tmp_path):
    data_dir = Path(write_feeds(tmp_path / "feeds"))
    (data_dir / "mobility_csv.parquet").write_bytes(
        (data_dir / "case_raw.parquet").read_bytes()
    )
    with pytest.raises(SchemaMismatchError, match="mobility_csv"):
        refresh.refresh(warehouse, str(data_dir))
    assert not local(warehouse.root).exists()


def test_refresh_resumes_after_failure_and_restarts_after_success(
    spark, warehouse, odd_dir, stop_before_publishing
):
    def refresh_and_verify():
        result = refresh.full_refresh(spark, odd_dir, warehouse.root)
        assert_matches_expected_sql(refresh.full_refresh, result, odd_dir)

    stop_before_publishing(tables.MOBILITY_FACT)
    with pytest.raises(SimulatedJobFailure):
        refresh_and_verify()
    staged_count = warehouse.table(MOBILITY_STAGING.table).count()
    refresh_and_verify()
    assert warehouse.superseded(tables.CASE_FACT) == []
    refresh_and_verify()
    assert len(warehouse.superseded(tables.CASE_FACT)) == 1
    assert warehouse.table(MOBILITY_STAGING.table).count() == staged_count
    assert len(list(local(warehouse.root).glob("output/*/*"))) == 6


@pytest.mark.parametrize(
    ("data_dir", "resume"), [("/feeds/june", True), ("/feeds/may", False)]
)
def test_completed_steps_rerun_when_input_changes_or_resume_is_disabled(
    warehouse, data_dir, resume
):
    executed_steps = []
    for run_args in (("/feeds/may", True), ("/feeds/may", True), (data_dir, resume)):
        refresh.RunJournal(warehouse, *run_args).once(
            "step", partial(executed_steps.append, run_args)
        )
    assert executed_steps == [("/feeds/may", True), (data_dir, resume)]
