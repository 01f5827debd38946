"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    nullif,
    rand,
    spark_partition_id,
    when,
)

from epiloom.analytics import counties, mobility
from epiloom.incremental import merges
from epiloom.operators.joins import (
    null_safe_join,
    salted_join,
    salted_null_safe_join,
    with_group_aggregates,
)
from epiloom.operators.proximity import find_min_neighbours
from epiloom.plans import extracts, views
from epiloom.quality import completeness
from epiloom.reports import definitions, history, latest
from epiloom.reports.relations import build_warehouse_sql
from epiloom.streaming import pairs
from tests.comparing import assert_matches_expected_sql, bag, get_physical_plan
from tests.feeds import county_row, day, mobility_row, generate_dirty_feeds, write_feeds

# Make a few thousand rows behave like a table too large to broadcast, with one skewed key.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}

# Disable auto-broadcast, AQE skew joins and coalescing so the query itself must handle hot keys.
NO_JOIN_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write the dirty feeds, skewed so that most rows share one county and date."""
    feeds = generate_dirty_feeds()
    values = range(30_000)
    location = "US", "United States", "Texas", "Alder County"
    feeds["mobility_raw"] += [
        mobility_row(*location, day(3), workplaces=n) for n in values
    ]
    feeds["county_raw"] += [
        county_row("48001", location[-1], "TX", "48", day(3), n) for n in values
    ]
    return write_feeds(tmp_path_factory.mktemp("hot"), **feeds)


def test_stored_case_facts_are_partially_aggregated_before_shuffle(
    spark, settings, hot_dir
):
    settings(LARGE_INPUT_CONF)
    view = views.v_world_cross(spark, hot_dir)
    assert re.search(
        r"keys=\[location_id#\w+, date#\w+\], functions=\[partial_sum",
        get_physical_plan(view),
    )
    assert_matches_expected_sql(views.v_world_cross, view, hot_dir)


def test_feed_avoids_sort_merge_join_regardless_of_location_count(
    spark, settings, hot_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    assert "SortMergeJoin" not in get_physical_plan(
        latest.world_mobility(spark, hot_dir)
    )


def test_view_sql_is_independent_of_input_size(warehouse, settings, hot_dir):
    report = definitions.WORLD_CROSS
    views.build_missing_tables(warehouse, hot_dir, [report])
    small_input_sql = report.view_query(warehouse)
    settings(LARGE_INPUT_CONF)
    assert report.view_query(warehouse) == small_input_sql


def test_joins_distribute_skewed_location_across_partitions(
    spark, warehouse, settings, hot_dir
):
    settings(NO_JOIN_OPTIMIZATION_CONF)
    views.build_missing_tables(warehouse, hot_dir, views.VIEWS.values())
    for source in (
        build_warehouse_sql(warehouse, "mobility"),
        build_warehouse_sql(warehouse, "counties"),
        history.county_feeds_side_by_side,
        history.county_case_history,
    ):
        df = source(spark, hot_dir) if callable(source) else spark.sql(f"FROM {source}")
        rows_per_partition = bag(df.select(spark_partition_id()))
        assert rows_per_partition.total() > 30_000
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 4
        if callable(source):
            assert_matches_expected_sql(source, df, hot_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = spark.range(3000).select(
        "id", nullif(least("id", lit(50)), lit(3)).alias("k")
    )
    right = spark.range(40, 120).select(
        (col("id") / 2).cast("int").alias("k"), F.hex("id")
    )
    assert bag(salted_join(left, right, ["k"], ["id"], how)) == bag(
        left.join(right, "k", how)
    )


def test_salted_join_does_not_duplicate_rows_on_hot_key_hash_collision(spark):
    is_even = col("id") % 2 == 0
    left = spark.range(1000).withColumns(
        {"a": when(is_even, 7), "b": when(~is_even, 7)}
    )
    assert (
        salted_join(left, left.select("a", "b"), ["a", "b"], ["id"], "left").count()
        == 1000
    )


def test_sorted_view_distributes_duplicate_rows_across_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = [county_row("48001", "Alder County", "TX", "48", day(3), 7)] * 8_000
    view = views.v_tx_cases_by_county(
        spark, write_feeds(tmp_path, county_raw=duplicates)
    )
    rows_per_partition = bag(view.select(spark_partition_id()))
    assert (
        rows_per_partition.total() == 8_000 and max(rows_per_partition.values()) < 2_000
    )


def test_null_safe_join_supports_aqe_skew_handling(spark, settings):
    settings(LARGE_INPUT_CONF)
    df = spark.range(0, 60_000, numPartitions=8).withColumn("k", least("id", lit(500)))
    nullable_df = df.withColumn("k", nullif("k", lit(0)))
    max_id_df = nullable_df.groupBy("k").agg(F.max("id"))
    assert "skew=true" in get_final_plan(null_safe_join(nullable_df, max_id_df, ["k"]))


def test_with_group_aggregates_splits_skewed_group_across_partitions(spark, settings):
    settings(NO_JOIN_OPTIMIZATION_CONF)
    # Two thirds of the rows are exact duplicates with a null key.
    key = when(col("id") % 3 == 0, col("id")).alias("k")
    df = spark.range(0, 60_000, numPartitions=64).select(key)
    joined_df = with_group_aggregates(df, ["k"], count("*").alias("size"))
    assert bag(joined_df.select("size")) == {(40_000,): 40_000, (1,): 20_000}
    assert max(bag(joined_df.select(spark_partition_id())).values()) < 60_000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_null_safe_join_matches_unsalted_join(spark, how):
    # The hot keys (7, null) and (null, 7) share a hash, and (null, null) has no match.
    mod_4 = col("id") % 4
    mod_100 = col("id") % 100
    keys = {
        "a": when(mod_4 == 0, 7).when(mod_4 == 3, mod_100),
        "b": when(mod_4 == 1, 7).cast("long"),
    }
    left = spark.range(0, 8000, numPartitions=5).withColumns(keys)
    right_rows = [
        (7, None, "x"),
        (7, None, "y"),
        (None, 7, "z"),
        (11, None, "v"),
        (5, 5, "w"),
    ]
    right = spark.createDataFrame(right_rows, "a int, b int, name string")
    for df in (left, left.limit(0)):
        expected = bag(null_safe_join(df, right, list(keys), how))
        assert bag(salted_null_safe_join(df, right, list(keys), how)) == expected


@pytest.mark.parametrize(
    "job", [merges.mobility_delivery_merge, pairs.stream_cases_vs_mobility]
)
def test_salted_feed_join_is_correct_for_skewed_date(spark, settings, hot_dir, job):
    settings(NO_JOIN_OPTIMIZATION_CONF)
    assert_matches_expected_sql(job, job(spark, hot_dir), hot_dir)


def test_salting_preserves_column_pruning(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(completeness.repeated_reports(spark, odd_dir))
    assert "case_raw" in plan and not re.search(
        r"ReadSchema: .*(latitude|combined_key)", plan
    )


def test_report_avoids_python_udfs_and_prunes_columns(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(latest.world_cases_vs_mobility(spark, odd_dir))
    assert "EvalPython" not in plan and "TakeOrderedAndProject" in plan
    assert not re.search(r"ReadSchema: .*(latitude|deaths|parks)", plan)


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (latest.state_mobility, "StartsWith"),
        (latest.state_cases, "StartsWith"),
        (latest.country_cases, "EndsWith"),
        (latest.us_cases_by_state, "EndsWith"),
    ],
)
def test_location_filter_is_pushed_down_to_feed_scan(
    spark, odd_dir, settings, job, condition
):
    settings(LARGE_INPUT_CONF | {"spark.sql.maxMetadataStringLength": "2000"})
    scans = re.findall(
        r"FileScan .*(?:case|mobility)_raw.*", get_physical_plan(job(spark, odd_dir))
    )
    assert scans and all(condition in scan for scan in scans)


@pytest.mark.parametrize(
    "job", [views.v_tx_mobility, views.v_tx_cases_by_county, views.publish_state_view]
)
def test_view_location_filter_is_pushed_down_to_fact_scan(
    spark, odd_dir, settings, job
):
    settings(LARGE_INPUT_CONF | {"spark.sql.maxMetadataStringLength": "2000"})
    view = job(spark, odd_dir)
    scans = re.findall(
        r"FileScan \S+ \S+_fact\[\S*row_index.*", get_physical_plan(view)
    )
    assert scans and all("getbit" in scan for scan in scans)
    assert_matches_expected_sql(job, view, odd_dir)


def test_filters_are_pushed_down_to_scan(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    assert "LessThanOrEqual(workplaces" in get_physical_plan(
        mobility.mobility_drop_spells(spark, odd_dir)
    )


def test_adding_keys_to_feed_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(extracts.case_keyed(spark, odd_dir))


def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(counties.weekly_top_counties(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_find_min_neighbours_avoids_pair_explosion_in_dense_cluster(spark):
    # There are about a hundred million pairs within the radius.
    points_df = spark.range(20_000).withColumns(
        {"latitude": 30 + rand(1) / 4, "longitude": -97 + rand(2) / 4}
    )
    assert 20_000 <= find_min_neighbours(points_df, "id", 10).count() < 40 * 20_000
