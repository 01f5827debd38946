"""Checks for key collisions and conflicting codes, which cause join fan-out in the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from epiloom.functions.aggregates import feed_coverage_aggregates
from epiloom.functions.codes import parse_integer_code
from epiloom.functions.places import (
    case_location_key_input,
    mobility_location_key_input,
)
from epiloom.operators.joins import with_group_aggregates
from epiloom.operators.reuse import materialize
from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import MOBILITY_LOCATION_KEY


def find_key_collisions(cases: DataFrame, mobility: DataFrame) -> DataFrame:
    """Find key strings shared by multiple locations and the `extra_rows` that a join would add."""
    case_collisions = _find_colliding_key_texts(
        "case", cases, ("province_state", "country_region"), case_location_key_input()
    )
    location_cols = ("country_region_code", *MOBILITY_LOCATION_KEY)
    return case_collisions.unionByName(
        _find_colliding_key_texts(
            "mobility", mobility, location_cols, mobility_location_key_input()
        )
    )


def _find_colliding_key_texts(
    feed_name: str, feed: DataFrame, location_cols: Sequence[str], key_input: Column
) -> DataFrame:
    return (
        feed.filter(col("country_region").isNotNull())
        .groupBy(*location_cols)
        .count()
        .groupBy(lit(feed_name).alias("feed"), key_input.alias("place_text"))
        .agg(count("*").alias("places"), F.sum("count").alias("feed_rows"))
        .filter(col("places") > 1)
        .withColumn("extra_rows", col("feed_rows") * (col("places") - 1))
    )


def find_conflicting_codes(counties: DataFrame) -> DataFrame:
    """List the labels of county and state codes that have more than one. Null counts as a label.

    `is_most_used` flags each code's most frequent label. Ties go to the smallest label, nulls last.
    """
    grouped = counties.groupBy(
        "county_fips_code", "county_name", "state_fips_code", "state"
    )
    code_label_structs = [
        struct(
            lit(kind).alias("kind"),
            parse_integer_code(code).alias("code"),
            label.alias("label"),
        )
        for kind, code, label in (
            ("county", "county_fips_code", col("county_name")),
            ("state", "state_fips_code", col("state")),
        )
    ]
    label_stats = (
        grouped.agg(*feed_coverage_aggregates())
        .select(
            inline(array(*code_label_structs)), "feed_rows", "first_date", "last_date"
        )
        .filter(col("code").isNotNull())
        .groupBy("kind", "code", "label")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    label = col("label")
    sort_key = struct(
        (-col("feed_rows")).alias("rarity"), label.isNull().alias("missing"), label
    )
    code_aggs = count("*").alias("labels"), F.min(sort_key)["label"].alias("most_used")
    return (
        with_group_aggregates(materialize(label_stats), ["kind", "code"], *code_aggs)
        .filter(col("labels") > 1)
        .select(
            *label_stats.columns,
            label.eqNullSafe(col("most_used")).alias("is_most_used")
        )
    )


def place_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location key collisions in the case and mobility feeds."""
    cases = read_feed(spark, data_dir, "case_raw")
    return find_key_collisions(cases, read_feed(spark, data_dir, "mobility_raw"))


def county_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the county and state FIPS codes that map to multiple names."""
    return find_conflicting_codes(read_feed(spark, data_dir, "county_raw"))
