"""Location alias resolution, hotspot clustering and outbreak spread tracing."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    unix_date,
    when,
)

from epiloom.analytics.cases import OUTBREAK_CASE_THRESHOLD
from epiloom.functions.codes import parse_positive_code
from epiloom.functions.dates import is_sunday, change_over_days
from epiloom.functions.places import has_valid_coordinates
from epiloom.operators.components import connected_components
from epiloom.operators.forests import trace_to_roots
from epiloom.operators.joins import with_group_aggregates
from epiloom.operators.proximity import find_min_neighbours
from epiloom.operators.reuse import materialize
from epiloom.sources.feeds import has_country_and_date, read_feed
from epiloom.sources.schemas import CASE_LOCATION_KEY

NEIGHBOUR_RADIUS_KM = 10.0
HOTSPOT_MIN_WEEKLY_CASES = 100


def resolve_place_aliases(cases: DataFrame) -> DataFrame:
    """Map each location alias to its canonical name and the size of its alias group.

    Aliases are linked transitively by a shared FIPS code or coordinates. The most recently
    reported alias is canonical, with ties broken by ascending name.
    """
    coordinates = when(has_valid_coordinates(), struct("latitude", "longitude"))
    nodes = _with_node_ids(
        cases.filter(has_country_and_date())
        .groupBy(*CASE_LOCATION_KEY, "fips", "latitude", "longitude")
        .agg(F.max("date").alias("last_date"))
        .select(
            struct(*CASE_LOCATION_KEY).alias("spelling"),
            parse_positive_code("fips").alias("code"),
            coordinates.alias("position"),
            "last_date",
        )
    )
    # Link nodes that share a match key to the group's minimum node id to avoid all-pairs edges.
    match_keys = ["spelling", "code", "position"]
    node_keys = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (nodes.select(col("node").alias("source"), key).dropna() for key in match_keys),
    )
    edges = with_group_aggregates(
        node_keys, match_keys, F.min("source").alias("target")
    )

    aliases = materialize(
        _with_components(nodes, edges)
        .groupBy("component", "spelling")
        .agg((-unix_date(F.max("last_date"))).alias("staleness"))
    )
    canonical_name = F.min(struct("staleness", "spelling"))["spelling"].alias("current")
    return with_group_aggregates(
        aliases, ["component"], canonical_name, count("*").alias("group_size")
    ).select(
        "spelling.*",
        col("current.country_region").alias("current_country"),
        col("current.province_state").alias("current_province"),
        col("current.admin2").alias("current_admin2"),
        "group_size",
    )


def find_hotspot_clusters(
    cases: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_weekly_cases: int = HOTSPOT_MIN_WEEKLY_CASES,
) -> DataFrame:
    """Cluster each week's hotspot counties into connected components by proximity."""
    reports = _get_county_reports(cases)
    hotspots = _with_node_ids(
        reports.filter(is_sunday("date") & col("confirmed").isNotNull())
        .groupBy("fips", "date")
        .agg(F.max("confirmed").alias("confirmed"))
        .withColumn("new_cases", change_over_days(7, "confirmed", ["fips"]))
        .filter(col("new_cases") >= min_weekly_cases)
        .join(_get_counties_with_coordinates(reports), "fips")
        .select(
            col("date").alias("week_end"), "fips", "new_cases", "latitude", "longitude"
        )
    )
    edges = find_min_neighbours(
        hotspots, "node", radius_km, within=["week_end"]
    ).select(col("node").alias("source"), col("neighbour").alias("target"))
    cluster_aggs = F.min("fips").alias("cluster_id"), count("*").alias("cluster_size")
    clustered_hotspots = materialize(_with_components(hotspots, edges))
    return with_group_aggregates(
        clustered_hotspots, ["component"], *cluster_aggs
    ).select("week_end", "fips", "new_cases", "cluster_id", "cluster_size")


def trace_spread_paths(
    cases: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    threshold: int = OUTBREAK_CASE_THRESHOLD,
) -> DataFrame:
    """Link each county to its earliest-onset neighbour, if earlier, and trace back to the root."""
    onset = F.min(when(col("confirmed") >= threshold, col("date"))).alias("onset")
    counties = (
        _get_counties_with_coordinates(_get_county_reports(cases), onset)
        .filter(col("onset").isNotNull())
        .withColumn("county", struct("onset", "fips"))
    )
    earliest_neighbour = F.min("neighbour")
    parent = when(
        earliest_neighbour["onset"] < col("onset"), earliest_neighbour["fips"]
    )
    parents = (
        find_min_neighbours(counties, "county", radius_km)
        .select(col("county.fips").alias("node"), "county.onset", "neighbour")
        .groupBy("node", "onset")
        .agg(parent.alias("parent"))
    )
    return trace_to_roots(parents).select(
        col("node").alias("fips"),
        "onset",
        col("parent").alias("parent_fips"),
        col("root").alias("origin_fips"),
        col("hops").cast("int"),
    )


def _get_county_reports(cases: DataFrame) -> DataFrame:
    reports = cases.filter(col("fips").isNotNull() & col("date").isNotNull())
    return reports.withColumn("fips", parse_positive_code("fips")).filter(
        col("fips").isNotNull()
    )


def _get_counties_with_coordinates(
    reports: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return counties that have valid coordinates, with the latest pair and any extra aggregates."""
    latest_coordinates = F.max(
        when(has_valid_coordinates(), struct("date", "latitude", "longitude"))
    )
    counties = reports.groupBy("fips").agg(
        latest_coordinates.alias("latest"), *aggregates
    )
    geolocated_counties = counties.filter(col("latest").isNotNull())
    return geolocated_counties.select("*", "latest.latitude", "latest.longitude").drop(
        "latest"
    )


def _with_node_ids(df: DataFrame) -> DataFrame:
    # The ids are non-deterministic across task retries, so materialize them before use.
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def place_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases that refer to the same location in the case feed."""
    return resolve_place_aliases(read_feed(spark, data_dir, "case_raw"))


def outbreak_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    least_rise: int = HOTSPOT_MIN_WEEKLY_CASES,
) -> DataFrame:
    """Find weekly clusters of neighbouring counties with high new-case counts."""
    return find_hotspot_clusters(
        read_feed(spark, data_dir, "case_raw"), radius_km, least_rise
    )


def outbreak_spread_paths(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    threshold: int = OUTBREAK_CASE_THRESHOLD,
) -> DataFrame:
    """Trace each county's outbreak to a local origin through neighbours with earlier onset."""
    return trace_spread_paths(
        read_feed(spark, data_dir, "case_raw"), radius_km, threshold
    )
