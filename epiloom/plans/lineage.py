"""Table lineage: derive modeled tables from their parents and apply warehouse updates to feeds."""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from epiloom.incremental.merges import with_merged_deliveries, with_merged_updates
from epiloom.operators.reuse import materialize
from epiloom.plans import tables
from epiloom.plans.ingest import MOBILITY_STAGING, read_current_rows
from epiloom.sources.feeds import has_feed, read_feed
from epiloom.sources.schemas import MAIN_FEEDS
from epiloom.sources.warehouse import Warehouse

# Resolves a table name to a DataFrame.
TableSource = Callable[[str], DataFrame]

# Maps each table to its parent (a table or a feed) and the transformation that derives it.
LINEAGE = {
    tables.MOBILITY_KEYED: ("mobility_raw", tables.with_mobility_key),
    tables.MOBILITY_LOCATION: (tables.MOBILITY_KEYED, tables.mobility_locations),
    tables.MOBILITY_FACT: (tables.MOBILITY_KEYED, tables.mobility_facts),
    tables.CASE_KEYED: ("case_raw", tables.with_case_key),
    tables.CASE_LOCATION_DETAIL: (tables.CASE_KEYED, tables.case_location_details),
    tables.CASE_LOCATION: (tables.CASE_KEYED, tables.case_locations),
    tables.CASE_US_LOCATION: (tables.CASE_LOCATION, tables.case_us_locations),
    tables.CASE_FACT: (tables.CASE_KEYED, tables.case_facts),
    tables.CASE_LOCATION_CLEAN: (tables.CASE_LOCATION, tables.harmonize_countries),
    tables.CASE_US_LOCATION_CLEAN: (tables.CASE_US_LOCATION, tables.split_us_places),
    tables.COUNTY_DIM: ("county_raw", tables.counties),
    tables.STATE_DIM: ("county_raw", tables.states),
    tables.COUNTY_FACT: ("county_raw", tables.county_facts),
    tables.STATE_DIM_CLEAN: (tables.STATE_DIM, tables.expand_state_codes),
}

# Maps each parent of multiple dimensions to those dimensions and all the columns they require.
_SHARED_PARENTS = {
    tables.CASE_KEYED: (
        (tables.CASE_LOCATION_DETAIL, tables.CASE_LOCATION),
        tables.CASE_DETAILS,
    ),
    "county_raw": ((tables.COUNTY_DIM, tables.STATE_DIM), tables.COUNTY_NAMES),
}


def read_current_feed(warehouse: Warehouse, data_dir: str, feed: str) -> DataFrame:
    """Read a raw feed combined with any records staged or merged for it in the warehouse.

    The raw mobility feed is optional if deliveries have been staged.
    """
    spark = warehouse.spark
    if feed == "case_raw":
        return with_merged_updates(warehouse, read_feed(spark, data_dir, feed))
    if feed != "mobility_raw":
        return read_feed(spark, data_dir, feed)
    if not warehouse.exists(MOBILITY_STAGING.load_log):
        return with_merged_deliveries(warehouse, read_feed(spark, data_dir, feed))
    df = read_current_rows(warehouse, MOBILITY_STAGING)
    if has_feed(spark, data_dir, feed):
        df = read_feed(spark, data_dir, feed).unionByName(df, allowMissingColumns=True)
    return with_merged_deliveries(warehouse, df)


def derive_table(name: str, get_table: TableSource) -> DataFrame:
    """Derive a modeled table from its parent, which is resolved through `get_table`."""
    if name not in LINEAGE:
        raise ValueError(f"the modeled tables are {', '.join(LINEAGE)}")
    parent, transform = LINEAGE[name]
    return transform(get_table(parent))


def from_feeds(spark: SparkSession, data_dir: str) -> TableSource:
    """Return a resolver that derives tables from the raw feeds. Unused feeds need not exist."""

    @cache
    def get_table(name: str) -> DataFrame:
        return (
            read_feed(spark, data_dir, name)
            if name in MAIN_FEEDS
            else derive_table(name, get_table)
        )

    return get_table


def from_warehouse(warehouse: Warehouse, data_dir: str) -> TableSource:
    """Return a resolver that reads a table or, if missing, derives it from its nearest stored ancestor."""

    @cache
    def get_table(name: str) -> DataFrame:
        if name in MAIN_FEEDS:
            return read_current_feed(warehouse, data_dir, name)
        return (
            warehouse.table(name)
            if warehouse.exists(name)
            else derive_table(name, get_table)
        )

    return get_table


def store_missing(warehouse: Warehouse, data_dir: str, names: Iterable[str]) -> None:
    """Write the named tables that are missing from the warehouse, leaving all others unchanged.

    If a table's parent is among them, the parent is written first and read in place of the feed.
    """
    missing = {name for name in set(names) if not warehouse.exists(name)}
    while missing:
        ready = missing - {
            name for name, (parent, _) in LINEAGE.items() if parent in missing
        }
        warehouse.replace_all(
            _derive_together(ready, from_warehouse(warehouse, data_dir))
        )
        missing -= ready


def _derive_together(names: set[str], get_table: TableSource) -> dict[str, DataFrame]:
    """Derive several missing tables. Dimensions with the same parent share a single scan of it."""
    derived = {}
    for parent, (dimensions, columns) in _SHARED_PARENTS.items():
        if names.issuperset(dimensions):
            locations_by_parent = {
                parent: materialize(get_table(parent).select(*columns).distinct())
            }
            derived |= {
                name: derive_table(name, locations_by_parent.get) for name in dimensions
            }
    return derived | {name: get_table(name) for name in sorted(names - derived.keys())}
