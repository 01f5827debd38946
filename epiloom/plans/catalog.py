"""SQL access to the raw feeds: direct queries, catalog registration, staging and modeling."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from epiloom.plans import tables
from epiloom.plans.cleaning import CLEANING_JOBS
from epiloom.plans.models import build_case_model, build_county_model
from epiloom.plans.views import describe_views
from epiloom.session import run_concurrently
from epiloom.sources.feeds import read_catalog_feed, read_feed
from epiloom.sources.files import Folder
from epiloom.sources.schemas import FEED_SCHEMAS, MAIN_FEEDS, conform_to_schema
from epiloom.sources.warehouse import Warehouse

US_PLACES_QUERY = """
SELECT province_state, count(*) AS feed_rows, max(confirmed) AS max_confirmed
FROM {case_raw}
WHERE country_region = 'US'
GROUP BY province_state
"""

# Key column of each table built from the case and county feeds.
CASE_MODEL_KEYS = {
    tables.CASE_KEYED: "id",
    tables.CASE_LOCATION_DETAIL: "id",
    tables.CASE_LOCATION: "id",
    tables.CASE_US_LOCATION: "id",
    tables.CASE_FACT: "location_id",
    tables.COUNTY_DIM: "county_fips_code",
    tables.STATE_DIM: "state_fips_code",
    tables.COUNTY_FACT: "county_fips_code",
    tables.CASE_LOCATION_CLEAN: "id",
    tables.CASE_US_LOCATION_CLEAN: "id",
    tables.STATE_DIM_CLEAN: "state_fips_code",
}


def model_catalog_tables(
    warehouse: Warehouse, case_table: str, county_table: str
) -> DataFrame:
    """Model and clean the case and county catalog tables; return row and key counts per table."""
    spark = warehouse.spark
    case_df = read_catalog_feed(spark, case_table, "case_raw")
    county_df = read_catalog_feed(spark, county_table, "county_raw")
    run_concurrently(
        spark,
        partial(build_case_model, warehouse, case_df),
        partial(build_county_model, warehouse, county_df),
    )
    run_concurrently(
        spark, *(partial(job.run, warehouse) for job in CLEANING_JOBS.values())
    )
    count_dfs = (
        warehouse.table(name).select(
            lit(name.partition(".")[2]).alias("table_name"),
            count("*").alias("row_count"),
            count_if(isnull(key_column)).alias("null_keys"),
            count_distinct(key_column).alias("distinct_keys"),
        )
        for name, key_column in CASE_MODEL_KEYS.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def register_and_read_feed(warehouse: Warehouse, data_dir: str, feed: str) -> DataFrame:
    """Validate a feed's columns, register it as the view `feeds.<feed>` and return the view."""
    read_feed(warehouse.spark, data_dir, feed)
    path = Folder(warehouse.spark, f"{data_dir}/{feed}.parquet").path.replace("`", "``")
    return warehouse.replace_view(f"feeds.{feed}", f"SELECT * FROM parquet.`{path}`")


def register_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the three main feeds in the `feeds` namespace and return a summary of each view."""
    warehouse = Warehouse.at(spark, output)
    return describe_views(
        {feed: register_and_read_feed(warehouse, data_dir, feed) for feed in MAIN_FEEDS}
    )


def scan_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str = "county_raw",
) -> DataFrame:
    """Register one feed in the catalog and read all of its rows through the view."""
    return register_and_read_feed(Warehouse.at(spark, output), data_dir, feed)


def stage_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str = "county_raw",
) -> DataFrame:
    """Overwrite `staging.<feed>` with a copy of the feed conformed to its declared schema."""
    conformed_df = conform_to_schema(
        read_feed(spark, data_dir, feed), FEED_SCHEMAS[feed], feed
    )
    return Warehouse.at(spark, output).replace(f"staging.{feed}", conformed_df)


def query_feeds(
    spark: SparkSession, data_dir: str, query: str = US_PLACES_QUERY
) -> DataFrame:
    """Run a SQL query with feed placeholders like `{case_raw}`. The default lists US locations."""
    referenced_feeds = (feed for feed in FEED_SCHEMAS if f"{{{feed}}}" in query)
    return spark.sql(
        query, **{feed: read_feed(spark, data_dir, feed) for feed in referenced_feeds}
    )


def catalog_feed_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the case and county feeds as views, then model and clean them from the catalog."""
    warehouse = Warehouse.at(spark, output)
    feeds = ("case_raw", "county_raw")
    for feed in feeds:
        register_and_read_feed(warehouse, data_dir, feed)
    return model_catalog_tables(
        warehouse, *(warehouse.sql_name(f"feeds.{feed}") for feed in feeds)
    )
