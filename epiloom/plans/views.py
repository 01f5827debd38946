"""Publish the standard reports as catalog views over the warehouse tables."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from epiloom.functions.places import STATE_NAMES
from epiloom.plans.lineage import store_missing
from epiloom.reports import definitions
from epiloom.reports.definitions import DEFAULT_STATE_CODE, Report
from epiloom.session import run_concurrently
from epiloom.sources.warehouse import Warehouse

VIEWS = {
    "v_world_cases": definitions.WORLD_CASES,
    "v_world_mobility": definitions.WORLD_MOBILITY,
    "v_world_cross": definitions.WORLD_CROSS,
    "v_us_mobility": definitions.COUNTRY_MOBILITY,
    "v_us_cases_by_state": definitions.US_CASES_BY_STATE,
    "v_tx_mobility": definitions.STATE_MOBILITY,
    "v_tx_cases_by_county": definitions.STATE_CASES_BY_COUNTY,
}


def publish(
    warehouse: Warehouse, names: Iterable[str] = tuple(VIEWS)
) -> dict[str, DataFrame]:
    """Create or replace views in the `views` layer. Their source tables must already exist."""
    queries = {name: VIEWS[name].view_query(warehouse) for name in names}
    warehouse.attach_all(table for name in queries for table in VIEWS[name].tables)
    tasks = (
        partial(warehouse.replace_view, f"views.{name}", sql)
        for name, sql in queries.items()
    )
    return dict(zip(queries, run_concurrently(warehouse.spark, *tasks)))


def list_unpublished_views(warehouse: Warehouse) -> list[str]:
    """List the standard views that are missing from the catalog."""
    catalog = warehouse.spark.catalog
    return [
        name
        for name in VIEWS
        if not catalog.tableExists(warehouse.sql_name(f"views.{name}"))
    ]


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register all stored tables in a new session, plus the views whose source tables exist."""
    stored_tables = set(warehouse.table_names())
    warehouse.attach_all(stored_tables)
    publish(
        warehouse,
        (name for name, view in VIEWS.items() if stored_tables >= view.tables),
    )


def describe_views(views: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and date range of each view, including empty views."""
    aggs = (
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    summaries = (
        view.select(lit(name).alias("view_name"), *aggs) for name, view in views.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def build_missing_tables(
    warehouse: Warehouse, data_dir: str, reports: Iterable[Report]
) -> None:
    """Build any missing tables that the reports depend on. Existing tables are left unchanged."""
    store_missing(
        warehouse, data_dir, (name for report in reports for name in report.tables)
    )


def _publish_view(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse.at(spark, output)
    build_missing_tables(warehouse, data_dir, [VIEWS[name]])
    return publish(warehouse, [name])[name]


def publish_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all seven views and return the row count and date range of each."""
    warehouse = Warehouse.at(spark, output)
    build_missing_tables(warehouse, data_dir, VIEWS.values())
    return describe_views(publish(warehouse))


def v_world_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of case totals per day and country."""
    return _publish_view(spark, data_dir, output, "v_world_cases")


def v_world_mobility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of mean changes in mobility per day and country."""
    return _publish_view(spark, data_dir, output, "v_world_mobility")


def v_world_cross(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of confirmed cases joined with mobility per day and country."""
    return _publish_view(spark, data_dir, output, "v_world_cross")


def v_us_mobility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of daily mean changes in mobility in the United States."""
    return _publish_view(spark, data_dir, output, "v_us_mobility")


def v_us_cases_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of case totals per day and US state that both feeds cover."""
    return _publish_view(spark, data_dir, output, "v_us_cases_by_state")


def v_tx_mobility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of daily mean changes in mobility in Texas."""
    return _publish_view(spark, data_dir, output, "v_tx_mobility")


def v_tx_cases_by_county(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and read the view of cases and deaths per day and Texas county."""
    return _publish_view(spark, data_dir, output, "v_tx_cases_by_county")


def publish_state_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    code: str = DEFAULT_STATE_CODE,
) -> DataFrame:
    """Publish and read `v_<code>_cases`, the view of daily case totals for the given state."""
    if code not in STATE_NAMES:
        raise ValueError(f"{code!r} is not a US postal code")
    warehouse = Warehouse.at(spark, output)
    report = definitions.STATE_CASES
    build_missing_tables(warehouse, data_dir, [report])
    warehouse.attach_all(report.tables)
    query = report.view_query(warehouse, state=STATE_NAMES[code], code=code)
    return warehouse.replace_view(f"views.v_{code.lower()}_cases", query)
