"""Daily aggregates of the stored facts, computed once and shared by several reports.

A summary replaces the `cases` or `mobility` relation. It has one row per date and country, plus
rows for the regions that a report requests, so its size does not depend on the other locations.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators.reuse import materialize
from epiloom.reports.relations import CASE_SUMS, STORED_RELATIONS, build_warehouse_sql
from epiloom.session import run_concurrently
from epiloom.sources.schemas import MOBILITY_MEASURES
from epiloom.sources.warehouse import Warehouse

# Means are not additive, so store the partial aggregates of `avg`: a sum of doubles and a count.
_MOBILITY_SUMS = ", ".join(
    f"sum(double({name})) AS {name}_sum, count({name}) AS {name}_count"
    for name in MOBILITY_MEASURES
)
POOLED_MEANS = ", ".join(
    f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}"
    for name in MOBILITY_MEASURES
)

# Relation name -> (country columns, region column, aggregate expressions).
_LAYOUTS = {
    "cases": ("country_region", "province_state", CASE_SUMS),
    "mobility": ("country_region_code, country_region", "sub_region_1", _MOBILITY_SUMS),
}


class Summaries(NamedTuple):
    """Summaries keyed by relation, used as a report source instead of the underlying `tables`."""

    spark: SparkSession
    relations: dict[str, DataFrame]
    tables: set[str]


def summarize(warehouse: Warehouse, region_filters: Mapping[str, str]) -> Summaries:
    """Aggregate each relation in `region_filters`, breaking out regions matching its SQL filter."""

    def build_summary(relation: str) -> DataFrame:
        country_cols, region_col, agg_exprs = _LAYOUTS[relation]
        query = f"""
            SELECT date, {country_cols}, if({region_filters[relation]}, {region_col}, NULL) AS {region_col}, {agg_exprs}
            FROM {build_warehouse_sql(warehouse, relation)}
            GROUP BY ALL"""
        return materialize(warehouse.spark.sql(query))

    tables = {
        table
        for relation in region_filters
        for table in STORED_RELATIONS[relation].tables.values()
    }
    warehouse.attach_all(tables)
    summary_dfs = run_concurrently(
        warehouse.spark,
        *(partial(build_summary, relation) for relation in region_filters),
    )
    return Summaries(warehouse.spark, dict(zip(region_filters, summary_dfs)), tables)
