"""Ad hoc transforms that apply a per-record Python rule to a SQL query and write a typed table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiloom.operators.records import Record, Rule, map_records
from epiloom.session import register_module_by_value
from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import (
    BIGINT,
    DATE,
    MOBILITY_COLUMNS,
    MOBILITY_LOCATION_KEY,
    STRING,
    build_schema,
)
from epiloom.sources.warehouse import Warehouse

register_module_by_value(__name__)

MOBILITY_LONG = "mobility.mobility_long"
MOBILITY_LONG_SCHEMA = build_schema(
    **dict.fromkeys(MOBILITY_LOCATION_KEY, STRING),
    date=DATE,
    measure=STRING,
    percent_change=BIGINT,
)


def transform_records(
    warehouse: Warehouse,
    query: str,
    rule: Rule,
    table: str,
    schema: StructType,
    **inputs: DataFrame,
) -> DataFrame:
    """Apply `rule` to each row of `query` and overwrite `table` with the emitted records.

    The query can reference catalog tables by name and `inputs` as `{placeholders}`. If a record
    does not match the schema, the job fails and the table is left unchanged.
    """
    return warehouse.replace(
        table, map_records(warehouse.spark.sql(query, **inputs), rule, schema)
    )


def one_record_per_measure(record: Record) -> Iterator[Record]:
    """Unpivot a mobility record into one record per non-null measure."""
    key_fields = {name: record[name] for name in (*MOBILITY_LOCATION_KEY, "date")}
    for measure, column in MOBILITY_COLUMNS.items():
        if record[column] is not None:
            yield {**key_fields, "measure": measure, "percent_change": record[column]}


def record_transform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mobility feed in long format, one row per measure, using a per-record rule."""
    return transform_records(
        Warehouse.at(spark, output),
        "SELECT * FROM {mobility}",
        one_record_per_measure,
        MOBILITY_LONG,
        MOBILITY_LONG_SCHEMA,
        mobility=read_feed(spark, data_dir, "mobility_raw"),
    )
