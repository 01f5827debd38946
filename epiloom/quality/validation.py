"""Row-level validation of the case feed. The valid rows can replace the raw feed as model input."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, least, when

from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import (
    CASE_COUNTS,
    CASE_RAW,
    CASE_REPORT_KEY,
    validate_schema,
)
from epiloom.sources.warehouse import Warehouse, compact_partitions

log = logging.getLogger(__name__)

CASE_VALID = "staging.case_valid"
CASE_QUARANTINE = "staging.case_quarantine"


def case_rules() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    confirmed = col("confirmed")
    return {
        "no_country": col("country_region").isNull(),
        "no_date": col("date").isNull(),
        "no_confirmed": confirmed.isNull(),
        "negative_count": least(*CASE_COUNTS) < 0,
        "deaths_over_confirmed": col("deaths") > confirmed,
        "recovered_over_confirmed": col("recovered") > confirmed,
    }


def validate_cases(warehouse: Warehouse, cases: DataFrame) -> dict[str, int]:
    """Write valid rows, quarantine the rest with `reasons`, and return violation counts per rule."""
    rules = case_rules()
    reasons = concat_ws(
        ",", *(when(violation, name) for name, violation in rules.items())
    )
    flagged = validate_schema(cases, CASE_RAW, "case feed").withColumn(
        "reasons", reasons
    )
    is_valid = col("reasons") == ""
    written_tables = warehouse.replace_all(
        {
            CASE_VALID: flagged.filter(is_valid).drop("reasons"),
            CASE_QUARANTINE: compact_partitions(flagged.filter(~is_valid)),
        }
    )
    rule_aggs = [count_if(violation).alias(name) for name, violation in rules.items()]
    violation_counts = written_tables[CASE_QUARANTINE].agg(*rule_aggs).first().asDict()
    log.info("quarantined case rows per rule: %s", violation_counts)
    return violation_counts


def case_feed_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the case feed into valid and quarantined rows, and return the quarantined ones."""
    warehouse = Warehouse.at(spark, output)
    validate_cases(warehouse, read_feed(spark, data_dir, "case_raw"))
    return warehouse.table(CASE_QUARANTINE).select(
        *CASE_REPORT_KEY, *CASE_COUNTS, "reasons"
    )
