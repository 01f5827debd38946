"""Join the case report stream with the mobility report stream.

Either side can arrive arbitrarily late, so a stream-stream join would keep both feeds in state
indefinitely, with all rows for a hot key in one partition. Instead, both sides are persisted as
tables, and each micro-batch is joined to them using a batch join with date pruning and key salting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from epiloom.functions.places import normalize_country_name, strip_county_suffix
from epiloom.incremental.batches import build_batch_date_filter
from epiloom.operators.joins import salted_null_safe_join
from epiloom.session import run_concurrently
from epiloom.sources.feeds import clean_mobility, has_country_and_date, stream_feed
from epiloom.sources.schemas import CASE_REPORT_KEY
from epiloom.sources.warehouse import LOAD_NO, Warehouse
from epiloom.streaming.cases import append_new_updates
from epiloom.streaming.runner import run_available_now

PAIRS = "live.case_mobility_pairs"
CASES_SEEN = "live.pairing_cases"
MOBILITY_SEEN = "live.pairing_mobility"


def prepare_cases_for_join(updates: DataFrame) -> DataFrame:
    """Filter to joinable updates and normalize country names to match the mobility feed."""
    normalized_df = updates.filter(has_country_and_date()).withColumn(
        "country_region", normalize_country_name()
    )
    return normalized_df.select(*CASE_REPORT_KEY, "update_id", "confirmed")


def prepare_mobility_for_join(mobility: DataFrame) -> DataFrame:
    """Filter to joinable mobility rows and normalize location keys to match the case feed."""
    normalized_df = clean_mobility(mobility).withColumns(
        {
            "province_state": col("sub_region_1"),
            "admin2": strip_county_suffix(col("sub_region_2")),
        }
    )
    return normalized_df.select(*CASE_REPORT_KEY, "workplaces", "residential")


def join_cases_with_mobility(cases: DataFrame, mobility: DataFrame) -> DataFrame:
    """Join case updates to mobility rows on location and date, using null-safe equality."""
    return salted_null_safe_join(mobility, cases, CASE_REPORT_KEY).select(
        "update_id", "date", "country_region", "confirmed", "workplaces", "residential"
    )


def stream_cases_vs_mobility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join case and mobility reports on location and date, regardless of arrival order."""
    warehouse = Warehouse.at(spark, output)
    cases = prepare_cases_for_join(stream_feed(spark, data_dir, "case_updates"))
    mobility = prepare_mobility_for_join(stream_feed(spark, data_dir, "mobility_raw"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_updates = batch_df.filter(isnotnull("update_id")).select(*cases.columns)
        batch_mobility = batch_df.filter(isnull("update_id")).select(*mobility.columns)
        new_updates, new_mobility = run_concurrently(
            spark,
            lambda: append_new_updates(warehouse, CASES_SEEN, batch_updates, batch_id),
            lambda: warehouse.append(MOBILITY_SEEN, batch_mobility, batch_id),
        )
        joined_df = join_cases_with_mobility(new_updates, new_mobility)
        if batch_id:
            prior_updates = warehouse.loads_before(CASES_SEEN, batch_id)
            prior_mobility = warehouse.loads_before(MOBILITY_SEEN, batch_id)
            joined_df = joined_df.union(
                join_cases_with_mobility(
                    new_updates,
                    prior_mobility.filter(build_batch_date_filter(new_updates)),
                )
            )
            joined_df = joined_df.union(
                join_cases_with_mobility(
                    prior_updates.filter(build_batch_date_filter(new_mobility)),
                    new_mobility,
                )
            )
        warehouse.append(PAIRS, joined_df, batch_id)

    combined_stream = cases.unionByName(mobility, allowMissingColumns=True)
    run_available_now(warehouse, "cases_vs_mobility", combined_stream, write_batch)
    return warehouse.table(PAIRS).drop(LOAD_NO)
