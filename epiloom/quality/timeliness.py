"""Measure case reporting delays, which show how long daily totals remain subject to revision."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from epiloom.functions.dates import utc_date
from epiloom.sources.feeds import has_country_and_date, read_feed


def delay_distribution(updates: DataFrame) -> DataFrame:
    """Count distinct updates per country and `days_late`, with the cumulative share received."""
    days_late = datediff(utc_date("received_at"), "date").alias("days_late")
    country_window = Window.partitionBy("country_region")
    cumulative_updates = F.sum("updates").over(country_window.orderBy("days_late"))
    return (
        updates.filter(has_country_and_date())
        .select("update_id", "country_region", days_late)
        .distinct()
        .groupBy("country_region", "days_late")
        .agg(count("*").alias("updates"))
        .withColumn(
            "share_received", cumulative_updates / F.sum("updates").over(country_window)
        )
    )


def case_reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delays, in days, for late and corrected reports per country."""
    return delay_distribution(read_feed(spark, data_dir, "case_updates"))
