"""Readers for the raw feeds, each a file or folder named `<feed>.parquet` in the data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from epiloom.sources.files import Folder
from epiloom.sources.schemas import FEED_SCHEMAS, MOBILITY_COLUMNS, validate_schema

# Process a backlog in micro-batches of about this size, so an interruption loses little work.
MICRO_BATCH_BYTES = 64 * 2**30


def has_feed(spark: SparkSession, data_dir: str, feed: str) -> bool:
    """Return whether the feed exists in the data folder."""
    return Folder(spark, data_dir).has(f"{feed}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed and validate its schema. Extra columns are kept."""
    return validate_schema(
        spark.read.parquet(f"{data_dir}/{feed}.parquet"), FEED_SCHEMAS[feed], feed
    )


def read_catalog_feed(spark: SparkSession, table: str, feed: str) -> DataFrame:
    """Read a catalog table or view of any format and validate it against the feed's schema."""
    return validate_schema(spark.table(table), FEED_SCHEMAS[feed], table)


def stream_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed as a file stream, using its declared schema."""
    name = f"{feed}.parquet"
    if not Folder(spark, data_dir).has_folder(name):
        read_feed(spark, data_dir, feed)
        # A file stream requires a directory or a glob, so pass a single file as a glob.
        name = "{" + name + "}"
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(
        f"{data_dir}/{name}"
    )


def has_country_and_date() -> Column:
    """Return a predicate for case or mobility rows with the country and date a series requires."""
    return col("country_region").isNotNull() & col("date").isNotNull()


def rename_mobility_measures(df: DataFrame) -> DataFrame:
    """Rename the mobility feed's six percent-change columns to their short names."""
    return df.withColumnsRenamed(
        {long: short for short, long in MOBILITY_COLUMNS.items()}
    )


def clean_mobility(df: DataFrame) -> DataFrame:
    """Drop mobility rows with a null country or date, and shorten the measure names."""
    return rename_mobility_measures(df.filter(has_country_and_date()))
