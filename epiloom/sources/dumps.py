"""JSON Lines dumps of records, kept per run as an audit trail."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiloom.sources.files import Folder

# Name format of a run's folder under `output/`.
RUN_TIMESTAMP_FORMAT = "%Y_%m_%d_%H_%M_%S"


def resolve_dump_path(
    spark: SparkSession,
    root: str,
    name: str,
    started_at: datetime.datetime | None = None,
) -> str:
    """Return the dump path `<root>/output/<timestamp>/<name>` for a run's start time.

    If the path exists, the timestamp advances to the next free second to preserve earlier dumps.
    """
    output_dir = Folder(spark, f"{root}/output")
    timestamp = started_at or datetime.datetime.now(datetime.timezone.utc)
    while output_dir.has(f"{timestamp:{RUN_TIMESTAMP_FORMAT}}/{name}"):
        timestamp += datetime.timedelta(seconds=1)
    return f"{output_dir.path}/{timestamp:{RUN_TIMESTAMP_FORMAT}}/{name}"


def write_dump(df: DataFrame, path: str) -> None:
    """Write one JSON record per line, including null fields. The path must not exist yet."""
    df.write.json(path, ignoreNullFields=False)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dump, failing on any line that does not match the schema."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
