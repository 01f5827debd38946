"""Normalize place names in three dimension tables so that the feeds can be joined by name.

Only dimension tables are rewritten. Keys computed from the raw names are preserved, so the fact
tables need no changes, and rows are never added, dropped or merged.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epiloom.functions.places import CASE_FEED_US
from epiloom.operators.reuse import materialize
from epiloom.plans import tables
from epiloom.plans.lineage import from_warehouse, store_missing
from epiloom.session import run_concurrently
from epiloom.sources.dumps import resolve_dump_path, write_dump
from epiloom.sources.schemas import BIGINT, STRING, conform_to_schema, build_schema
from epiloom.sources.warehouse import Warehouse

TRIAL_ROWS = 20


@dataclass(frozen=True)
class CleaningJob:
    """A cleaning job, defined by its source table, cleaning rule, target table and schema.

    `columns` lists the source columns to read, with the key first and the column to clean last.
    """

    source: str
    columns: tuple[str, ...]
    rule: Callable[[DataFrame], DataFrame]
    target: str
    schema: StructType
    trial_filter: str = "true"

    @property
    def trial_target(self) -> str:
        return f"{self.target}_trial"

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the job's columns from the source table in the warehouse."""
        table_name = warehouse.attach(self.source)
        return warehouse.spark.sql(
            f"SELECT {', '.join(self.columns)} FROM {table_name}"
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Apply the cleaning rule and conform the result to the target schema."""
        return conform_to_schema(self.rule(rows), self.schema, self.target)

    def run(
        self, warehouse: Warehouse, started_at: datetime.datetime | None = None
    ) -> str:
        """Overwrite the target table with cleaned rows, dump it as text, and return the dump path."""
        dump_path = resolve_dump_path(
            warehouse.spark, warehouse.root, self.target, started_at
        )
        write_dump(
            warehouse.replace(self.target, self.apply(self.read(warehouse))), dump_path
        )
        return dump_path

    def try_out(
        self, warehouse: Warehouse, source: DataFrame, rows: int = TRIAL_ROWS
    ) -> DataFrame:
        """Write a cleaned sample of arbitrary rows to the trial table and return the raw sample.

        The sample is dumped as text before and after cleaning. No other table is written.
        """
        dump_path = resolve_dump_path(
            warehouse.spark, warehouse.root, self.trial_target
        )
        # limit() is non-deterministic, so materialize the sample before reusing it.
        sample_df = materialize(source.filter(self.trial_filter).limit(rows))
        write_dump(sample_df, f"{dump_path}/input")
        write_dump(
            warehouse.replace(self.trial_target, self.apply(sample_df)),
            f"{dump_path}/cleaned",
        )
        return sample_df


COUNTRY_NAMES = CleaningJob(
    source=tables.CASE_LOCATION,
    columns=("id", "province_state", "country_region"),
    rule=tables.harmonize_countries,
    target=tables.CASE_LOCATION_CLEAN,
    schema=build_schema(id=BIGINT, province_state=STRING, country_region=STRING),
    trial_filter=f"country_region = '{CASE_FEED_US}'",
)
US_PLACES = CleaningJob(
    source=tables.CASE_US_LOCATION,
    columns=("id", "province_state"),
    rule=tables.split_us_places,
    target=tables.CASE_US_LOCATION_CLEAN,
    schema=build_schema(id=BIGINT, city_county=STRING, province_state=STRING),
)
STATE_CODES = CleaningJob(
    source=tables.STATE_DIM,
    columns=("state_fips_code", "state"),
    rule=tables.expand_state_codes,
    target=tables.STATE_DIM_CLEAN,
    schema=build_schema(state_fips_code=BIGINT, state=STRING),
)
CLEANING_JOBS = {"country": COUNTRY_NAMES, "us_place": US_PLACES, "state": STATE_CODES}


def clean_country_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize country names in the case location dimension to match the mobility feed."""
    return _store_and_clean(Warehouse.at(spark, output), data_dir, COUNTRY_NAMES)


def clean_us_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the stored US case locations into county and state name."""
    return _store_and_clean(Warehouse.at(spark, output), data_dir, US_PLACES)


def clean_state_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace postal abbreviations in the state dimension with full state names."""
    return _store_and_clean(Warehouse.at(spark, output), data_dir, STATE_CODES)


def clean_trial_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows: int = TRIAL_ROWS,
) -> DataFrame:
    """Run each cleaning job on a sample and return the raw and cleaned values side by side."""
    warehouse = Warehouse.at(spark, output)
    load_table = from_warehouse(warehouse, data_dir)
    source_dfs = {
        job: load_table(cleaning_job.source)
        for job, cleaning_job in CLEANING_JOBS.items()
    }
    trials = (
        partial(_compare_trial, warehouse, job, df, rows)
        for job, df in source_dfs.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *trials))


def _store_and_clean(
    warehouse: Warehouse, data_dir: str, cleaning_job: CleaningJob
) -> DataFrame:
    store_missing(warehouse, data_dir, [cleaning_job.source])
    cleaning_job.run(warehouse)
    return warehouse.table(cleaning_job.target)


def _compare_trial(
    warehouse: Warehouse, job: str, source: DataFrame, rows: int
) -> DataFrame:
    cleaning_job = CLEANING_JOBS[job]
    key_column, *_, value_column = cleaning_job.columns
    sample_df = cleaning_job.try_out(warehouse, source, rows).withColumns(
        {"raw_value": col(value_column), "city_county": lit(None).cast("string")}
    )
    return cleaning_job.rule(sample_df).select(
        lit(job).alias("job"),
        col(key_column).alias("id"),
        "raw_value",
        "city_county",
        col(value_column).alias("clean_value"),
    )
