"""CLI commands for a warehouse populated by earlier jobs. None of them reads the raw feeds."""

from functools import partial

from pyspark.sql import DataFrame

from epiloom.plans import catalog, compaction, ingest, views
from epiloom.plans.cleaning import CLEANING_JOBS
from epiloom.sources.csv_files import read_csv_lines
from epiloom.sources.warehouse import Warehouse


def load_csv(
    warehouse: Warehouse,
    path: str,
    table: str,
    tolerance: float = ingest.TYPE_TOLERANCE,
) -> DataFrame:
    """Append new CSV files to a table named layer.table, inferring their schema."""
    read_lines = partial(read_csv_lines, warehouse.spark, path)
    return ingest.load_csv(warehouse, table, read_lines, tolerance)


def model_tables(warehouse: Warehouse, case_table: str, county_table: str) -> DataFrame:
    """Model and clean the two case feeds from existing catalog tables, given by qualified name."""
    return catalog.model_catalog_tables(warehouse, case_table, county_table)


def clean(warehouse: Warehouse, job: str, trial: bool = False) -> DataFrame:
    """Run a cleaning job (country, us_place or state) on its stored table, or as a 20-row trial."""
    if job not in CLEANING_JOBS:
        raise ValueError(f"the cleaning jobs are {', '.join(CLEANING_JOBS)}")
    cleaning_job = CLEANING_JOBS[job]
    if trial:
        cleaning_job.try_out(warehouse, cleaning_job.read(warehouse))
        return warehouse.table(cleaning_job.trial_target)
    cleaning_job.run(warehouse)
    return warehouse.table(cleaning_job.target)


def publish(warehouse: Warehouse) -> DataFrame:
    """Publish the seven views over the stored tables and return a summary of each."""
    return views.describe_views(views.publish(warehouse))


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run SQL on the stored tables and the views, named like epiloom_views.v_world_cases."""
    views.register_tables_and_views(warehouse)
    return warehouse.spark.sql(query)


def compact(warehouse: Warehouse, target_mb: float = compaction.TARGET_MB) -> list[str]:
    """Compact small files from batch and streaming appends. Do not run while those jobs are active."""
    file_counts = compaction.compact_all(warehouse, target_mb)
    return [
        f"{table}: {before} files, now {after}"
        for table, (before, after) in file_counts.items()
    ]


def superseded(warehouse: Warehouse) -> list[str]:
    """List directories no longer referenced by any table, which a retention policy may expire."""
    return [
        path
        for table in warehouse.table_names()
        for path in warehouse.superseded(table)
    ]
