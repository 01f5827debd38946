"""Single-table maintenance: rebuild or dump a modeled table, or audit a cleaning job's outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from epiloom.plans import tables
from epiloom.plans.cleaning import CLEANING_JOBS
from epiloom.plans.lineage import derive_table, from_warehouse, store_missing
from epiloom.sources.dumps import read_dump, resolve_dump_path, write_dump
from epiloom.sources.warehouse import Warehouse


def rebuild_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = tables.COUNTY_DIM,
) -> DataFrame:
    """Rebuild one modeled table from its parent and return it. Other tables are unchanged."""
    warehouse = Warehouse.at(spark, output)
    return warehouse.replace(
        table, derive_table(table, from_warehouse(warehouse, data_dir))
    )


def dump_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = tables.COUNTY_FACT,
) -> DataFrame:
    """Dump one modeled table as text, one record per line, and read the dump back."""
    warehouse = Warehouse.at(spark, output)
    df = from_warehouse(warehouse, data_dir)(table)
    dump_path = resolve_dump_path(spark, warehouse.root, table)
    write_dump(df, dump_path)
    return read_dump(spark, dump_path, df.schema)


def cleaning_dump(
    spark: SparkSession, data_dir: str, output: str | None = None, job: str = "us_place"
) -> DataFrame:
    """Run one cleaning job and read the records back from that run's timestamped dump."""
    return _run_cleaning_job(Warehouse.at(spark, output), data_dir, job)[1]


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, job: str = "state"
) -> DataFrame:
    """Run one cleaning job and count each record in its table and dump. The counts must match."""
    table_df, dump_df = _run_cleaning_job(Warehouse.at(spark, output), data_dir, job)
    combined_df = table_df.withColumn("stored", lit(True)).unionByName(
        dump_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*table_df.columns).agg(
        count("stored").alias("in_table"), count_if(isnull("stored")).alias("in_dump")
    )


def _run_cleaning_job(
    warehouse: Warehouse, data_dir: str, job_name: str
) -> tuple[DataFrame, DataFrame]:
    cleaning_job = CLEANING_JOBS[job_name]
    store_missing(warehouse, data_dir, [cleaning_job.source])
    dump_path = cleaning_job.run(warehouse)
    return warehouse.table(cleaning_job.target), read_dump(
        warehouse.spark, dump_path, cleaning_job.schema
    )
