"""Ingest delivered CSV files into a typed staging table, loading each file version exactly once."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, row_number, when
from pyspark.sql.types import StructType

from epiloom.operators.reuse import materialize, working_tables
from epiloom.plans.build_reports import BuildReport, preview, report_build
from epiloom.session import run_concurrently
from epiloom.sources.deliveries import (
    ACCEPTED,
    LineReader,
    infer_column_types,
    infer_schema,
    is_accepted,
    is_rejected,
    create_delivery_reader,
    parse_lines,
    read_deliveries,
)
from epiloom.sources.schemas import MOBILITY_RAW, STRING, build_schema
from epiloom.sources.warehouse import LOAD_NO, Warehouse

log = logging.getLogger(__name__)

# Lineage columns that identify each staged record's source file and load.
SOURCE_FILE = "source_file"
SOURCE_LOAD = "source_load"

# Max fraction of a column's values that may not match its inferred type. Those lines are quarantined.
TYPE_TOLERANCE = 0.05


@dataclass(frozen=True)
class StagingConfig:
    """Configuration for a staging table, its quarantine table for rejected lines and its load log.

    With `by_header`, fields are mapped to columns by each file's header rather than by position.
    """

    table: str
    schema: StructType
    date_column: str | None = None
    by_header: bool = False

    @property
    def quarantine(self) -> str:
        return f"{self.table}_quarantine"

    @property
    def load_log(self) -> str:
        return f"{self.table}_load_log"


MOBILITY_STAGING = StagingConfig(
    "staging.mobility_deliveries", MOBILITY_RAW, date_column="date"
)


def stage_lines(
    warehouse: Warehouse, staging: StagingConfig, lines_df: DataFrame, load_no: int
) -> None:
    """Parse CSV lines once and append them as a single load, quarantining rejected lines.

    The load log is written last. A load that fails before then keeps its load number, so a retry
    overwrites any partial output.
    """
    source_load = lit(load_no).cast("long").alias(SOURCE_LOAD)
    record_date = (
        col("record")[staging.date_column]
        if staging.date_column
        else lit(None).cast("date")
    )
    file_bytes = (
        col("file_bytes")
        if "file_bytes" in lines_df.columns
        else lit(None).cast("long")
    )
    payload_columns = {
        "record": when(is_accepted(), col("record")),
        "line_text": when(col("status") != ACCEPTED, col("line_text")),
    }
    with working_tables(warehouse.spark):
        parsed_df = parse_lines(lines_df, staging.schema, staging.by_header)
        parsed_df = materialize(parsed_df.withColumns(payload_columns))
        accepted_df = parsed_df.filter(is_accepted()).select(
            "record.*", col("file_name").alias(SOURCE_FILE), source_load
        )
        rejected_df = parsed_df.filter(is_rejected()).select(
            "file_name",
            "line_no",
            col("status").alias("reason"),
            "line_text",
            source_load,
        )
        load_log_df = parsed_df.groupBy("file_name", source_load).agg(
            F.max("delivered_at").alias("delivered_at"),
            F.max(file_bytes).alias("file_bytes"),
            count_if(is_accepted()).alias("accepted_lines"),
            count_if(is_rejected()).alias("rejected_lines"),
            F.min(record_date).alias("first_date"),
            F.max(record_date).alias("last_date"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(staging.table, accepted_df, load_no),
            lambda: warehouse.append(staging.quarantine, rejected_df, load_no),
        )
        warehouse.append(staging.load_log, load_log_df, load_no)


def stage_new_files(
    warehouse: Warehouse, staging: StagingConfig, read_lines: LineReader
) -> None:
    """Stage new and republished files as the next load."""
    load_no = warehouse.next_load_no(staging.load_log)
    load_log_df = warehouse.loads_before(staging.load_log, load_no) if load_no else None
    with working_tables(warehouse.spark):
        stage_lines(warehouse, staging, read_lines(load_log_df), load_no)


def load_new_files(
    warehouse: Warehouse, staging: StagingConfig, read_lines: LineReader
) -> BuildReport:
    """Stage new and republished files, and report on the staging and quarantine tables."""
    stage_new_files(warehouse, staging, read_lines)
    stored_tables = {
        name: warehouse.table(name) for name in (staging.table, staging.quarantine)
    }
    preview_tables = stored_tables | {
        staging.quarantine: rejected_lines(warehouse, staging)
    }
    report = report_build(
        stored_tables, {name: preview(df) for name, df in preview_tables.items()}
    )
    if num_rejected := report.row_counts[staging.quarantine]:
        log.warning(
            "%d rejected lines are listed by file in %s",
            num_rejected,
            staging.quarantine,
        )
    return report


def load_csv(
    warehouse: Warehouse,
    table: str,
    read_lines: LineReader,
    tolerance: float = TYPE_TOLERANCE,
) -> DataFrame:
    """Load CSV files into a table using schema inference, and return the table's rows.

    The first load takes column names from the header and infers types from the values. Later loads
    reuse that schema. Columns may appear in any order, but a file with different columns is fully
    quarantined. Until the first line arrives, no table is created and the result is empty.
    """
    if warehouse.exists(table):
        schema = warehouse.table(table).drop(SOURCE_FILE, SOURCE_LOAD, LOAD_NO).schema
        staging = StagingConfig(table, schema, by_header=True)
        load_new_files(warehouse, staging, read_lines)
    elif (lines_df := read_lines(None)).isEmpty():
        return warehouse.spark.createDataFrame(
            [], build_schema(**{SOURCE_FILE: STRING})
        )
    else:
        staging = StagingConfig(
            table, infer_schema(lines_df, tolerance), by_header=True
        )
        log.info("%s: detected %s", table, staging.schema.simpleString())
        load_new_files(warehouse, staging, lambda _: lines_df)
    return staged_rows(warehouse, staging)


def read_file_versions(warehouse: Warehouse, staging: StagingConfig) -> DataFrame:
    """Return one row per file and load, with a 1-based `version` and an `is_current` flag."""
    version_window = Window.partitionBy("file_name").orderBy(SOURCE_LOAD)
    load_log_df = warehouse.loads_before(
        staging.load_log, warehouse.next_load_no(staging.load_log)
    )
    return load_log_df.select(
        "file_name",
        SOURCE_LOAD,
        row_number().over(version_window).alias("version"),
        lead(SOURCE_LOAD).over(version_window).isNull().alias("is_current"),
    )


def staged_rows(warehouse: Warehouse, staging: StagingConfig) -> DataFrame:
    """Return the staged records from all file versions, without the lineage columns."""
    return warehouse.table(staging.table).drop(SOURCE_FILE, SOURCE_LOAD, LOAD_NO)


def read_versioned_rows(warehouse: Warehouse, staging: StagingConfig) -> DataFrame:
    """Return the staged records with leading `source_file`, `version` and `is_current` columns."""
    versions_df = read_file_versions(warehouse, staging).withColumnRenamed(
        "file_name", SOURCE_FILE
    )
    joined_df = versions_df.join(
        warehouse.table(staging.table), [SOURCE_FILE, SOURCE_LOAD]
    )
    return joined_df.drop(SOURCE_LOAD, LOAD_NO)


def read_current_rows(warehouse: Warehouse, staging: StagingConfig) -> DataFrame:
    """Return the staged records from the latest version of each file."""
    current_df = read_versioned_rows(warehouse, staging).filter("is_current")
    return current_df.drop(SOURCE_FILE, "version", "is_current")


def rejected_lines(warehouse: Warehouse, staging: StagingConfig) -> DataFrame:
    """Return the quarantined lines with their rejection reason, file name and file `version`."""
    rejected_df = warehouse.table(staging.quarantine)
    joined_df = rejected_df.join(
        read_file_versions(warehouse, staging), ["file_name", SOURCE_LOAD]
    )
    return joined_df.select("file_name", "line_no", "reason", "line_text", "version")


def mobility_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered mobility CSV files into the typed staging table and return its rows."""
    warehouse = Warehouse.at(spark, output)
    load_new_files(warehouse, MOBILITY_STAGING, create_delivery_reader(spark, data_dir))
    return staged_rows(warehouse, MOBILITY_STAGING)


def detected_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = TYPE_TOLERANCE,
) -> DataFrame:
    """Load the delivered files with an inferred schema, quarantining lines that do not match it."""
    warehouse = Warehouse.at(spark, output)
    read_lines = create_delivery_reader(spark, data_dir)
    return load_csv(warehouse, "staging.mobility_as_delivered", read_lines, tolerance)


def mobility_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column names and types to help detect schema drift."""
    return infer_column_types(read_deliveries(spark, data_dir))
