"""Compact the small files produced by repeated loads or micro-batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from epiloom.functions.dates import utc_date
from epiloom.operators.reuse import materialize
from epiloom.plans.ingest import (
    MOBILITY_STAGING,
    StagingConfig,
    stage_lines,
    staged_rows,
)
from epiloom.sources.deliveries import LineReader, create_delivery_reader
from epiloom.sources.schemas import MOBILITY_COLUMNS
from epiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_MB = 128

# Target rows per task when counting duplicates, since a task holds each distinct row in memory.
ROWS_PER_TASK = 250_000


def load_day_by_day(
    warehouse: Warehouse, staging: StagingConfig, read_lines: LineReader
) -> None:
    """Stage a backlog in one load per UTC delivery date, so a failure loses at most one load."""
    first_load_no = warehouse.next_load_no(staging.load_log)
    lines_df = read_lines(
        warehouse.loads_before(staging.load_log, first_load_no)
        if first_load_no
        else None
    )
    last_delivery_date = F.max(utc_date("delivered_at")).alias("day")
    files_df = materialize(lines_df.groupBy("file_name").agg(last_delivery_date))
    days = sorted(day for (day,) in files_df.select("day").distinct().collect())
    # The initial load must create the tables even if there are no files.
    for load_no, day in enumerate(days or [None] * (first_load_no == 0), first_load_no):
        day_files_df = files_df.filter(col("day") == day)
        stage_lines(
            warehouse,
            staging,
            lines_df.join(day_files_df, "file_name", "left_semi"),
            load_no,
        )


def compact(
    warehouse: Warehouse, staging: StagingConfig, target_mb: float = TARGET_MB
) -> tuple[int, int]:
    """Compact loads with files under half the target size; return file counts before and after.

    A load that is not yet in the load log is skipped, since a retry will overwrite it.
    """
    return _compact(
        warehouse, staging.table, warehouse.next_load_no(staging.load_log), target_mb
    )


def compact_all(
    warehouse: Warehouse, target_mb: float = TARGET_MB
) -> dict[str, tuple[int, int]]:
    """Compact every append-only table; return each table's file counts before and after.

    A table's latest load is skipped: an interrupted job may retry it, and the next load number is
    derived from it.
    """
    return {
        table: _compact(warehouse, table, warehouse.next_load_no(table) - 1, target_mb)
        for table in filter(warehouse.grows_by_appends, warehouse.table_names())
    }


def _compact(
    warehouse: Warehouse, table: str, cutoff_load_no: int, target_mb: float
) -> tuple[int, int]:
    """Compact the loads numbered below `cutoff_load_no` that contain small files."""
    target_bytes = target_mb * 2**20
    sizes_before = warehouse.file_sizes(table)
    candidate_loads = {
        load_no: sizes
        for load_no, sizes in sizes_before.items()
        if load_no < cutoff_load_no and min(sizes, default=0) < target_bytes / 2
    }
    sizes = [size for load_sizes in candidate_loads.values() for size in load_sizes]
    if sum(size < target_bytes / 2 for size in sizes) > 1:
        num_output_files = min(int(sum(sizes) // target_bytes) + 1, len(sizes) - 1)
        warehouse.merge_loads(table, list(candidate_loads), num_output_files)
    sizes_after = warehouse.file_sizes(table)
    file_counts = sum(map(len, sizes_before.values())), sum(
        map(len, sizes_after.values())
    )
    log.info("%s: %d files before compaction and %d after", table, *file_counts)
    return file_counts


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of a stored table, with the number of occurrences in `count`.

    A compacted file holds millions of rows, so the input is repartitioned first to bound task size.
    Partitioning by row ID rather than by value also avoids skew from heavily duplicated rows.
    """
    repartitioned_df = rows.repartition(
        rows.count() // ROWS_PER_TASK + 1, monotonically_increasing_id()
    )
    return repartitioned_df.groupBy(*rows.columns).count()


def staging_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_mb: float = TARGET_MB,
) -> DataFrame:
    """Load new deliveries in daily batches, compact the staging table, and count rows per date."""
    warehouse = Warehouse.at(spark, output)
    load_day_by_day(
        warehouse, MOBILITY_STAGING, create_delivery_reader(spark, data_dir)
    )
    files_before, files_after = compact(warehouse, MOBILITY_STAGING, target_mb)
    staged_df = staged_rows(warehouse, MOBILITY_STAGING)
    non_null_count = sum(
        isnotnull(column).cast("long") for column in MOBILITY_COLUMNS.values()
    )
    return (
        count_row_occurrences(staged_df)
        .groupBy("date")
        .agg(
            F.sum("count").alias("staged_rows"),
            count("*").alias("distinct_rows"),
            F.sum(non_null_count * col("count")).alias("filled_values"),
            lit(files_before).cast("long").alias("files_before"),
            lit(files_after).cast("long").alias("files_after"),
        )
    )
