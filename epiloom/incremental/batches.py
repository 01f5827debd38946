"""Shared helpers for jobs that apply an incremental batch to a warehouse table."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from epiloom.functions.dates import week_start
from epiloom.operators.joins import null_safe_join
from epiloom.sources.warehouse import Warehouse

# Partition column for tables that incremental batches read. Deliveries restate about a week each.
WEEK_COLUMN = "week_start"


def collect_distinct_dates(batch_df: DataFrame, date_column: str = "date") -> list[str]:
    """Collect a batch's distinct non-null dates. The result is small: at most one value per day."""
    date_rows = (
        batch_df.select(col(date_column).cast("string")).dropna().distinct().collect()
    )
    return [day for (day,) in date_rows]


def build_date_filter(dates: Sequence[str], date_column: str = "date") -> Column:
    """Build a literal predicate for the given dates, enabling partition and row group pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{date_column} IN ({date_literals})") if dates else lit(False)


def build_batch_date_filter(batch_df: DataFrame, date_column: str = "date") -> Column:
    """Build a literal predicate for the dates present in a batch."""
    return build_date_filter(collect_distinct_dates(batch_df, date_column), date_column)


def with_week(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Add the `WEEK_COLUMN` partition column."""
    return df.withColumn(WEEK_COLUMN, week_start(date_column))


def filter_by_dates(df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Filter a table partitioned by `WEEK_COLUMN` to the given dates, pruning all other weeks."""
    parsed_dates = map(datetime.date.fromisoformat, dates)
    week_starts = {str(day - datetime.timedelta(day.weekday())) for day in parsed_dates}
    return df.filter(
        build_date_filter(sorted(week_starts), WEEK_COLUMN) & build_date_filter(dates)
    ).drop(WEEK_COLUMN)


def anti_join_history(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in the much larger history. `df` must be unique on `keys`."""
    # An anti join cannot broadcast its left side, so semi join first with the batch on the right.
    existing_keys_df = null_safe_join(history_df.select(*keys), df, keys, "left_semi")
    return null_safe_join(df, existing_keys_df, keys, "left_anti")


def append_new_rows(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Append rows whose keys are not yet in the table, using its next load number."""
    load_no = warehouse.next_load_no(table)
    if load_no:
        df = anti_join_history(df, warehouse.loads_before(table, load_no), keys)
    warehouse.append(table, df, load_no)
