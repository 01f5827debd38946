"""Build reports with row counts, null key counts and short previews."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from epiloom.operators.ranking import top_per_group
from epiloom.session import run_concurrently

log = logging.getLogger(__name__)

PREVIEW_ROWS = 12
SORTED_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class BuildReport:
    """Row counts and null location key counts per table, plus the rows of each preview."""

    row_counts: dict[str, int]
    null_id_counts: dict[str, int]
    previews: dict[str, list[Row]]

    def __str__(self) -> str:
        lines = [f"{table}: {count} rows" for table, count in self.row_counts.items()]
        lines += [
            f"{table}: {count} without an id"
            for table, count in self.null_id_counts.items()
        ]
        for title, rows in self.previews.items():
            lines += [
                f"{title}:{'' if rows else ' none'}",
                *(f"  {row.asDict()}" for row in rows),
            ]
        return "\n".join(lines)


def report_build(
    tables: Mapping[str, DataFrame],
    previews: Mapping[str, DataFrame],
    location_counts: Mapping[str, DataFrame] | None = None,
) -> BuildReport:
    """Collect and log table counts and previews. Previews must already be limited to a few rows."""
    counts_df = count_table_rows(tables, location_counts)
    counts, *preview_rows = run_concurrently(
        counts_df.sparkSession,
        counts_df.collect,
        *(df.collect for df in previews.values()),
    )
    report = BuildReport(
        {table: count for table, count, _ in counts},
        {
            table: null_id_count
            for table, _, null_id_count in counts
            if null_id_count is not None
        },
        dict(zip(previews, preview_rows)),
    )
    log.info("%s", report)
    return report


def count_table_rows(
    tables: Mapping[str, DataFrame],
    location_counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return each table's row count and, if it has a location key, its null key count.

    Empty tables are included. A table is not scanned if `location_counts` already provides its
    row `count` per location.
    """
    counts = []
    location_counts = location_counts or {}
    for name, table in tables.items():
        df, count_if = (
            (location_counts[name], _sum_counts_if)
            if name in location_counts
            else (table, F.count_if)
        )
        keys = [col(key) for key in ("id", "location_id") if key in df.columns]
        null_id_count = count_if(keys[0].isNull()) if keys else lit(None).cast("long")
        totals = df.agg(
            count_if(lit(True)).alias("row_count"), null_id_count.alias("null_id_count")
        )
        counts.append(totals.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def _sum_counts_if(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `limit` arbitrary rows."""
    return df.limit(limit)


def preview_location_keys(
    df: DataFrame, *name_cols: str, limit: int = SORTED_PREVIEW_ROWS
) -> DataFrame:
    """Preview location keys ordered by place name. Nulls sort first, so missing names are visible."""
    return df.select("id", *name_cols).orderBy(*name_cols).limit(limit)


def expand_counts_to_rows(
    counts_df: DataFrame, max_copies: int = SORTED_PREVIEW_ROWS
) -> DataFrame:
    """Repeat each location `count` times, capped at `max_copies`, the most a preview can show."""
    copies = sequence(lit(1), least("count", lit(max_copies)))
    return counts_df.withColumn("copy", explode(copies)).drop("copy", "count")


def date_extremes(facts: DataFrame, limit: int = SORTED_PREVIEW_ROWS) -> DataFrame:
    """Return the earliest and latest fact rows, ranked per `side`. The other columns break ties."""
    tiebreakers = [column for column in facts.columns if column != "date"]
    earliest, latest = (
        facts.orderBy(date_order, *tiebreakers)
        .limit(limit)
        .withColumn("side", lit(side))
        for side, date_order in (("earliest", asc("date")), ("latest", desc("date")))
    )
    order_by = [
        when(col("side") == "earliest", col("date")),
        desc("date"),
        *tiebreakers,
    ]
    ranked = top_per_group(
        earliest.unionByName(latest), ["side"], order_by, limit, "row_no"
    )
    return ranked.select("side", "row_no", *facts.columns)
