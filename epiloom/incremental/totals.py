"""Daily case totals per country: incremental maintenance and point-in-time (as-of) totals."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from epiloom.functions.aggregates import sum_columns
from epiloom.functions.dates import utc_date
from epiloom.functions.places import normalize_country_name
from epiloom.incremental.batches import (
    WEEK_COLUMN,
    build_date_filter,
    collect_distinct_dates,
    filter_by_dates,
    with_week,
)
from epiloom.operators.joins import salted_null_safe_join
from epiloom.operators.ranking import group_by_with_hash
from epiloom.operators.reuse import materialize, working_tables
from epiloom.session import run_concurrently
from epiloom.sources.feeds import has_country_and_date, read_feed
from epiloom.sources.schemas import CASE_COUNTS, CASE_REPORT_KEY, UPDATE_ORDER
from epiloom.sources.warehouse import Warehouse

WORLD_TOTALS_TABLE = "totals.world_cases"

# Days after a report date at which its as-of totals are computed.
AS_OF_LAG_DAYS = (3, 14)

_COUNTRY_DAY_KEYS = ("date", "country_region")

# Each sum is stored with its non-null count, so that it reverts to null when its last value is
# retracted.
_PARTIAL_AGGREGATE_COLUMNS = [
    f"{metric}_{suffix}" for metric in CASE_COUNTS for suffix in ("sum", "values")
]


@dataclass(frozen=True)
class RunningTotals:
    """An incrementally maintained table of case totals per date and country.

    The optional `published` baseline feed is read once: it is aggregated, and stored partitioned by
    week so that a batch reads only the dates it needs. An update that supersedes its report's
    current version is appended to a ledger along with its deltas. The totals for a date are its
    baseline sums plus its deltas.
    """

    warehouse: Warehouse
    table: str
    published: DataFrame | None = None

    @property
    def ledger(self) -> str:
        return f"{self.table}_ledger"

    @property
    def published_sums(self) -> str:
        return f"{self.table}_published"

    @property
    def published_figures(self) -> str:
        return f"{self.table}_figures"

    def start(self) -> None:
        """Initialize the totals from the published feed, unless the table already exists."""
        if self.published is None or self.warehouse.exists(self.table):
            return
        reports = self.published.filter(has_country_and_date()).select(
            *CASE_REPORT_KEY, *CASE_COUNTS
        )
        no_updates = lit(0).cast("long").alias("updated_reports")
        baseline_sums = reports.groupBy(*_COUNTRY_DAY_KEYS).agg(
            *_partial_aggregates(), no_updates
        )
        stored_sums, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.replace(self.published_sums, baseline_sums),
            lambda: self.warehouse.replace(
                self.published_figures, with_week(reports), WEEK_COLUMN
            ),
        )
        self.warehouse.replace(self.table, _merge_partial_aggregates(stored_sums))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates and refresh the totals for the affected dates.

        Idempotent: a replayed batch supersedes no versions, so it only repeats the refresh.
        """
        version = struct(*UPDATE_ORDER, *CASE_COUNTS)
        by_report = group_by_with_hash(
            updates.filter(has_country_and_date()), CASE_REPORT_KEY
        )
        incoming = materialize(
            by_report.agg(F.max(version).alias("version")).drop("_hash")
        )
        dates = collect_distinct_dates(incoming)
        date_filter = build_date_filter(dates)

        load_no = self.warehouse.next_load_no(self.ledger)
        deltas = _compute_deltas(self._with_standing_figures(incoming, dates, load_no))
        self.warehouse.append(self.ledger, deltas, load_no)

        ledger = self.warehouse.table(self.ledger)
        partials = ledger.select(
            *_COUNTRY_DAY_KEYS, *_PARTIAL_AGGREGATE_COLUMNS, "updated_reports"
        )
        if self.published is not None:
            partials = partials.unionByName(self.warehouse.table(self.published_sums))
        totals = _merge_partial_aggregates(partials.filter(date_filter))
        if self.warehouse.exists(self.table):
            totals = totals.unionByName(
                self.warehouse.table(self.table).filter(~date_filter)
            )
        self.warehouse.replace(self.table, totals)

    def _with_standing_figures(
        self, incoming: DataFrame, dates: list[str], load_no: int
    ) -> DataFrame:
        """Attach the report's `earlier` version and baseline aggregates to each new `version`."""

        def filter_to_batch_keys(df: DataFrame, *columns: Column | str) -> DataFrame:
            filtered = df.filter(build_date_filter(dates)).select(
                *CASE_REPORT_KEY, *columns
            )
            return salted_null_safe_join(
                filtered, incoming, CASE_REPORT_KEY, "left_semi"
            )

        null_version = lit(None).cast(incoming.schema["version"].dataType)
        null_counts = dict.fromkeys(CASE_COUNTS, lit(None).cast("long"))
        combined = incoming.withColumns({"earlier": null_version, **null_counts})
        if load_no:
            ledger = self.warehouse.loads_before(self.ledger, load_no)
            previous_versions = filter_to_batch_keys(
                ledger, col("version").alias("earlier")
            )
            combined = combined.unionByName(previous_versions, allowMissingColumns=True)
        if self.published is not None:
            reports = filter_by_dates(
                self.warehouse.table(self.published_figures), dates
            )
            baseline_counts = filter_to_batch_keys(reports, *CASE_COUNTS)
            combined = combined.unionByName(baseline_counts, allowMissingColumns=True)
        versions = (F.max(column).alias(column) for column in ("version", "earlier"))
        return group_by_with_hash(combined, CASE_REPORT_KEY).agg(
            *versions, *_partial_aggregates()
        )


def _partial_aggregates() -> list[Column]:
    aggregates = (
        agg_func(metric) for metric in CASE_COUNTS for agg_func in (F.sum, count)
    )
    return [
        expr.alias(name) for expr, name in zip(aggregates, _PARTIAL_AGGREGATE_COLUMNS)
    ]


def _compute_deltas(reports: DataFrame) -> DataFrame:
    """Return updates that supersede the current version, with a delta per partial aggregate."""
    is_first = col("earlier").isNull()
    deltas = {"updated_reports": is_first.cast("long")}
    for metric in CASE_COUNTS:
        sum_col = f"{metric}_sum"
        count_col = f"{metric}_values"
        new = col(f"version.{metric}")
        old = col(f"earlier.{metric}")
        old_sum = when(is_first, col(sum_col)).otherwise(old)
        old_count = when(is_first, col(count_col)).otherwise(
            old.isNotNull().cast("long")
        )
        deltas[sum_col] = zeroifnull(new) - zeroifnull(old_sum)
        deltas[count_col] = new.isNotNull().cast("long") - old_count
    return reports.filter(is_first | (col("version") > col("earlier"))).select(
        *CASE_REPORT_KEY,
        "version",
        *(delta.alias(name) for name, delta in deltas.items()),
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    totals = [
        when(F.sum(f"{metric}_values") > 0, F.sum(f"{metric}_sum")).alias(metric)
        for metric in CASE_COUNTS
    ]
    grouped = partials.withColumn("country_region", normalize_country_name()).groupBy(
        *_COUNTRY_DAY_KEYS
    )
    return grouped.agg(*totals, *sum_columns(["updated_reports"]))


def split_batches_by_arrival(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into `num_batches` batches of roughly equal size, ordered by arrival time."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    received = unix_seconds("received_at")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = updates.select(received.alias("received")).approxQuantile(
        "received", probabilities, 0.01
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        updates.filter((received > low) & (received <= high))
        for low, high in pairwise(bounds)
    ]


def compute_as_of_totals(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Sum confirmed cases per date and country: as first published, as of each lag, and final."""
    version = struct(*UPDATE_ORDER, "confirmed").alias("version")
    days_late = datediff(utc_date("received_at"), "date").alias("days_late")
    history = cases.select(
        *CASE_REPORT_KEY, col("confirmed").alias("first")
    ).unionByName(
        updates.select(*CASE_REPORT_KEY, version, days_late), allowMissingColumns=True
    )

    def confirmed_as_of(is_known: Column) -> Column:
        latest = F.max(when(is_known, col("version")))
        return when(latest.isNull(), F.max("first")).otherwise(latest["confirmed"])

    aggregates = {
        "confirmed_first": F.max("first"),
        **{
            f"confirmed_day_{n}": confirmed_as_of(col("days_late") < n)
            for n in AS_OF_LAG_DAYS
        },
        "confirmed_final": confirmed_as_of(lit(True)),
    }
    return (
        group_by_with_hash(history.filter(has_country_and_date()), CASE_REPORT_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("date", normalize_country_name().alias("country_region"))
        .agg(*sum_columns(aggregates))
    )


def world_cases_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Update the stored daily country totals batch by batch, without a full rebuild."""
    warehouse = Warehouse.at(spark, output)
    totals = RunningTotals(
        warehouse, WORLD_TOTALS_TABLE, read_feed(spark, data_dir, "case_raw")
    )
    totals.start()
    for batch in split_batches_by_arrival(
        read_feed(spark, data_dir, "case_updates"), batches
    ):
        with working_tables(spark):
            totals.apply(batch)
    return warehouse.table(totals.table)


def case_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how daily country totals changed as late and corrected reports arrived."""
    cases = read_feed(spark, data_dir, "case_raw")
    return compute_as_of_totals(cases, read_feed(spark, data_dir, "case_updates"))
