"""End-to-end refresh: ingestion, three models, three cleaning jobs and view publishing."""

import datetime
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epiloom.plans import cleaning, models, views
from epiloom.plans.ingest import MOBILITY_STAGING, load_new_files
from epiloom.plans.lineage import read_current_feed
from epiloom.session import run_concurrently
from epiloom.sources.deliveries import create_delivery_reader
from epiloom.sources.feeds import has_feed, read_feed
from epiloom.sources.files import Folder
from epiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SOURCE, _FINISHED = "source", "finished"


class RunJournal:
    """Tracks the completed steps of a refresh as empty marker files under `runs/<number>/`.

    Resumes the latest run if it is unfinished and has the same source; otherwise starts a new run.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str, resume: bool):
        runs_dir = Folder(warehouse.spark, f"{warehouse.root}/runs")
        last_run_id = max(map(int, filter(str.isdigit, runs_dir.names())), default=0)
        source_path = Folder(warehouse.spark, data_dir).path
        self._folder = Folder(warehouse.spark, f"{runs_dir.path}/{last_run_id}")
        is_unfinished = self._folder.has(_SOURCE) and not self._folder.has(_FINISHED)
        if not (
            resume and is_unfinished and self._folder.read_text(_SOURCE) == source_path
        ):
            self._folder = Folder(warehouse.spark, f"{runs_dir.path}/{last_run_id + 1}")
            self._folder.create_text(_SOURCE, source_path)

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Execute a step unless it is already marked complete for this run."""
        if self._folder.has(step):
            log.info("%s was completed before the stop", step)
            return
        action()
        self._folder.create_text(step)

    def finish(self) -> None:
        """Mark the run as finished so that the next refresh rebuilds everything."""
        self._folder.create_text(_FINISHED)


def refresh(
    warehouse: Warehouse, data_dir: str, resume: bool = True
) -> dict[str, DataFrame]:
    """Rebuild the warehouse from the feeds and return the published views by name.

    All feeds are validated before any write, then processed concurrently. After an interrupted run,
    the next call skips completed steps unless `resume` is False. In both cases, each delivered file
    is loaded only once and previously merged data is retained in the model. `mobility_raw` is
    optional for deployments that receive mobility data only as file deliveries.
    """
    spark = warehouse.spark
    cases = read_current_feed(warehouse, data_dir, "case_raw")
    counties = read_feed(spark, data_dir, "county_raw")
    if has_feed(spark, data_dir, "mobility_raw"):
        read_feed(spark, data_dir, "mobility_raw")
    delivery_reader = create_delivery_reader(spark, data_dir)

    journal = RunJournal(warehouse, data_dir, resume)
    started_at = datetime.datetime.now(datetime.timezone.utc)

    def run_cleaning(job: str) -> None:
        journal.once(
            f"clean_{job}",
            partial(cleaning.CLEANING_JOBS[job].run, warehouse, started_at),
        )

    def build_mobility() -> None:
        journal.once(
            "load",
            partial(load_new_files, warehouse, MOBILITY_STAGING, delivery_reader),
        )
        mobility = read_current_feed(warehouse, data_dir, "mobility_raw")
        journal.once(
            "model_mobility", partial(models.build_mobility_model, warehouse, mobility)
        )

    def build_cases() -> None:
        journal.once("model_cases", partial(models.build_case_model, warehouse, cases))
        run_concurrently(
            spark, partial(run_cleaning, "country"), partial(run_cleaning, "us_place")
        )

    def build_counties() -> None:
        journal.once(
            "model_counties", partial(models.build_county_model, warehouse, counties)
        )
        run_cleaning("state")

    run_concurrently(spark, build_mobility, build_cases, build_counties)
    published_views = views.publish(warehouse)
    journal.finish()
    return published_views


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = True
) -> DataFrame:
    """Load, model, clean and publish all feeds; return the view joining cases and mobility."""
    return refresh(Warehouse.at(spark, output), data_dir, resume)["v_world_cross"]
