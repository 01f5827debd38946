"""Materialization of DataFrames for reuse, resilient to executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from epiloom.session import default_settings, get_shared_folder
from epiloom.sources.files import Folder

# Once a step's output is materialized, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back.

    This truncates the lineage, freezes nondeterministic results, and gives the planner accurate
    size statistics, so that it broadcasts the data only if it is small. The files are kept until
    the enclosing `working_tables` block exits or, outside a block, until the application ends.
    """
    return _store(rows, _block_folder.get())


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit.

    Yields a function for materializing results that must outlive the block.
    """
    materialize_result = partial(_store, folder=_block_folder.get())
    with _working_root(spark).passing_folder() as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        token = _block_folder.set(folder)
        try:
            yield materialize_result
        finally:
            _block_folder.reset(token)


def materialize_with_metric(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize the rows and return them with the value of the aggregate `measure`."""
    materialized = materialize(rows)
    return materialized, materialized.agg(measure).first()[0]


def _store(rows: DataFrame, folder: str | None) -> DataFrame:
    spark = rows.sparkSession
    path = (
        f"{folder or _working_root(spark).create_temporary_folder()}/{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _working_root(spark: SparkSession) -> Folder:
    return Folder(spark, f"{get_shared_folder(spark)}/epiloom")
