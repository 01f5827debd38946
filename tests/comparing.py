"""Helpers for comparing job output with reference queries run in DuckDB."""

import functools
import io
import re
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiloom.expectations import build_expected_sql
from epiloom.sources.schemas import FEED_SCHEMAS


@functools.cache
def guava_fingerprint(spark: SparkSession) -> Callable[[str], int]:
    """Return a FarmHash Fingerprint64 function backed by Spark's bundled Guava library."""
    hasher = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    return functools.cache(lambda text: hasher.hashBytes(text.encode()).asLong())


def connect_duckdb(spark: SparkSession, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with feed views and an independent `fingerprint` UDF."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
    fingerprint = guava_fingerprint(spark)
    connection.create_function(
        "fingerprint", lambda text: fingerprint(text), ["VARCHAR"], "BIGINT"
    )
    return connection


def assert_matches_expected_sql(
    job: Callable, result: DataFrame, data_dir: str
) -> None:
    """Assert that `result` matches the job's reference SQL run on the feeds in `data_dir`."""
    with connect_duckdb(result.sparkSession, data_dir) as connection:
        expected = pa.table(connection.sql(build_expected_sql(job)))
    assert_tables_equal(result.toArrow(), expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in rows.collect()]


def bag(rows: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(rows))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_scanned_tables(rows: DataFrame) -> list[str]:
    """Return the feed or table name for each scan, or an empty list for a `CollectLimit` plan."""
    plan = get_physical_plan(rows)
    location_pattern = r"Location: [^\]]*?/(\w+)(?:\.parquet|/v[0-9]{6})"
    return [] if "CollectLimit" in plan else re.findall(location_pattern, plan)


def measure_shuffle_bytes(rows: DataFrame) -> float:
    """Execute the query and return its total uncompressed shuffle size in bytes."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([0-9.]+) (\w+)", plan.getvalue()
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )
