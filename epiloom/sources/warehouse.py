"""Parquet tables and views in the session catalog, stored under one root folder."""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, StructField, StructType

from epiloom.session import default_settings, new_temp_path, run_concurrently
from epiloom.sources.external_tables import sync_external_table, to_sql_literal
from epiloom.sources.files import Folder
from epiloom.sources.schemas import BIGINT, SchemaMismatchError
from epiloom.sources.versions import CommitMarker, VersionStore

# The partition column of tables written with `Warehouse.append`.
LOAD_NO = "load_no"

# Concurrent output writers let a task write its rows without first sorting them by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "24"}

# Target row group size for compacted files, since a row group cannot be split across read tasks.
ROW_GROUP_BYTES = 8 * 2**20

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class MissingTable(LookupError):
    """Raised when a job requires a table that has not been written yet."""


class Warehouse:
    """Manages tables named `layer.table`, exposed in SQL as `<prefix>_<layer>.<table>`.

    Every write creates a new version folder and then points the catalog at it. As a result, a
    table can be overwritten from its own rows, an interrupted write leaves the previous version
    readable, and a new session finds the tables even without a persistent metastore. Folders from
    earlier runs are never deleted; see `superseded`.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "epiloom"):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = _validate_identifier(prefix)
        self._appended: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at `root`, or a temporary one on shared storage if `root` is unset."""
        if root:
            return cls(spark, root)
        return cls(
            spark, new_temp_path(spark, "warehouse"), f"epiloom_{uuid.uuid4().hex[:12]}"
        )

    def sql_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        layer, table = _split_table_name(name)
        return f"{self.prefix}_{layer}.{table}"

    def create_namespace(self, layer: str) -> None:
        """Create the catalog database for a layer if it does not exist."""
        database = f"{self.prefix}_{_validate_identifier(layer)}"
        location = to_sql_literal(f"{self.root}/{layer}")
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

    def versions(self, name: str) -> VersionStore:
        """Return the version store of a table or fitted model."""
        return VersionStore(self.spark, "/".join((self.root, *_split_table_name(name))))

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.versions(name).current() is not None

    def table_names(self) -> list[str]:
        """List all committed tables under the root."""
        names = (
            f"{layer}.{table}"
            for layer in filter(
                _IDENTIFIER_PATTERN.fullmatch, Folder(self.spark, self.root).names()
            )
            for table in Folder(self.spark, f"{self.root}/{layer}").names()
            if _IDENTIFIER_PATTERN.fullmatch(table)
        )
        return [
            name for name in names if "schema" in (self.versions(name).current() or ())
        ]

    def attach(self, name: str) -> str:
        """Register the table's current version in the catalog and return its SQL name."""
        table = self.sql_name(name)
        marker = self._current(name)
        self.create_namespace(_split_table_name(name)[0])
        sync_external_table(self.spark, table, self.versions(name), marker)
        return table

    def attach_all(self, names: Iterable[str]) -> None:
        """Register several tables in the catalog concurrently."""
        run_concurrently(
            self.spark, *(partial(self.attach, name) for name in set(names))
        )

    def folder(self, name: str) -> str:
        """Return the folder with the current Parquet files of an unpartitioned table."""
        return self.versions(name).folder(self._current(name)["name"])

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.table(self.attach(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Create the table, or overwrite its data and schema, and return the stored table.

        With `gather`, rows are rebalanced by the partition column to reduce the file count.
        Otherwise there is no shuffle, and each task writes a file per partition it has rows for.
        """
        version = self._write(name, df, partition_by, gather)
        self._publish(name, version, df.schema, partition_by)
        return self.spark.table(self.sql_name(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and return the stored tables."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        extra_partitions: Iterable[object] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the partitions in `df`, drop any other `extra_partitions`; return the table."""
        version = self._write(name, df, partition_by, gather)
        self._publish(
            name,
            version,
            df.schema,
            partition_by,
            keep_others=True,
            dropped=extra_partitions,
        )
        return self.spark.table(self.sql_name(name))

    def insert(self, name: str, df: DataFrame) -> None:
        """Append to an unpartitioned table in place. An interruption may leave a partial write."""
        df.select(*self.table(name).columns).write.parquet(
            self.folder(name), mode="append"
        )
        self.spark.catalog.refreshTable(self.sql_name(name))

    def append(self, name: str, df: DataFrame, load_no: int) -> DataFrame:
        """Append `df` as one numbered load and return only that load's stored rows.

        Writing the same load number again overwrites its partition, so retries are idempotent.
        """
        versions = self.versions(name)
        version = versions.next_name()
        folder = f"{versions.folder(version)}/{LOAD_NO}={load_no}"
        df.write.parquet(folder)
        self._appended.add(versions.folder(version))
        schema = StructType([*df.schema, StructField(LOAD_NO, BIGINT)])
        self._publish(name, version, schema, LOAD_NO, keep_others=True)
        return self.spark.read.schema(df.schema).parquet(folder)

    def grows_by_appends(self, name: str) -> bool:
        """Return whether the table is partitioned by load number."""
        return self._current(name)["partition_by"] == LOAD_NO

    def file_sizes(self, name: str) -> dict[int, list[int]]:
        """Return the size in bytes of each data file of an appended table, by load number."""
        versions = self.versions(name)
        loads = self._current(name)["partitions"]
        paths = {
            int(load_no): f"{versions.folder(version)}/{LOAD_NO}={load_no}"
            for load_no, version in loads.items()
        }
        return {
            load_no: Folder(self.spark, path).file_sizes(".parquet")
            for load_no, path in paths.items()
        }

    def merge_loads(self, name: str, load_nos: Sequence[int], files: int) -> None:
        """Compact several loads into at most `files` files, under the lowest load number.

        The new files are committed only after their row count is verified. Replaced folders that
        this instance appended are then deleted; older ones are left for the retention policy.
        """
        versions = self.versions(name)
        load_versions = self._current(name)["partitions"]
        df = self.table(name).filter(col(LOAD_NO).isin(*load_nos))
        version = versions.next_name()
        folder = f"{versions.folder(version)}/{LOAD_NO}={min(load_nos)}"
        compacted_df = df.drop(LOAD_NO).coalesce(files)
        compacted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        if self.spark.read.parquet(folder).count() != df.count():
            raise RuntimeError(
                f"{folder} does not hold all rows of {name}, which stays as it was"
            )
        self._publish(
            name, version, df.schema, LOAD_NO, keep_others=True, dropped=load_nos
        )
        for old_version in (load_versions[str(load_no)] for load_no in load_nos):
            if versions.folder(old_version) in self._appended:
                Folder(self.spark, versions.path).remove(old_version)

    def next_load_no(self, name: str) -> int:
        """Return the next load number, or 0 if the table does not exist."""
        loads = (self.versions(name).current() or {}).get("partitions", ())
        return max(map(int, loads), default=-1) + 1

    def loads_before(self, name: str, load_no: int) -> DataFrame:
        """Read loads before `load_no`. The filter also makes Spark look up their actual size."""
        return self.table(name).filter(col(LOAD_NO) < load_no)

    def update(
        self, name: str, column: str, *changes: tuple[Column, Column]
    ) -> DataFrame:
        """Apply `(condition, value)` changes to one column, in order, in a single rewrite.

        A row keeps its value where a condition is false or null.
        """
        df = self.table(name)
        data_type = df.schema[column].dataType
        for condition, value in changes:
            updated_value = when(condition, value.cast(data_type)).otherwise(
                col(column)
            )
            df = df.withColumn(column, updated_value)
        return self.replace(name, df, self._current(name)["partition_by"])

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view, which stores no data and reflects its base tables."""
        self.create_namespace(_split_table_name(name)[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.spark.table(self.sql_name(name))

    def superseded(self, name: str) -> list[str]:
        """List the table's unreferenced version folders, for a retention policy to expire."""
        versions = self.versions(name)
        marker = self._current(name)
        old_versions = versions.older_than(marker["name"])
        return [
            versions.folder(v)
            for v in old_versions
            if v not in marker["partitions"].values()
        ]

    def _current(self, name: str) -> CommitMarker:
        marker = self.versions(name).current()
        if marker is None:
            raise MissingTable(f"{name} has not been written under {self.root}")
        return marker

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, gather: bool
    ) -> str:
        versions = self.versions(name)
        version = versions.next_name()
        if partition_by and gather:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            df = df.hint("rebalance", partition_by)
        # Superseded versions stay on disk, so use zstd to save space unless a codec is configured.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        with default_settings(
            self.spark, _CONCURRENT_WRITERS_CONF if partition_by else {}
        ):
            df.write.parquet(
                versions.folder(version), partitionBy=partition_by, compression=codec
            )
        return version

    def _publish(
        self,
        name: str,
        version: str,
        schema: StructType,
        partition_by: str | None,
        keep_others: bool = False,
        dropped: Iterable[object] = (),
    ) -> None:
        """Commit a written version. Its marker maps each partition to the version storing it."""
        versions = self.versions(name)
        schema, partitions = schema.toNullable(), {}
        if keep_others and (previous := versions.current()):
            stored_schema = StructType.fromJson(previous["schema"])
            if (_get_column_types(stored_schema), previous["partition_by"]) != (
                _get_column_types(schema),
                partition_by,
            ):
                raise SchemaMismatchError(
                    f"{name} is stored with other columns or partitions"
                )
            schema = stored_schema
            partitions = previous["partitions"]
        for value in dropped:
            partitions.pop(str(value), None)
        if partition_by:
            entries = Folder(self.spark, versions.folder(version)).names()
            partitions |= {
                entry.split("=", 1)[1]: version for entry in entries if "=" in entry
            }
        versions.publish(
            version,
            schema=schema.jsonValue(),
            partition_by=partition_by,
            partitions=partitions,
        )
        self.attach(name)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance rows after a selective filter to avoid writing one small file per task."""
    return df.hint("rebalance")


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _split_table_name(name: str) -> tuple[str, str]:
    layer, _, table = name.partition(".")
    return _validate_identifier(layer), _validate_identifier(table)


def _validate_identifier(identifier: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(identifier):
        raise ValueError(
            f"{identifier!r} is not a lower-case name; tables are named layer.table"
        )
    return identifier
