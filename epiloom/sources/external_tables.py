"""Sync an external Parquet table in the catalog with a given version of its files."""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from epiloom.sources.versions import CommitMarker, VersionStore

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_sql_literal(value: str) -> str:
    """Quote a value as a Spark SQL string literal, for statements that cannot be parameterized."""
    # Spark substitutes "${name}" before it parses a statement, even inside a literal.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sync_external_table(
    spark: SparkSession, table: str, versions: VersionStore, wanted: CommitMarker
) -> None:
    """Point the catalog table at the `wanted` version, altering it in place where possible.

    The table comment records the registered version and is cleared during an update, so the next
    call detects an interrupted update and recreates the table.
    """
    existing = (
        spark.catalog.getTable(table) if spark.catalog.tableExists(table) else None
    )
    folder, _, version = (existing and existing.description or "").rpartition("/")
    if (folder, version) == (versions.path, wanted["name"]):
        return
    registered_marker = versions.marker(version) if folder == versions.path else None
    location = to_sql_literal(versions.folder(wanted["name"]))
    if registered_marker and _can_alter(registered_marker, wanted):
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '')")
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        _move_partitions(
            spark, table, versions, registered_marker["partitions"], wanted
        )
    else:
        if existing:
            _drop_table(spark, table, existing)
        _create_table(spark, table, wanted, location)
        _move_partitions(spark, table, versions, {}, wanted)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = {location})")


def _drop_table(spark: SparkSession, table: str, existing: Table) -> None:
    if existing.tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table, so dropping it could delete its files"
        )
    spark.sql(f"DROP TABLE {table}")


def _can_alter(shown: CommitMarker, wanted: CommitMarker) -> bool:
    same_layout = all(shown[key] == wanted[key] for key in ("schema", "partition_by"))
    return same_layout and shown["partitions"].keys() <= wanted["partitions"].keys()


def _create_table(
    spark: SparkSession, table: str, wanted: CommitMarker, location: str
) -> None:
    columns = StructType.fromJson(wanted["schema"]).toDDL()
    partitioning = (
        f"PARTITIONED BY (`{wanted['partition_by']}`)" if wanted["partition_by"] else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet {partitioning} LOCATION {location}"
    )


def _move_partitions(
    spark: SparkSession,
    table: str,
    versions: VersionStore,
    shown: dict[str, str],
    wanted: CommitMarker,
) -> None:
    column, add_clauses = wanted["partition_by"], []
    for value, version in wanted["partitions"].items():
        literal = "NULL" if value == _NULL_PARTITION else to_sql_literal(unquote(value))
        partition_spec = f"PARTITION (`{column}` = {literal})"
        location = to_sql_literal(f"{versions.folder(version)}/{column}={value}")
        if value not in shown:
            add_clauses.append(f"{partition_spec} LOCATION {location}")
        elif shown[value] != version:
            spark.sql(f"ALTER TABLE {table} {partition_spec} SET LOCATION {location}")
    if add_clauses:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
