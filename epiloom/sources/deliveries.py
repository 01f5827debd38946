"""Read delivered CSV files as lines, parse them into typed records and infer column types.

Deliveries come as a folder of CSV files or as a Parquet archive with one row per line. Both are
read into the `CSV_LINES` schema, so no downstream task needs to load a whole file.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from epiloom.functions.csv_fields import infer_field_type, split_record, cast_field
from epiloom.operators.reuse import materialize
from epiloom.sources.csv_files import (
    read_csv_lines,
    read_delivered_files,
    stream_file_metadata,
)
from epiloom.sources.feeds import MICRO_BATCH_BYTES, read_feed, stream_feed
from epiloom.sources.files import Folder
from epiloom.sources.schemas import CSV_LINES, SchemaMismatchError, build_schema

# Parse statuses of a line. All but the first two are rejection reasons.
HEADER, ACCEPTED = "header", "accepted"
MALFORMED = "malformed"
WRONG_FIELD_COUNT = "wrong_field_count"
WRONG_TYPE = "wrong_type"
REPEATED_HEADER = "repeated_header"
WRONG_HEADER = "wrong_header"

# Schema inference rejects files with more columns than this as too wide to be a usable table.
MAX_COLUMNS = 10_000

# Takes an optional log of deliveries to skip and returns the lines of all other deliveries.
LineReader = Callable[[DataFrame | None], DataFrame]


def create_delivery_reader(spark: SparkSession, data_dir: str) -> LineReader:
    """Return a reader for the `mobility_csv` folder, falling back to the validated archive."""
    if Folder(spark, data_dir).has_folder("mobility_csv"):
        return partial(read_csv_lines, spark, f"{data_dir}/mobility_csv")
    archive_df = read_feed(spark, data_dir, "mobility_csv")
    return partial(_filter_archived_lines, archive_df.select(*CSV_LINES.names))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the mobility deliveries."""
    return create_delivery_reader(spark, data_dir)(None)


def stream_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of deliveries and a function that reads the lines of a micro-batch."""
    if not Folder(spark, data_dir).has_folder("mobility_csv"):
        return stream_feed(spark, data_dir, "mobility_csv"), lambda lines: lines
    path = f"{data_dir}/mobility_csv"
    files_df = stream_file_metadata(spark, path, MICRO_BATCH_BYTES)
    return files_df, lambda batch_df: read_delivered_files(
        spark, path, materialize(batch_df)
    )


def _filter_archived_lines(lines: DataFrame, skip: DataFrame | None) -> DataFrame:
    if skip is None:
        return lines
    files_df = lines.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    new_files_df = materialize(files_df.join(skip, files_df.columns, "left_anti"))
    return lines.join(new_files_df, "file_name", "left_semi")


def parse_lines(
    lines: DataFrame, schema: StructType, by_header: bool = False
) -> DataFrame:
    """Add a `status` and a `record` struct to each line. Only accepted lines have a valid record.

    A line is accepted if it is an RFC 4180 record with one field per column of the schema, each
    empty (read as null) or a value of the column's type. With `by_header`, fields are mapped to
    columns by the file's header, which must list the schema's columns in any order.
    """
    fields = col("fields")
    column_names = lit(schema.names)
    typed_fields = [
        cast_field(get(fields, index), column.dataType.simpleString()).alias(
            column.name
        )
        for index, column in enumerate(schema)
    ]
    type_checks = [
        (get(fields, index) == "") | col("record")[name].isNotNull()
        for index, name in enumerate(schema.names)
    ]
    status = (
        when(col("line_no") == 1, HEADER)
        .when(col("positions").isNull() if by_header else lit(False), WRONG_HEADER)
        .when(fields.isNull(), MALFORMED)
        .when(size(fields) != len(schema), WRONG_FIELD_COUNT)
        .when(fields == column_names, REPEATED_HEADER)
        .when(reduce(and_, type_checks), ACCEPTED)
        .otherwise(WRONG_TYPE)
    )
    split_df = _with_column_evaluated_once(
        lines, "fields", split_record(col("line_text"))
    )
    if by_header:
        split_df = _reorder_fields(column_names, split_df)
    typed_df = _with_column_evaluated_once(split_df, "record", struct(*typed_fields))
    return typed_df.select(*lines.columns, status.alias("status"), "record")


def _reorder_fields(names: Column, df: DataFrame) -> DataFrame:
    """Reorder each line's `fields` to match `names`, using their `positions` in the file header."""
    fields = col("fields")
    headers_df = df.filter(
        (col("line_no") == 1) & (sort_array(fields) == sort_array(names))
    )
    positions = transform(names, lambda name: array_position(fields, name).cast("int"))
    positions_df = materialize(
        headers_df.select("file_name", positions.alias("positions"))
    )
    reordered = transform("positions", lambda position: element_at(fields, position))
    return df.join(positions_df, "file_name", "left").withColumn(
        "fields", when(size(fields) == size(names), reordered).otherwise(fields)
    )


def is_accepted() -> Column:
    """Return a predicate for parsed lines that contain a valid record."""
    return col("status") == ACCEPTED


def is_rejected() -> Column:
    """Return a predicate for parsed lines that are neither a valid record nor the file header."""
    return ~col("status").isin(HEADER, ACCEPTED)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header column."""
    return (
        _count_inferred_types(lines)
        .groupBy("file_name", "field_no", "column_name")
        .agg(
            _narrowest_common_type().alias("detected_type"),
            zeroifnull(F.sum("count")).alias("filled_values"),
        )
    )


def infer_schema(lines: DataFrame, tolerance: float = 0.0) -> StructType:
    """Infer one schema for files with the same column names, in the first file's column order.

    Each column gets the narrowest type that fits all but a `tolerance` fraction of its values.
    Values in repeated header lines are ignored.
    """
    columns = (
        _count_inferred_types(lines, skip_names=True)
        .groupBy("column_name")
        .agg(
            _narrowest_common_type(tolerance).alias("type_name"),
            count_distinct("file_name", "field_no").alias("uses"),
            F.min(struct("file_name", "field_no")).alias("first_use"),
        )
        .orderBy("first_use")
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise SchemaMismatchError(
            f"the files must have a header of 1 to {MAX_COLUMNS} columns"
        )
    names = {column.column_name.lower() for column in columns} - {""}
    occurrences = {(column.uses, column.first_use.file_name) for column in columns}
    if (
        len(occurrences) > 1
        or not len(columns) == len(names) == columns[-1].first_use.field_no
    ):
        raise SchemaMismatchError(
            "the files must share one set of distinct column names"
        )
    return build_schema(
        **{column.column_name: DataType.fromDDL(column.type_name) for column in columns}
    )


def _count_inferred_types(lines: DataFrame, skip_names: bool = False) -> DataFrame:
    """Count the values of each `detected_type`, per file and header column.

    Values are aggregated by file, field count and position before the join with the headers, so
    the raw lines are never shuffled.
    """
    is_header = col("line_no") == 1
    records_df = lines.filter(~is_header)
    if skip_names:
        headers_df = materialize(lines.filter(is_header).select("line_text").distinct())
        records_df = records_df.join(headers_df, "line_text", "left_anti")

    def explode_fields(df: DataFrame) -> DataFrame:
        return _with_column_evaluated_once(
            df, "fields", split_record(col("line_text"))
        ).select(
            "file_name",
            size("fields").alias("width"),
            posexplode("fields").alias("position", "field"),
        )

    keys = ["file_name", "width", "position"]
    field = col("field")
    values_df = explode_fields(records_df).filter(field != "")
    counts_df = values_df.groupBy(
        *keys, infer_field_type(field).alias("detected_type")
    ).count()
    joined_df = explode_fields(lines.filter(is_header)).join(counts_df, keys, "left")
    return joined_df.withColumns(
        {"field_no": col("position") + 1, "column_name": field}
    )


def _narrowest_common_type(tolerance: float = 0.0) -> Column:
    """Aggregate to the narrowest type that fits all but a `tolerance` fraction of the values."""

    def is_within_tolerance(*types: str) -> Column:
        mismatches = F.sum(
            when(col("detected_type").isin(*types), 0).otherwise(col("count"))
        )
        return mismatches <= tolerance * F.sum("count")

    return (
        when(is_within_tolerance("bigint"), "bigint")
        .when(is_within_tolerance("bigint", "double"), "double")
        .when(is_within_tolerance("date"), "date")
        .otherwise("string")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    # The optimizer inlines a projected expression into every filter that references it, but it
    # never inlines a generator.
    return df.withColumn(name, explode(array(expr)))
