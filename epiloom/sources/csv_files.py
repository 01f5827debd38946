"""Read a directory of CSV files as line-numbered records, regardless of file size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)

from epiloom.functions.csv_fields import (
    ends_inside_quotes,
    has_odd_quotes,
    split_record,
)
from epiloom.operators.reuse import materialize
from epiloom.sources.files import Folder

# A file redelivered with a different modification time or size is a new version.
FILE_VERSION_COLUMNS = ["file_name", "delivered_at", "file_bytes"]

# A quote left open for more lines than this is treated as unmatched, and its line is not merged.
MAX_LINES_PER_RECORD = 1000

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_PART_FILE_PATTERN = r"/file_name=([^/]+)/[^/]+$"


def read_csv_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read a CSV file, or a directory recursively, excluding the file versions in `skip`."""
    if skip is None:
        return read_delivered_files(spark, path)
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    versions_df = listing_df.select(*_publication_columns(spark, path))
    return read_delivered_files(
        spark,
        path,
        materialize(versions_df.join(skip, FILE_VERSION_COLUMNS, "left_anti")),
    )


def read_csv_parts(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Like `read_csv_lines`, but treat the part files under `file_name=<name>` as one logical file.

    Spark's text writer creates these partition directories. Line numbers continue across parts, and
    the logical file has their total size and latest modification time.
    """
    file_name, modified_at, file_size = _publication_columns(spark, path)
    partition_value = regexp_extract(
        _url_decode_path(col("_metadata.file_path")), _PART_FILE_PATTERN, 1
    )
    file_name = coalesce(
        nullif(_url_decode_path(partition_value), lit("")), file_name
    ).alias("file_name")
    parts_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = (
        parts_df.select(file_name, modified_at, file_size)
        .groupBy("file_name")
        .agg(F.max("delivered_at"), F.sum("file_bytes"), F.min("delivered_at"))
        .toDF(*FILE_VERSION_COLUMNS, "begun_at")
    )
    files_df = materialize(
        files_df
        if skip is None
        else files_df.join(skip, FILE_VERSION_COLUMNS, "left_anti")
    )
    part_number = (
        regexp_extract("_metadata.file_name", "[0-9]+", 0)
        .try_cast("long")
        .alias("number")
    )
    split_key = struct(part_number, "_metadata.file_name", "_metadata.file_block_start")
    lines_df = _read_text_modified_since(
        spark, path, files_df.select("begun_at")
    ).select(file_name, *_line_position_columns(split_key))
    return _assemble_records(lines_df.join(files_df.drop("begun_at"), "file_name"))


def stream_file_metadata(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """Stream metadata for files arriving under a directory, without reading their content."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    listing_df = spark.readStream.load(path, "binaryFile", _LISTING_SCHEMA, **options)
    return listing_df.select(*_publication_columns(spark, path))


def read_delivered_files(
    spark: SparkSession, path: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Read the records of all files, or only those listed in `files_df`.

    Returns `FILE_VERSION_COLUMNS`, `line_no` and `line_text`. `file_name` is the path relative to
    the directory, and `delivered_at` is the file's modification time. A record with line breaks in
    quoted fields becomes one row, numbered by its first line.
    """
    text_df = _read_text_modified_since(
        spark, path, None if files_df is None else files_df.select("delivered_at")
    )
    split_key = col("_metadata.file_block_start")
    lines_df = text_df.select(
        *_publication_columns(spark, path), *_line_position_columns(split_key)
    )
    return _assemble_records(
        lines_df
        if files_df is None
        else lines_df.join(files_df, "file_name", "left_semi")
    )


def _read_text_modified_since(
    spark: SparkSession, path: str, timestamps_df: DataFrame | None
) -> DataFrame:
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if timestamps_df is None:
        return text_df
    # Files older than the earliest timestamp are pruned from the listing and never opened.
    cutoff_micros = lit(
        timestamps_df.agg(F.min(unix_micros(timestamps_df[0]))).first()[0]
    ).cast("long")
    return text_df.filter(
        col("_metadata.file_modification_time") >= timestamp_micros(cutoff_micros)
    )


def _line_position_columns(split_key: Column) -> list[Column]:
    position = monotonically_increasing_id().alias("position")
    return [split_key.alias("split"), position, col("value").alias("line_text")]


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    records_df = _merge_multiline_records(_add_line_numbers(lines_df))
    return records_df.withColumn("line_text", _strip_carriage_return(col("line_text")))


def _url_decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _publication_columns(spark: SparkSession, path: str) -> list[Column]:
    full_path = _url_decode_path(col("_metadata.file_path"))
    relative_path = substr(full_path, lit(len(Folder(spark, path).path) + 2))
    file_name = coalesce(nullif(relative_path, lit("")), "_metadata.file_name")
    exprs = (
        file_name,
        col("_metadata.file_modification_time"),
        col("_metadata.file_size"),
    )
    return [expr.alias(column) for expr, column in zip(exprs, FILE_VERSION_COLUMNS)]


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each line by its position in its split plus the lines in the file's earlier splits."""
    # Materialize so that both passes below see the same splits and positions.
    lines_df = materialize(lines_df)
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - splits_df.last_position).alias("by")
    )
    line_no = (col("position") + col("by")).alias("line_no")
    joined_df = lines_df.join(materialize(offsets_df), ["file_name", "split"])
    return joined_df.select(*FILE_VERSION_COLUMNS, line_no, "line_text")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines from an unclosed quote through the next line that can close it.

    Lines are merged only if they form a valid record, so a stray quote cannot corrupt other lines.
    """
    line_text = col("line_text")
    line_key = ["file_name", "line_no"]
    odd_quotes_df = lines_df.filter(has_odd_quotes(line_text)).select(
        *line_key, ends_inside_quotes(line_text).alias("opens")
    )
    if odd_quotes_df.filter("opens").isEmpty():
        return lines_df
    # Partition the window by overlapping chunks so that no file has to fit in a single task.
    chunk_id = floor(col("line_no") / MAX_LINES_PER_RECORD)
    chunk_window = Window.partitionBy("file_name", "stretch").orderBy("line_no")
    within_limit = col("last") - col("line_no") < MAX_LINES_PER_RECORD
    spans_df = (
        odd_quotes_df.withColumn("stretch", explode(array(chunk_id, chunk_id - 1)))
        .withColumns(
            {"first": col("line_no"), "last": lead("line_no").over(chunk_window)}
        )
        .filter(col("opens") & within_limit & (col("stretch") == chunk_id))
    )
    exploded_line_no = explode(sequence("first", "last")).alias("line_no")
    sorted_lines = sort_array(collect_list(struct("line_no", line_text)))["line_text"]
    valid_df = materialize(
        lines_df.join(
            materialize(
                spans_df.select("file_name", "first", "last", exploded_line_no)
            ),
            line_key,
        )
        .groupBy(*FILE_VERSION_COLUMNS, "first", "last")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .filter(split_record(_strip_carriage_return(line_text)).isNotNull())
    )
    closing_lines_df = valid_df.select("file_name", col("last").alias("first"))
    multiline_df = materialize(
        valid_df.join(closing_lines_df, ["file_name", "first"], "left_anti")
    )
    single_line_df = lines_df.join(
        multiline_df.select("file_name", exploded_line_no), line_key, "left_anti"
    )
    return single_line_df.unionByName(
        multiline_df.withColumnRenamed("first", "line_no").drop("last")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
