"""Write web pages to WARC archives with a merged capture index, and read them back.

Each task sorts its pages by URL key and timestamp and writes its own archives, so every archive
produces a sorted run of captures. Payloads are deduplicated: each is stored once, and duplicates
become revisit records. An archive is renamed to its final path only when complete, and readers go
through the index, which lists only archives from successful tasks. Tasks can therefore fail and be
retried safely at any time.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    timestamp_add,
    to_json,
    translate,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epiloom.llm.capture_index import CAPTURES_PER_RANGE, merge_runs, url_key
from epiloom.llm.tasks import BATCH_BYTES, limit_batch_bytes
from epiloom.llm.warc_records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    format_record,
    parse_record,
)
from epiloom.operators.joins import salted_join
from epiloom.operators.reuse import materialize, working_tables
from epiloom.sources.files import Folder

# Below this size, a payload is smaller than the revisit headers needed to reference it.
MIN_DEDUP_BYTES = 100
ARCHIVE_BYTES = 1 << 30
RECORDS_PER_ARCHIVE = 100_000

_MAX_OPEN_ARCHIVES = 16
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_KEY_FIELDS = {"url_key": pa.string(), "timestamp": pa.string()}
_RUN_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "digest": pa.binary(),
        **_LOCATION_FIELDS,
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        **_KEY_FIELDS,
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    archive_bytes: int = ARCHIVE_BYTES,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a new shared folder and return the index.

    Among pages sharing a payload of at least `MIN_DEDUP_BYTES`, the one with the smallest id becomes
    the response record and the rest become revisits. Null ids sort last, and URL and timestamp break
    ties. Exact duplicate rows each get a record of the same type. Null html defaults to an empty
    payload, a missing URL to `about:blank` and a null timestamp to the Unix epoch. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    limit_batch_bytes(spark)
    folder = Folder(spark, folder).path
    captures = _prepare_captures(pages, captured_at)
    with working_tables(spark):
        revisits = materialize(_find_revisits(captures))
        write_partition = partial(
            _write_runs, folder=folder, archive_bytes=archive_bytes
        )
        runs = materialize(
            captures.join(revisits, col("page.record_id") == col("revisit_id"), "left")
            .select(
                url_key(col("page.url")).alias("url_key"), "page", "payload", "original"
            )
            .sortWithinPartitions("url_key", "page.date", "page.record_id")
            .mapInArrow(write_partition, from_arrow_schema(_RUN_SCHEMA))
        )
        resolved = materialize(_locate_payloads(runs))
        merge_runs(resolved, captures_per_range).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of captures and their archive locations. Its files are ordered by `position`."""
    return spark.read.parquet(f"{folder}/index")


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index rows, each with its full `payload`.

    A revisit's payload is read from its response record. A digest mismatch raises an error.
    """
    folder = Folder(index.sparkSession, folder).path
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = floor(col("offset") / BATCH_BYTES)
    return (
        index.repartition(num_partitions, "archive", offset_bucket)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_fetch_captures, folder=folder), from_arrow_schema(_CAPTURE_SCHEMA)
        )
    )


def _prepare_captures(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Return `payload` and a `page` struct of record fields that sorts by deduplication priority."""
    # Header values cannot contain line breaks, and URLs cannot contain spaces.
    url = replace(regexp_replace("url", r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    epoch_seconds = coalesce(unix_seconds(captured_at.cast("timestamp")), lit(0))
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    normalized = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    fields = ["page_id", "url", "date", "digest"]
    record_hash = md5(to_json(struct(*fields)))
    record_id = regexp_replace(
        record_hash, "^(.{8})(.{4})(.{4})(.{4})", "urn:uuid:$1-$2-$3-$4-"
    )
    page = struct(
        isnull("page_id").alias("last"), *fields, record_id.alias("record_id")
    )
    return normalized.select(page.alias("page"), "payload")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return `(revisit_id, original)` for each record that duplicates an earlier page's payload."""
    eligible = captures.where(length("payload") >= MIN_DEDUP_BYTES)
    digests = materialize(eligible.select("page.digest", "page"))
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    matched = salted_join(digests, originals, ["digest"], by=["page"])
    duplicates = matched.where(col("page") != col("original"))
    return duplicates.select(
        col("page.record_id").alias("revisit_id"), "original"
    ).distinct()


def _locate_payloads(runs: DataFrame) -> DataFrame:
    """Add a `response` column with the location of each revisit's response record."""
    responses, revisits = (
        runs.where(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    locations = responses.groupBy("digest").agg(
        F.min(struct(*_LOCATION_FIELDS)).alias("response")
    )
    resolved_revisits = salted_join(
        revisits, locations, ["digest"], by=list(_LOCATION_FIELDS)
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def _write_runs(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_row in rows:
        fs.create_dir(root)
        temp_path, content_hash, size, run = (
            f"{root}/.draft-{uuid.uuid4().hex}",
            hashlib.sha256(),
            0,
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for row in chain([first_row], rows):
                page = row["page"]
                record = format_record(page, row["payload"], row["original"])
                run.append(
                    {
                        "url_key": row["url_key"],
                        "timestamp": page["date"],
                        "page_id": page["page_id"],
                        "record_type": REVISIT if row["original"] else RESPONSE,
                        "digest": page["digest"],
                        "offset": size,
                        "length": len(record),
                    }
                )
                size += archive.write(record)
                content_hash.update(record)
                if size >= archive_bytes or len(run) >= RECORDS_PER_ARCHIVE:
                    break
        # Name the archive by content hash so a retried task writes the same records to the same path.
        name = f"{content_hash.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"archive": name} for entry in run], _RUN_SCHEMA
        )


def _fetch_captures(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    with closing(_ArchiveReader(folder)) as reader:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            record = reader.record_at(entry)
            response = (
                reader.record_at(entry["response"]) if entry["response"] else record
            )
            if hashlib.sha256(response.payload).digest() != record.digest:
                raise ValueError(
                    f"wrong payload at byte {entry['offset']} of {entry['archive']}"
                )
            buffer.append(entry | record._asdict() | {"payload": response.payload})
            buffered_bytes += entry["length"] + len(response.payload)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _CAPTURE_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CAPTURE_SCHEMA)


class _ArchiveReader:
    """Reads records by location, using an LRU cache of open archive files."""

    def __init__(self, folder: str):
        self._files, self._root = _resolve_file_system(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def record_at(self, location: dict) -> WarcRecord:
        name = location["archive"]
        archive = self._open.pop(name, None) or self._files.open_input_file(
            f"{self._root}/{name}"
        )
        self._open[name] = archive
        if len(self._open) > _MAX_OPEN_ARCHIVES:
            self._open.pop(next(iter(self._open))).close()
        return parse_record(archive.read_at(location["length"], location["offset"]))

    def close(self) -> None:
        for archive in self._open.values():
            archive.close()


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/archives", safe=":/@"))
