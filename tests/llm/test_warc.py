"""Round-trip tests for WARC archives of synthetic pages."""

import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, timestamp_seconds

from epiloom.llm import queries, warc
from epiloom.llm.capture_index import CAPTURE_ORDER, history, loser_tree_merge, url_key
from tests.comparing import bag, collect_tuples
from tests.llm.brute_force import sha256
from tests.llm.corpus import generate_text, read_rows, make_arrow_table

PAGES_SCHEMA = pa.schema(
    {"page_id": "int64", "url": "string", "html": "string", "at": "int64"}
)
SHARED, SMALL = "é" * 50, "x" * 99


def archive(spark, rows, folder, **limits):
    pages = spark.createDataFrame(make_arrow_table(rows, PAGES_SCHEMA)).repartition(3)
    pages = pages.withColumns(dict.fromkeys(["payload", "digest", "date"], lit(1)))
    return warc.write_archives(pages, str(folder), timestamp_seconds("at"), **limits)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_loser_tree_rejects_unsorted_run():
    with pytest.raises(ValueError, match="run 1"):
        list(loser_tree_merge([[1, 2], [3, 0]]))


def test_url_key_canonicalizes_equivalent_urls(spark):
    urls = [
        "https://u@WWW.Example.com:443/A/?y=1&x=2#top",
        "example.com/a?x=2&y=1",
        "ftp://a.b:21",
    ]
    keys = spark.range(1).select(*(url_key(lit(url)) for url in urls)).first()
    assert keys == ("com,example)/a?x=2&y=1", "com,example)/a?x=2&y=1", "b,a:21)/")


def test_edge_case_pages_round_trip_with_sorted_index(spark, tmp_path):
    folder = tmp_path / "crawl 100%"
    responses = [
        (3, "http://example.com/hot", SHARED, 500),
        (3, "http://example.com/hot", SHARED, 500),
        *((page_id, f"http://example.org/{page_id}", SMALL, 1) for page_id in (1, 2)),
        (None, None, None, None),
        (4, "http://example.net/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n", 2),
        (4, "", generate_text(50_000, 1), 2),
    ]
    revisits = [
        (n, "https://www.example.com/hot/", SHARED, 200 - n) for n in range(10, 70)
    ]
    revisits.append((None, "http://example.com/other", SHARED, 0))
    index = archive(
        spark, responses + revisits, folder, archive_bytes=3000, captures_per_range=20
    )

    captures = warc.read_captures(index, str(folder))
    actual = captures.select(
        "page_id", col("payload").cast("string"), "record_type", "refers_to"
    )
    assert bag(actual) == Counter(
        [(row[0], row[2] or "", "response", None) for row in responses]
        + [(row[0], SHARED, "revisit", 3) for row in revisits]
    )
    url_history = history(index, "example.com/hot").select("page_id", "timestamp")
    assert [page_id for page_id, _ in collect_tuples(url_history)] == [
        *range(69, 9, -1),
        3,
        3,
    ]
    assert url_history.first().timestamp == "1970-01-01T00:02:11Z"

    partitions = [
        pq.read_table(path).to_pylist()
        for path in sorted(folder.glob("index/*.parquet"))
    ]
    for sort_columns in (CAPTURE_ORDER, ["position"]):
        keys = [
            [entry[column] for column in sort_columns]
            for partition in partitions
            for entry in partition
        ]
        assert keys == sorted(keys)
    assert max(map(len, partitions)) <= 20

    files = list(folder.glob("archives/*"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 6 and content.count(SHARED.encode()) == 2
    # Truncate an archive to simulate corruption.
    files[0].write_bytes(files[0].read_bytes()[:-5])
    with pytest.raises(PythonException):
        captures.collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        warc.read_captures(archive(spark, [], tmp_path), str(tmp_path)).collect() == []
    )


def test_job_reports_size_and_digest_of_every_payload(spark, corpus_dir):
    result = queries.archive_round_trip(spark, corpus_dir)
    assert bag(result.select("page_id", "payload_bytes", "payload_digest")) == Counter(
        (page["page_id"], len(page["html"].encode()), sha256(page["html"]))
        for page in read_rows(corpus_dir, "pages")
    )
