"""Test CSV ingestion. All input files, including their malformed lines, are synthetic."""

import gzip
import os
import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from epiloom.plans import compaction, ingest, models
from epiloom.plans.ingest import MOBILITY_STAGING
from epiloom.sources.csv_files import read_csv_lines
from epiloom.sources.schemas import SchemaMismatchError
from tests.comparing import (
    assert_matches_expected_sql,
    bag,
    get_physical_plan,
    collect_tuples,
)
from tests.conftest import SimulatedJobFailure
from tests.feeds import HEADER, day

VALID_LINE = 'NA,Norland,"a, ""b""",,2020-03-02,1,2,3,4,5,'


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "feeds + more" / "mobility_csv"
    input_dir.mkdir(parents=True)
    return input_dir


def make_line_reader(spark, input_dir):
    return partial(read_csv_lines, spark, str(input_dir))


def test_line_numbering_handles_splits_line_endings_and_compression(
    spark, settings, inbox
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)]
    (inbox / "may").mkdir()
    (inbox / "may" / "é 100%+.csv").write_bytes("\r\n".join(lines).encode())
    (inbox / "plain.csv").write_text("\n".join(lines) + "\n")
    (inbox / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    def build_expected_lines(*file_names):
        return Counter(
            (name, *line) for name in file_names for line in enumerate(lines, start=1)
        )

    all_files_df = read_csv_lines(spark, str(inbox)).drop("delivered_at", "file_bytes")
    assert bag(all_files_df) == build_expected_lines(
        "may/é 100%+.csv", "plain.csv", "packed.csv.gz"
    )
    single_file_df = read_csv_lines(spark, str(inbox / "plain.csv")).drop(
        "delivered_at", "file_bytes"
    )
    assert bag(single_file_df) == build_expected_lines("plain.csv")


def test_every_line_after_header_is_staged_or_quarantined(spark, warehouse, inbox):
    (inbox / "a.csv").write_text(
        "\n".join([HEADER, VALID_LINE, "", 'x"y', HEADER, VALID_LINE])
    )
    report = ingest.load_new_files(
        warehouse, MOBILITY_STAGING, make_line_reader(spark, inbox)
    )

    record = ("NA", "Norland", 'a, "b"', None, day(1), 1, 2, 3, 4, 5, None)
    assert collect_tuples(ingest.staged_rows(warehouse, MOBILITY_STAGING)) == [
        record,
        record,
    ]
    assert sorted(row[:3] for row in report.previews[MOBILITY_STAGING.quarantine]) == [
        ("a.csv", 3, "wrong_field_count"),
        ("a.csv", 4, "malformed"),
        ("a.csv", 5, "repeated_header"),
    ]
    assert report.row_counts == {
        MOBILITY_STAGING.table: 2,
        MOBILITY_STAGING.quarantine: 3,
    }


def test_file_is_loaded_exactly_once_across_failures_and_reruns(
    spark, warehouse, inbox, stop_before_publishing
):
    def load():
        return ingest.mobility_csv_ingest(
            spark, str(inbox.parent), warehouse.root
        ).count()

    (inbox / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\nbad\n")
    assert load() == 1
    (inbox / "b.csv").write_text(f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\nbad\n")
    stop_before_publishing(MOBILITY_STAGING.load_log)
    with pytest.raises(SimulatedJobFailure):
        load()
    assert load() == load() == 3
    assert warehouse.table(MOBILITY_STAGING.quarantine).count() == 2


def test_ingest_skips_loaded_files_and_loads_backdated_new_files(
    spark, warehouse, inbox
):
    def write_and_load(name, content, mtime):
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (mtime, mtime))
        return ingest.mobility_csv_ingest(
            spark, str(inbox.parent), warehouse.root
        ).count()

    content = f"{HEADER}\n{VALID_LINE}\n".encode()
    assert write_and_load("a.csv.gz", gzip.compress(content), 1000) == 1
    assert write_and_load("a.csv.gz", b"?" * len(gzip.compress(content)), 1000) == 1
    assert write_and_load("b.csv", content, 3000) == 2
    assert write_and_load("c.csv", content, 2000) == 3


def test_schema_is_inferred_from_all_files_and_enforced_on_later_loads(
    spark, warehouse, inbox
):
    header = "id,share,day,note,un.used"
    (inbox / "a.csv").write_text(f"{header}\n5000000000,1,2020-03-01,7,\n")
    (inbox / "b.csv").write_text(f"{header}\n,0.5,,NA,\n")
    loaded_df = ingest.load_csv(
        warehouse, "staging.any", make_line_reader(spark, inbox)
    )
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert set(collect_tuples(loaded_df)) == {
        (5 * 10**9, 1, day(0), "7", None),
        (None, 0.5, None, "NA", None),
    }

    (inbox / "c.csv").write_text(f"{header}\nseven,1,,,\n7,1,,,\n")
    assert (
        ingest.load_csv(
            warehouse, "staging.any", make_line_reader(spark, inbox)
        ).count()
        == 3
    )


@pytest.mark.parametrize("headers", [["a,b", "a,c"], ["a,A"], ["a,"], ['a"']])
def test_schema_inference_rejects_conflicting_or_invalid_headers(
    spark, warehouse, inbox, headers
):
    for index, header in enumerate(headers):
        (inbox / f"{index}.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(SchemaMismatchError):
        ingest.load_csv(warehouse, "staging.any", make_line_reader(spark, inbox))


def test_schema_inference_tolerates_invalid_lines(spark, sample_dir):
    loaded_df = ingest.detected_csv_ingest(spark, sample_dir)
    assert [dtype for _, dtype in loaded_df.dtypes] == ["string"] * 4 + ["date"] + [
        "bigint"
    ] * 6
    assert_matches_expected_sql(ingest.mobility_csv_ingest, loaded_df, sample_dir)


def test_later_loads_map_columns_by_file_header(spark, warehouse, inbox):
    def load():
        return sorted(
            collect_tuples(
                ingest.load_csv(
                    warehouse, "staging.any", make_line_reader(spark, inbox)
                )
            )
        )

    assert load() == [] and not warehouse.exists("staging.any")
    (inbox / "a.csv").write_text("cases,deaths\n10,1\ncases,deaths\n")
    assert load() == [(10, 1)]
    (inbox / "b.csv").write_text("deaths,cases\n2,20\ndeaths,cases\n")
    (inbox / "c.csv").write_text("cases,tests\n30,300\n")
    assert load() == [(10, 1), (20, 2)]
    assert sorted(
        row[:3] for row in warehouse.table("staging.any_quarantine").collect()
    ) == [
        ("a.csv", 3, "repeated_header"),
        ("b.csv", 3, "repeated_header"),
        ("c.csv", 2, "wrong_header"),
    ]


def test_quoted_line_breaks_do_not_split_records(spark, settings, inbox):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records = ["x"] * 998
    records += [
        '1,"a\r\n\n""b"",\nc",2',
        '"a\rb"',
        'stray,"quote',
        "y",
        '"d\ne"',
        '"end',
    ]
    (inbox / "a.csv").write_bytes("\n".join(records).encode())
    lines = read_csv_lines(spark, str(inbox)).orderBy("line_no").collect()
    assert [line.line_text for line in lines] == records
    assert [line.line_no for line in lines[-6:]] == [999, 1003, 1004, 1005, 1006, 1008]


def test_republished_file_supersedes_previous_version(spark, warehouse, inbox):
    def write_and_load_facts(mtime, *lines):
        (inbox / "a.csv").write_text("\n".join([HEADER, *lines]))
        os.utime(inbox / "a.csv", (mtime, mtime))
        facts_df = models.mobility_load_and_model(
            spark, str(inbox.parent), warehouse.root
        )
        return [row.parks for row in facts_df.collect()]

    assert write_and_load_facts(1000, VALID_LINE) == [3]
    assert write_and_load_facts(2000, VALID_LINE.replace(",3,", ",4,")) == [4]
    assert write_and_load_facts(2000, "bad") == []
    staged_df = ingest.read_versioned_rows(warehouse, MOBILITY_STAGING)
    assert sorted(row[:3] for row in staged_df.collect()) == [
        ("a.csv", 1, False),
        ("a.csv", 2, False),
    ]
    rejected_df = ingest.rejected_lines(warehouse, MOBILITY_STAGING)
    assert collect_tuples(rejected_df) == [("a.csv", 2, "wrong_field_count", "bad", 3)]


def test_compaction_preserves_rows_across_failure_and_later_loads(
    spark, warehouse, inbox, stop_before_publishing
):
    def write_daily_file(day_number):
        (inbox / f"{day_number}.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
        os.utime(inbox / f"{day_number}.csv", (86_400 * day_number,) * 2)

    write_daily_file(1)
    write_daily_file(2)
    compaction.load_day_by_day(
        warehouse, MOBILITY_STAGING, make_line_reader(spark, inbox)
    )
    files_before = warehouse.table(MOBILITY_STAGING.table).inputFiles()
    rows_before = bag(ingest.read_versioned_rows(warehouse, MOBILITY_STAGING))
    stop_before_publishing(MOBILITY_STAGING.table)
    with pytest.raises(SimulatedJobFailure):
        compaction.compact(warehouse, MOBILITY_STAGING)
    assert compaction.compact(warehouse, MOBILITY_STAGING) == (2, 1)
    assert bag(ingest.read_versioned_rows(warehouse, MOBILITY_STAGING)) == rows_before
    assert not any(os.path.exists(file.removeprefix("file:")) for file in files_before)

    write_daily_file(3)
    summary_df = compaction.staging_compaction(spark, str(inbox.parent), warehouse.root)
    assert collect_tuples(summary_df) == [(day(1), 3, 1, 15, 2, 1)]


def test_compacted_file_has_multiple_row_groups_for_parallel_reads(spark, warehouse):
    for load_no in range(2):
        df = spark.range(800_000).selectExpr(f"xxhash64(id, {load_no}) AS value")
        warehouse.append("layer.t", df, load_no)
    warehouse.merge_loads("layer.t", [0, 1], files=1)
    (file,) = warehouse.table("layer.t").inputFiles()
    footer = pq.read_metadata(file.removeprefix("file:"))
    assert footer.num_rows == 1_600_000 and footer.num_row_groups > 1


def test_compaction_summary_sizes_shuffle_by_rows_per_task(spark, inbox, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 10)
    lines = [VALID_LINE] * 40 + [VALID_LINE.replace(",3,", ",,")] * 5
    (inbox / "a.csv").write_text("\n".join([HEADER, *lines]))
    summary_df = compaction.staging_compaction(spark, str(inbox.parent))
    *_, first_shuffle_partitions = re.findall(
        r"Exchange hashpartitioning\(.*, ([0-9]+)\),", get_physical_plan(summary_df)
    )
    assert first_shuffle_partitions == "5"
    assert [row[:4] for row in summary_df.collect()] == [(day(1), 45, 2, 220)]
