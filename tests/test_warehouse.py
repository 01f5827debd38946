import datetime
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from epiloom.operators.reuse import materialize, working_tables
from epiloom.session import default_settings, run_concurrently, get_shared_folder
from epiloom.sources import external_tables
from epiloom.sources.dumps import read_dump, resolve_dump_path, write_dump
from epiloom.sources.schemas import (
    BIGINT,
    STRING,
    SchemaMismatchError,
    conform_to_schema,
    build_schema,
)
from epiloom.sources.warehouse import MissingTable, Warehouse
from tests.comparing import bag, collect_tuples
from tests.conftest import SimulatedJobFailure


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "value long, part string")


def test_replace_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace("layer.t", pairs(spark, (1, "a"), (2, "b")), partition_by="part")
    warehouse.replace("layer.t", spark.range(1))
    assert collect_tuples(spark.sql("SELECT * FROM spark_catalog.epiloom_layer.t")) == [
        (0,)
    ]


def test_failed_write_preserves_previous_table_version(
    spark, warehouse, stop_before_publishing
):
    warehouse.replace("layer.t", spark.range(2))
    stop_before_publishing("layer.t")
    with pytest.raises(SimulatedJobFailure):
        warehouse.replace("layer.t", spark.range(5))
    assert warehouse.table("layer.t").count() == 2
    assert warehouse.replace("layer.t", spark.range(3)).count() == 3


def test_replace_partitions_overwrites_only_given_partitions(spark, warehouse):
    warehouse.replace(
        "layer.t", pairs(spark, (1, "a/b 'c'"), (2, "d"), (3, None)), "part"
    )
    warehouse.replace_partitions("layer.t", pairs(spark, (4, "d"), (0, None)), "part")
    updates_df = pairs(spark, (5, "d"), (6, "e"), (7, None))
    stored_df = warehouse.replace_partitions("layer.t", updates_df, "part")
    assert sorted(collect_tuples(stored_df)) == [
        (1, "a/b 'c'"),
        (5, "d"),
        (6, "e"),
        (7, None),
    ]
    assert [
        Path(version_dir).name for version_dir in warehouse.superseded("layer.t")
    ] == ["v000002"]


@pytest.mark.parametrize("earlier_loads", [0, 1])
def test_recovers_from_failure_during_catalog_update(
    spark, warehouse, monkeypatch, earlier_loads
):
    def simulate_failure(*_):
        raise SimulatedJobFailure

    for load_no in range(earlier_loads):
        warehouse.append("layer.t", spark.range(2), load_no)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(external_tables, "_move_partitions", simulate_failure)
        warehouse.append("layer.t", spark.range(2), earlier_loads)
    assert warehouse.table("layer.t").count() == 2 * (earlier_loads + 1)


def test_replace_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="shared")
    warehouse.create_namespace("layer")
    spark.range(3).write.saveAsTable("shared_layer.t")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path / "other"), "shared").replace(
            "layer.t", spark.range(1)
        )
    assert spark.table("shared_layer.t").count() == 3


def test_append_is_idempotent_per_load(spark, warehouse):
    for load_no in (0, 1, 1):
        assert warehouse.append("layer.t", spark.range(2), load_no).count() == 2
    assert sorted(collect_tuples(warehouse.table("layer.t"))) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert warehouse.next_load_no("layer.t") == 2
    with pytest.raises(SchemaMismatchError):
        warehouse.append("layer.t", pairs(spark, (1, "a")), 2)


def test_update_leaves_rows_unchanged_when_condition_is_false_or_null(spark, warehouse):
    warehouse.replace("layer.t", pairs(spark, (1, "a"), (2, "b"), (3, None)))
    updated_df = warehouse.update(
        "layer.t", "value", (col("part") == "a", col("value") + 10)
    )
    assert set(collect_tuples(updated_df)) == {(11, "a"), (2, "b"), (3, None)}


def test_tables_are_discovered_without_catalog_entries(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    first = Warehouse(spark, root, prefix="first")
    first.replace("layer.full", pairs(spark, (1, "a")), "part")
    first.replace("layer.empty", pairs(spark), "part")
    second = Warehouse(spark, root, prefix="second")
    assert second.table_names() == ["layer.empty", "layer.full"]
    assert collect_tuples(second.table("layer.full")) == [(1, "a")]
    assert second.table("layer.empty").columns == ["value", "part"]
    with pytest.raises(MissingTable):
        second.table("layer.other")


@pytest.mark.parametrize("name", ["t", "a.../b", "a.b; DROP TABLE c", "A.b"])
def test_rejects_invalid_or_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))


def test_conform_to_schema_rejects_wrong_types_and_missing_columns(spark):
    df = pairs(spark, (1, "a"))
    assert collect_tuples(conform_to_schema(df, build_schema(part=STRING), "t")) == [
        ("a",)
    ]
    with pytest.raises(
        SchemaMismatchError, match="part should be bigint.*other should be string"
    ):
        conform_to_schema(df, build_schema(part=BIGINT, other=STRING), "t")


def test_dumps_with_same_timestamp_do_not_overwrite_each_other(spark, tmp_path):
    df = pairs(spark, (2**63 - 1, 'two\nlines "é"'), (None, None))
    start_time = datetime.datetime(2020, 5, 1, 23, 59, 59)
    for timestamp in ("2020_05_01_23_59_59", "2020_05_02_00_00_00"):
        dump_path = resolve_dump_path(spark, str(tmp_path), "job", start_time)
        write_dump(df, dump_path)
        assert dump_path.endswith(f"/output/{timestamp}/job")
        assert bag(read_dump(spark, dump_path, df.schema)) == bag(df)
        assert ('{"value":null,"part":null}',) in collect_tuples(
            spark.read.text(dump_path)
        )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "/shared"


def test_working_tables_are_cleaned_up_on_context_exit(spark):
    with working_tables(spark) as retain:
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        files = temp_df.inputFiles()
        retained_df = retain(temp_df)
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert retained_df.count() == 3


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, {conf_key: "3"}))
        with default_settings(spark, {conf_key: "3"}):
            outer_stack.close()
            assert spark.conf.get(conf_key, None) == "3"
    assert spark.conf.get(conf_key, None) is None
