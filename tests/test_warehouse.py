"""Tests for table publishing and the scratch folder."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from staffloom.session import settings
from staffloom.sources.scratch import scratch_folder, scratch_scope, stored
from staffloom.sources.warehouse import (
    RUN_ID_SETTING,
    WriteSpec,
    Snapshot,
    Warehouse,
    read_table,
)
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    get_final_plan,
    create_df,
    write_part,
)


def write_numbers(release, count: int) -> None:
    release.write(
        {"numbers": release.spark.range(count)},
        append={"history": release.spark.range(count)},
    )


def test_publish_overwrites_and_appends_and_keeps_old_snapshots_readable(
    spark, empty_dir, output_dir
):
    warehouse = Warehouse(spark, empty_dir, output_dir)
    warehouse.publish(write_numbers, count=2)
    warehouse.publish(write_numbers, count=3)
    assert [
        read_table(spark, output_dir, table).count() for table in ("numbers", "history")
    ] == [3, 5]
    assert Snapshot.of(spark, output_dir, version=1).read("numbers").count() == 2
    (superseded_dir,) = warehouse.superseded_folders()
    assert spark.read.parquet(superseded_dir).count() == 2


def test_interrupted_job_publishes_nothing(spark, empty_dir, output_dir):
    def write_then_interrupt(release):
        write_numbers(release, 9)
        assert read_table(spark, output_dir, "numbers").count() == 2
        raise KeyboardInterrupt

    warehouse = Warehouse(spark, empty_dir, output_dir)
    warehouse.publish(write_numbers, count=2)
    with pytest.raises(KeyboardInterrupt):
        warehouse.publish_once("job", write_then_interrupt)
    assert (
        warehouse.read("history").count()
        == read_table(spark, output_dir, "history").count()
        == 2
    )


def test_publish_once_is_idempotent_per_job_input_arguments_and_run_id(
    spark, empty_dir, small_dir, output_dir
):
    runs = [
        (empty_dir, "a", 1),
        (f"file:{empty_dir}/", "a", 1),
        (empty_dir, "b", 1),
        (small_dir, "a", 1),
    ]
    for input_dir, job, count in [*runs, (empty_dir, "a", 2), *runs]:
        Warehouse(spark, input_dir, output_dir).publish_once(
            job, write_numbers, count=count
        )
    assert Snapshot.of(spark, output_dir).version == 4
    with settings(spark, {RUN_ID_SETTING: "once more"}):
        assert (
            Warehouse(spark, empty_dir, output_dir)
            .publish_once("a", write_numbers, count=1)
            .version
            == 5
        )


def test_second_concurrent_publish_is_rejected(spark, empty_dir, output_dir):
    first = Warehouse(spark, empty_dir, output_dir)
    second = Warehouse(spark, empty_dir, output_dir)
    first.publish(write_numbers, count=1)
    with pytest.raises(FileExistsError):
        second.publish(write_numbers, count=2)
    assert read_table(spark, output_dir, "numbers").count() == 1


def test_append_rejects_schema_mismatch(spark, empty_dir):
    warehouse = Warehouse(spark, empty_dir)
    warehouse.publish(write_numbers, count=1)
    with pytest.raises(ValueError, match="history"):
        warehouse.publish(
            lambda release: release.write(
                append={"history": create_df(spark, "id string", ("1",))}
            )
        )


def test_unchanged_table_is_read_from_latest_input_containing_it(
    spark, small_dir, tmp_path, output_dir
):
    write_part(tmp_path / "later", "promotions", 0, [{"promo_id": 7}])
    for input_dir in (small_dir, str(tmp_path / "later")):
        Warehouse(spark, input_dir, output_dir).publish(write_numbers, count=1)
    assert collect_multiset(
        read_table(spark, output_dir, "promotions"), "promo_id"
    ) == Counter([(7,)])
    assert collect_multiset(
        read_table(spark, output_dir, "departments")
    ) == collect_multiset(read_table(spark, small_dir, "departments"))
    with pytest.raises(LookupError):
        read_table(spark, output_dir, "no_such_table")


def test_appends_to_table_from_previous_output_dir(spark, empty_dir, output_dir):
    Warehouse(spark, empty_dir, output_dir).publish(write_numbers, count=2)
    assert (
        Warehouse(spark, output_dir)
        .publish(write_numbers, count=3)
        .read("history")
        .count()
        == 5
    )


def test_bucketing_is_restored_after_catalog_entry_is_dropped(
    spark, empty_dir, output_dir
):
    existing_tables = {table.name for table in spark.catalog.listTables()}
    bucketed_spec = WriteSpec(spark.range(50), buckets=(4, "id"))
    Warehouse(spark, empty_dir, output_dir).publish(
        lambda release: release.write({"numbers": bucketed_spec})
    )
    for name in {table.name for table in spark.catalog.listTables()} - existing_tables:
        spark.sql(f"DROP TABLE {name}")
    with settings(spark, LARGE_INPUT_CONF):
        counts_df = read_table(spark, output_dir, "numbers").groupBy("id").count()
        assert "Exchange" not in get_final_plan(counts_df)
    assert counts_df.count() == 50


def test_scratch_data_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(stored(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_data_dir(stored(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_dir.exists(), scoped_dir.exists()) == (True, False)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
