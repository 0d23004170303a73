import os
from pathlib import Path

import pytest

from staffloom.operators.profile import MergeableStatistics
from staffloom.plans.quality import order_statistics_refresh
from staffloom.sources.schemas import COLUMNS
from staffloom.sources.warehouse import ExtractChangedError
from tests.jobs.test_feeds import fail_after_publishing
from tests.support import read_records, write_part


def assert_statistics_match(history, cumulative_orders: list[list[dict]]) -> None:
    stats_by_key = {(row.delivery, row.column_name): row for row in history.collect()}
    assert history.count() == len(stats_by_key) == 7 * len(cumulative_orders)
    for delivery, orders in enumerate(cumulative_orders, 1):
        for column in COLUMNS["customer_orders"]:
            values, stats = [
                order[column] for order in orders if order[column] is not None
            ], stats_by_key[delivery, column]
            min_max = (
                str(agg_func(values)) if values else None for agg_func in (min, max)
            )
            assert stats[2:6] == (len(orders), len(orders) - len(values), *min_max)
            assert stats.approx_distinct == pytest.approx(
                len(set(values)), rel=0.05, abs=2
            )


def cumulative_orders_by_year(orders: list[dict]) -> list[list[dict]]:
    return [
        [order for order in orders if order["order_date"].year < cutoff_year]
        for cutoff_year in (2023, 2024, 10_000)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_statistics_are_cumulative_across_deliveries(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    history = order_statistics_refresh(spark, input_dir)
    assert [dtype for _, dtype in history.dtypes] == [
        "int",
        "string",
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_statistics_match(
        history, cumulative_orders_by_year(read_records(input_dir, "customer_orders"))
    )


def test_incremental_refresh_processes_each_file_once_without_rereading(
    spark, small_dir, tmp_path, output_dir, monkeypatch
):
    orders = read_records(small_dir, "customer_orders")
    input_dir = str(tmp_path / "in")
    initial_orders = orders[:-1]
    late_orders = orders[-1:]
    write_part(input_dir, "customer_orders", 0, initial_orders)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_publishing(patch, releases=2)
        order_statistics_refresh(spark, input_dir, output_dir)
    order_statistics_refresh(spark, input_dir, output_dir)

    # Deliberately corrupt the first file, preserving its size and mtime so it appears unchanged.
    processed_file = Path(input_dir) / "customer_orders.parquet/part-0.parquet"
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_part(input_dir, "customer_orders", 1, late_orders)
    order_statistics_refresh(spark, input_dir, output_dir)

    write_part(tmp_path / "copy", "customer_orders", 5, initial_orders)
    assert_statistics_match(
        order_statistics_refresh(spark, str(tmp_path / "copy"), output_dir),
        [*cumulative_orders_by_year(initial_orders), orders],
    )
    write_part(tmp_path / "mixed", "customer_orders", 0, orders[::2])
    with pytest.raises(ExtractChangedError):
        order_statistics_refresh(spark, str(tmp_path / "mixed"), output_dir)


def test_merged_sketch_has_bounded_size_and_counts_overlapping_values_once(spark):
    statistics = MergeableStatistics(["id"])
    merged = statistics.merge(
        *(
            spark.range(start, start + 600_000).agg(*statistics.of_rows())
            for start in (0, 400_000)
        )
    )
    assert len(merged.first().id.sketch) < 17_000
    assert statistics.report(merged).first() == (
        "id",
        1_200_000,
        0,
        "0",
        "999999",
        pytest.approx(10**6, rel=0.03),
    )
