"""Streaming fault-tolerance tests covering batch replay and out-of-order input."""

import json
import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from salesmart.catalogue import get_expected_sql
from salesmart.data_folder import read_table
from salesmart.ingest.messages import clean_messages
from salesmart.schemas import BAR_SCHEMA
from salesmart.sources.partitioned import PartitionedTable
from salesmart.streaming.bars import HourlyBarsSink
from salesmart.streaming.bursts import SESSION_SCHEMA, OrderSessionSink
from salesmart.streaming.dimensions import ProductDimensionSink
from salesmart.streaming.totals import SalesMartSink
from tests.support import (
    assert_same_table,
    list_data_files,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

MIDNIGHT = datetime(2024, 5, 2)


@pytest.fixture
def messages(spark, awkward_folder):
    return read_table(spark, awkward_folder, "order_messages")


@pytest.fixture
def assert_result_of(awkward_folder):
    def assert_matches_expected_sql(job, table):
        expected = run_sql(get_expected_sql(job), awkward_folder)
        assert_same_table(
            table.read().select(*expected.column_names).toArrow(), expected
        )

    return assert_matches_expected_sql


def assign_instalments(df):
    return df.withColumn("instalment", F.pmod(F.xxhash64(*df.columns), F.lit(2)) + 1)


def test_revision_can_delete_the_only_hourly_bar_of_a_day(spark, tmp_path):
    sink = HourlyBarsSink(spark, str(tmp_path))
    sink.add_batch(
        create_df(spark, BAR_SCHEMA, [("A", MIDNIGHT, 1.0, 1.0, 1.0, 1.0, 5, MIDNIGHT)])
    )
    assert sink.table.read().count() == 1
    sink.add_batch(
        create_df(
            spark,
            BAR_SCHEMA,
            [("A", MIDNIGHT, 1.0, 1.0, 1.0, None, 5, MIDNIGHT + timedelta(days=9))],
        )
    )
    assert sink.table.read().isEmpty()


def inject_partial_write_failure(patch, condition):
    """Patch `PartitionedTable.write` to commit only the partitions of rows matching `condition`, then raise."""
    original_write = PartitionedTable.write

    def write_partially_and_fail(table, rows, emptied=()):
        original_write(table, rows.filter(condition), emptied)
        raise OSError("The application died.")

    patch.setattr(PartitionedTable, "write", write_partially_and_fail)


def test_late_message_merges_sessions_across_days_after_partial_write(
    spark, tmp_path, monkeypatch
):
    def create_sessions_df(*minute_offsets):
        timestamps = [MIDNIGHT + timedelta(minutes=offset) for offset in minute_offsets]
        return create_df(
            spark, SESSION_SCHEMA, [("O", ts, ts, 1, 1.0) for ts in timestamps]
        )

    sink = OrderSessionSink(spark, str(tmp_path))
    sink.add_batch(create_sessions_df(-30, 30, 61), 0)
    assert sink.table.read().count() == 3
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_partial_write_failure(patch, "true")
        sink.add_batch(create_sessions_df(0), 1)
    sink.add_batch(create_sessions_df(0), 1)
    assert [count for *_, count, _ in collect_sorted_rows(sink.table.read())] == [3, 1]


def test_batch_replay_completes_aggregates_after_partial_write(
    spark, tmp_path, monkeypatch
):
    sink = SalesMartSink(spark, f"{tmp_path}/mart")
    lines_df = create_df(
        spark,
        sink.table.layout,
        [{"order_date": date(2024, month, 1), "quantity": 5} for month in (1, 2)],
    )
    sink.add_batch(lines_df, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_partial_write_failure(patch, "month(order_date) = 1")
        sink.add_batch(lines_df, 1)
    assert collect_sorted_rows(sink.table.read().select("quantity")) == [(5,), (10,)]
    sink.add_batch(lines_df, 1)
    assert collect_sorted_rows(sink.table.read().select("quantity")) == [(10,), (10,)]


def test_aggregates_survive_crash_between_partition_delete_and_rename(
    spark, tmp_path, monkeypatch
):
    def delete_partition_and_fail(table, staged):
        shutil.rmtree(tmp_path / "mart" / "order_date_day=2024-01-02")
        raise OSError("The application died.")

    def create_lines_df(*days):
        return create_df(
            spark,
            sink.table.layout,
            [{"order_date": date(2024, 1, day), "quantity": 5} for day in days],
        )

    sink = SalesMartSink(spark, f"{tmp_path}/mart")
    sink.add_batch(create_lines_df(1, 2), 0)
    first_day_files = list_data_files(tmp_path / "mart" / "order_date_day=2024-01-01")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_swap_in", delete_partition_and_fail)
        sink.add_batch(create_lines_df(2), 1)
    assert collect_sorted_rows(sink.table.read().select("quantity")) == [(5,), (10,)]

    sink.add_batch(create_lines_df(2), 1)
    sink.add_batch(create_lines_df(2, 3), 2)
    assert collect_sorted_rows(
        spark.read.parquet(sink.path).select(F.day("order_date"), "quantity")
    ) == [(1, 5), (2, 15), (3, 5)]
    assert first_day_files and first_day_files <= list_data_files(sink.path)


def test_batch_without_product_changes_rewrites_no_files(spark, tmp_path):
    def create_product_df(day):
        row = {
            "product_id": "P",
            "from_stream": True,
            "last_order_date": date(2024, 1, day),
        }
        return create_df(spark, sink.table.layout, [row])

    sink = ProductDimensionSink(spark, f"{tmp_path}/products", buckets=2)
    sink.add_batch(create_product_df(9))
    files_before = list_data_files(sink.path)
    sink.add_batch(create_product_df(9).union(create_product_df(1)))
    assert files_before and list_data_files(sink.path) == files_before
