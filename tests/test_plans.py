"""Tests for rerunning multi-stage pipelines after an interruption."""

import uuid

import pytest

from salesmart.data_folder import read_table
from salesmart.operators.constraints import ConstraintError
from salesmart.plans.end_to_end import WarehouseFlow
from salesmart.plans.jobs import publish_warehouse_atomically
from salesmart.plans.releases import ReleaseStore
from salesmart.sources.databases import CatalogDatabase
from salesmart.sources.topics import FolderTopic
from salesmart.warehouse import model, star
from tests.support import (
    list_data_files,
    delete_last_commit,
    collect_sorted_rows,
    write_export_file,
)

SAMPLE_LINE = {
    "Order ID": "O",
    "Order Date": "3-1-2024",
    "Customer ID": "C",
    "Product ID": "P",
    "Quantity": "2",
}


def test_flow_loads_rows_exactly_once_across_restarts_and_new_files(spark, tmp_path):
    database = CatalogDatabase(
        spark, f"test_{uuid.uuid4().hex}", f"{tmp_path}/database"
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    flow = WarehouseFlow(
        spark, f"{tmp_path}/export", topic, f"{tmp_path}/work", database, database
    )
    write_export_file(tmp_path / "export" / "monday.csv", [SAMPLE_LINE, SAMPLE_LINE])

    flow.publish()
    delete_last_commit(tmp_path / "work" / "progress" / "publish")
    flow.publish()
    flow.land()
    delete_last_commit(tmp_path / "work" / "progress" / "land")
    flow.stage()
    assert collect_sorted_rows(flow.run().select("quantity")) == [(4,)]

    write_export_file(tmp_path / "export" / "tuesday.csv", [SAMPLE_LINE])
    assert collect_sorted_rows(flow.run().select("quantity")) == [(6,)]


def test_old_release_stays_current_until_failed_load_is_resumed(
    spark, awkward_folder, tmp_path, monkeypatch
):
    def simulate_cluster_failure(df):
        raise OSError("The cluster went away.")

    lines_df = read_table(spark, awkward_folder, "staged_lines")
    store = ReleaseStore(spark, f"{tmp_path}/store")
    assert store.current() is None
    old_release = store.load("old-load", lines_df.filter("order_id = 'O0'"))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(star.DIMENSION_BUILDERS, "fact_sales", simulate_cluster_failure)
        store.load("new-load", lines_df)
    assert store.current() == old_release
    with pytest.raises(ConstraintError, match="unfinished"):
        store.publish("new-load")

    files_before_resume = list_data_files(store.folder)
    new_release = store.load("new-load", lines_df)
    assert store.current() == new_release
    assert files_before_resume <= list_data_files(store.folder)
    assert (
        new_release.read("fact_sales").count()
        == lines_df.dropna(subset="order_id").count()
    )
    assert collect_sorted_rows(old_release.read("dim_order").select("order_id")) == [
        ("O0",)
    ]

    store.publish("old-load")
    assert store.current() == old_release


def test_release_with_orphan_keys_is_not_published(spark, awkward_folder, tmp_path):
    lines_df = read_table(spark, awkward_folder, "staged_lines")
    store = ReleaseStore(spark, f"{tmp_path}/store")
    store.release("mixed").fill_star(
        lines_df.filter("order_id = 'O0'"), [model.DIM_ORDER]
    )
    with pytest.raises(ConstraintError, match="orphan_key"):
        store.load("mixed", lines_df)
    assert store.current() is None


def test_atomic_publish_exposes_one_complete_release_in_every_phase(
    spark, awkward_folder
):
    report = collect_sorted_rows(
        publish_warehouse_atomically(spark, awkward_folder).drop("sales")
    )
    rows_by_phase = {
        phase: [row[1:] for row in report if row[0] == phase]
        for phase in ("before", "interrupted", "after")
    }
    assert rows_by_phase["before"] == rows_by_phase["interrupted"]
    assert {release for release, _, _ in rows_by_phase["before"]} == {"stored"}
    assert [release for release, _, _ in rows_by_phase["after"]] == ["staged"] * 7
