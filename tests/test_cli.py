"""CLI tests that run in-process using the shared Spark session."""

import uuid
from pathlib import Path

import pytest

from salesmart.catalogue import get_all_jobs
from salesmart.cli import main
from tests.support import collect_sorted_rows, write_export_file

SAMPLE_LINE = {
    "Row ID": "1",
    "Order ID": "O",
    "Order Date": "3/1/2024",
    "Customer ID": "C",
    "Product ID": "P",
    "Profit": "-2",
}


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_run_writes_job_output(spark, awkward_folder, tmp_path):
    main(
        [
            "run",
            "preview_staged_lines",
            f"--data={awkward_folder}",
            f"--output={tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_warehouse_applies_cleaning_options(spark, tmp_path, database):
    write_export_file(tmp_path / "export" / "orders.csv", [SAMPLE_LINE])
    folder_args = [
        f"--{name}={tmp_path}/{name}" for name in ("export", "topic", "work")
    ]
    database_args = [
        f"--{name}={database}={tmp_path}/database" for name in ("warehouse", "mart")
    ]
    main(
        [
            "warehouse",
            *folder_args,
            *database_args,
            "--signed-profit",
            "--lenient-dates",
        ]
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.sales_summary").select("date_id", "profit")
    ) == [(202401031, -2.0)]

    main(
        [
            "land",
            *(
                f"--{name}={tmp_path}/{name}"
                for name in ("topic", "landing", "checkpoint")
            ),
        ]
    )
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/landing").select("Profit")
    ) == [(2.0,)]


def test_normalise_and_copy_load_files(spark, tmp_path, database):
    path = tmp_path / "orders.csv"
    write_export_file(path, [SAMPLE_LINE, SAMPLE_LINE])
    database_arg = f"--database={database}={tmp_path}/database"
    main(["normalise", f"--export={path}", "--no-line-breaks", database_arg])
    main(
        [
            "copy",
            f"--files={path}",
            "--format=csv",
            database_arg,
            "--table=raw",
            "--text-width=8",
        ]
    )
    assert spark.table(f"{database}.order_details").count() == 1
    assert spark.table(f"{database}.raw").count() == 2
