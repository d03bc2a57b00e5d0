"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
import io
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.data_folder import TABLE_SCHEMAS, table_path
from salesmart.schemas import SOURCE_COLUMNS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable automatic broadcast joins to exercise the join strategies used for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_arrow_table(schema, rows):
    """Build an Arrow table from dicts or from tuples in column order. Missing columns are null."""
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows],
        arrow_schema,
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def write_data_folder(folder, **tables):
    """Write every table to the data folder as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def write_export_file(path, rows):
    """Write a CSV file in the source system's export format. Missing fields are left empty."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, SOURCE_COLUMNS)
        writer.writeheader()
        writer.writerows(rows)


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_sql(sql, data_dir, **tables):
    """Run DuckDB SQL over a data folder and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(folder):
    return {path for path in Path(folder).rglob("part-*")}


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def spark_work(spark):
    """Yield a Counter, populated on exit with ``tasks``, ``shuffled_rows`` and ``shuffled_bytes`` for the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Skipped stages may already have been evicted from Spark's status store.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        metrics["tasks"] += stage.numCompleteTasks()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()


def _sort_key(row):
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _type_name(kind):
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)
