"""Tests for ingesting folders of CSV and JSON files. All corrupted text is synthetic test data."""

import csv
import io
import json
import os
import uuid
from collections import Counter, defaultdict

import pytest
from salesmart.data_folder import read_table
from salesmart.ingest.documents import profile_fields, stage_documents, write_documents
from salesmart.ingest.jobs import load_csv_drop_folder, stage_json_files
from tests.support import list_data_files, create_df, collect_sorted_rows, spark_work


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_csv_load_matches_stdlib_parser(spark, folder):
    lines = collect_sorted_rows(read_table(spark, folder, "csv_lines"))
    headers = {
        file_id: (dataset, text.lstrip("\ufeff"))
        for file_id, line_no, text, dataset in lines
        if line_no == 1
    }
    distinct_header_counts = Counter(dataset for dataset, _ in set(headers.values()))
    expected = Counter()
    for file_id, line_no, text, _ in lines:
        dataset, header = headers[file_id]
        if line_no > 1 and text.strip() and distinct_header_counts[dataset] == 1:
            column_names, fields = (
                next(csv.reader(io.StringIO(record, newline="")))
                for record in (header, text)
            )
            is_valid = len(fields) == len(column_names)
            expected[
                file_id,
                dataset,
                is_valid,
                tuple(field or None for field in fields) if is_valid else None,
            ] += 1
    records = [
        row
        for row in load_csv_drop_folder(spark, folder).collect()
        if distinct_header_counts[row.dataset] == 1
    ]
    assert Counter((*row[:3], row[3] and tuple(row[3])) for row in records) == expected
    assert {key[2] for key in expected} == {True, False}


def extract_response_records(endpoint, body):
    try:
        payload = json.loads(body)
        if endpoint == "overview":
            return [] if payload.get("Symbol") is None else [payload]
        entries = payload["Time Series (5min)"].items()
    except (ValueError, TypeError, KeyError, AttributeError):
        return []
    return [
        bar | {"timestamp": timestamp}
        for timestamp, bar in entries
        if isinstance(bar, dict)
    ]


def test_staged_json_field_profile_matches_stdlib_parser(spark, folder):
    type_names = {
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
        str: "text",
    }
    record_counts = Counter()
    occurrences_by_field = defaultdict(list)
    for response in (
        read_table(spark, folder, "api_responses").filter("http_status = 200").collect()
    ):
        for record in extract_response_records(response.endpoint, response.body):
            record_counts[response.endpoint] += 1
            for name, value in record.items():
                occurrences_by_field[response.endpoint, name] += (
                    []
                    if value is None
                    else [(response.response_id, type_names[type(value)])]
                )
    expected = []
    for (endpoint, name), occurrences in sorted(occurrences_by_field.items()):
        observed_types = {field_type for _, field_type in occurrences}
        field_type = observed_types.pop() if len(observed_types) == 1 else "text"
        expected.append(
            (
                endpoint,
                name,
                field_type,
                record_counts[endpoint],
                len(occurrences),
                len(dict(occurrences)),
            )
        )
    assert collect_sorted_rows(stage_json_files(spark, folder)) == expected


def test_schema_is_inferred_from_all_files_and_mixed_types_become_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.json").write_text(
        '[\n{"n": 1, "mixed": 1, "blank": 2},\n{"n": 2.5, "a.b": {"deep": [true]}}]'
    )
    (tmp_path / "in/two.json").write_text(
        '{"mixed": true,\n"blank": "", "nothing": null, "list": []}'
    )
    staged_df = stage_documents(spark, f"{tmp_path}/in", f"{tmp_path}/staged")
    assert collect_sorted_rows(profile_fields(staged_df)) == [
        ("a.b", "object", 3, 1, 1),
        ("blank", "text", 3, 2, 2),
        ("list", "array", 3, 1, 1),
        ("mixed", "text", 3, 2, 2),
        ("n", "number", 3, 2, 1),
        ("nothing", "text", 3, 0, 0),
    ]
    assert (
        staged_df.filter("`a.b`.deep[0]")
        .first()["_source_file"]
        .endswith("/in/one.json")
    )


def test_writes_one_file_per_document_and_no_extra_files(spark, tmp_path):
    documents = [("a", '{"n":\n1}'), ("a", '{"n":\n1}'), ("b", '[{"name": "Zoë"}]')]
    write_documents(
        create_df(spark, {"kind": "string", "document": "string"}, documents),
        f"{tmp_path}/new out",
        "kind",
    )
    files = [path for path in (tmp_path / "new out").rglob("*") if path.is_file()]
    actual = sorted((path.parent.name, path.read_text("utf-8")) for path in files)
    assert actual == [(f"kind={kind}", f"{text}\n") for kind, text in documents]


def test_stages_many_small_files_with_bounded_task_count(spark, tmp_path):
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_files = 100 * parallelism
    (tmp_path / "in").mkdir()
    for i in range(num_files):
        (tmp_path / f"in/{i}.json").write_text(json.dumps({"n": i}))
    for encoding in ("utf-8-sig", "utf-16"):
        (tmp_path / f"in/{encoding}.json").write_text('{"rare": true}', encoding)
    with spark_work(spark) as metrics:
        staged_df = stage_documents(spark, f"{tmp_path}/in", f"{tmp_path}/staged")
    expected = [
        ("n", "number", num_files + 2, num_files, num_files),
        ("rare", "boolean", num_files + 2, 2, 2),
    ]
    assert collect_sorted_rows(profile_fields(staged_df)) == expected
    assert (
        0 < metrics["tasks"] <= 4 * parallelism
        and len(list_data_files(tmp_path / "staged")) <= parallelism
    )
