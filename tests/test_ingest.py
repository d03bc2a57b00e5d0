"""Tests for message encoding, cleaning, landing and staging. All corrupted text is synthetic test data."""

import json
from datetime import date, datetime

from salesmart.data_folder import read_table
from salesmart.ingest import landing, staging
from salesmart.ingest.cleaning import (
    LENIENT_DATE_PATTERNS,
    CleaningRules,
    clean_order_lines,
)
from salesmart.ingest.messages import clean_messages, decode_messages, encode_messages
from salesmart.schemas import LINE_COLUMNS, SOURCE_COLUMNS, STAGED_LINE_SCHEMA
from tests.support import list_data_files, create_df, collect_sorted_rows

RAW_LINE = {
    "row_id": "?",
    "order_date": "13/1/2011",
    "city": " ",
    "sales": "-5",
    "profit": "-5",
    "quantity": "-5.9",
}


def test_messages_round_trip_exactly(spark, awkward_folder):
    lines_df = read_table(spark, awkward_folder, "order_export")
    messages_df = encode_messages(lines_df)
    assert list(json.loads(messages_df.first().payload)) == list(SOURCE_COLUMNS)
    assert collect_sorted_rows(
        decode_messages(messages_df).select(*LINE_COLUMNS)
    ) == collect_sorted_rows(lines_df)


def test_unquoted_row_ids_preserve_original_digits(spark):
    payloads = [
        (b'{"Row ID": 20000001.0}',),
        (b'{"Row ID": "2E7"}',),
        (b'{"Row ID": 7}',),
        (b"{bad",),
    ]
    decoded_df = decode_messages(
        create_df(spark, {"payload": "binary"}, payloads), ["row_id"]
    )
    assert collect_sorted_rows(decoded_df.select("row_id")) == [
        (None,),
        ("20000001.0",),
        ("2E7",),
        ("7",),
    ]


def test_default_cleaning_drops_profit_sign_and_nulls_nonstandard_dates(spark):
    lines_df = create_df(spark, dict.fromkeys(RAW_LINE, "string"), [RAW_LINE])
    assert collect_sorted_rows(clean_order_lines(lines_df)) == [
        (None, None, "NULL", 0.0, 5.0, -5)
    ]


def test_custom_cleaning_preserves_negative_profit_and_parses_nonstandard_dates(spark):
    lines_df = create_df(spark, dict.fromkeys(RAW_LINE, "string"), [RAW_LINE])
    rules = CleaningRules(LENIENT_DATE_PATTERNS, signed_profit=True)
    assert collect_sorted_rows(clean_order_lines(lines_df, rules)) == [
        (None, date(2011, 1, 13), "NULL", 0.0, -5.0, -5)
    ]


def test_staging_is_idempotent(spark, tmp_path):
    line = json.dumps(
        {
            "Row ID": "1",
            "Postal Code": " 05408\t",
            "Sales": 2,
            "City": " ",
            "State": "NULL",
        }
    )
    landed_df = create_df(
        spark, {"line_text": "string"}, [(line,), (" ",), (line[:-1],)]
    )
    path = f"{tmp_path}/staging"
    for _ in range(2):
        staging.stage_lines(landed_df, path)
    staged_df = staging.read_staging(spark, path).select(
        "row_id", "postal_code", "sales", "city", "state"
    )
    assert collect_sorted_rows(staged_df) == [
        (None,) * 5,
        (None, "05408", 2.0, None, "NULL"),
    ]


def test_compaction_reconciles_row_counts_and_writes_one_file_per_month(
    spark, awkward_folder, tmp_path
):
    lines_df = read_table(spark, awkward_folder, "landed_lines").repartition(6)
    compacted_df = landing.compact_lines(
        lines_df, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert 0 < quarantined_count == lines_df.count() - compacted_df.count()
    assert compacted_df.columns == [*LINE_COLUMNS, "file_id"]
    partition_dirs = [file.parent for file in list_data_files(tmp_path / "table")]
    assert len(partition_dirs) == len(set(partition_dirs))


def test_add_batch_is_idempotent_and_preserves_unaffected_partitions(spark, tmp_path):
    def create_batch_df(*order_dates):
        return create_df(
            spark,
            STAGED_LINE_SCHEMA,
            [
                {"order_date": order_date, "landed_at": datetime(2024, 6, 1)}
                for order_date in order_dates
            ],
        )

    january = date(2024, 1, 9)
    february = date(2024, 2, 9)
    table = staging.monthly_lines_table(spark, f"{tmp_path}/lines")
    staging.add_batch(table, create_batch_df(january, february, None), "first")
    january_files = list_data_files(tmp_path / "lines" / "order_date_month=2024-01-01")
    for _ in range(2):
        staging.add_batch(table, create_batch_df(february, february, None), "second")

    assert january_files and january_files <= list_data_files(table.path)
    assert collect_sorted_rows(table.read().groupBy("order_date").count()) == [
        (None, 2),
        (january, 1),
        (february, 3),
    ]


def test_new_batches_are_scaled_with_precomputed_min_max(spark):
    schema = {"sales": "double", "quantity": "int", "profit": "double"}
    measure_ranges = staging.compute_measure_ranges(
        create_df(spark, schema, [(-10.0, 3, None), (30.0, 3, None)]), list(schema)
    )
    new_batch_df = create_df(spark, schema, [(0.0, 3, None), (None, None, None)])
    assert collect_sorted_rows(
        staging.scale_measures(new_batch_df, measure_ranges)
    ) == [(None, None, None), (0.25, 0.0, None)]


def test_min_max_scaling_handles_range_overflow(spark):
    lines_df = create_df(spark, {"sales": "double"}, [(-1.5e308,), (0.0,), (1.5e308,)])
    assert collect_sorted_rows(
        staging.scale_measures(
            lines_df, staging.compute_measure_ranges(lines_df, ["sales"])
        )
    ) == [(0,), (0.5,), (1,)]


def test_unquoted_numbers_are_parsed_from_original_text(spark):
    payloads = [
        (b'{"Order ID": 20000001.0, "Customer ID": 12345678.90, "Quantity": 1e2}',)
    ]
    cleaned_df = clean_messages(create_df(spark, {"payload": "binary"}, payloads))
    assert collect_sorted_rows(
        cleaned_df.select("order_id", "customer_id", "quantity")
    ) == [("20000001.0", "12345678.90", 0)]

    landed_df = create_df(
        spark,
        {"line_text": "string"},
        [('{"Postal Code": 12345678.0, "Sales": 1e2, "Profit": "1"}',)],
    )
    parsed_df = landing.parse_landed_lines(landed_df)
    assert collect_sorted_rows(parsed_df.select("postal_code", "sales", "profit")) == [
        ("12345678.0", 100.0, None)
    ]
