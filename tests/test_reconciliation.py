"""Tests for the correctness and shuffle cost of replay detection on staged lines."""

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from salesmart.quality.reconciliation import count_line_outcomes
from salesmart.schemas import STAGED_LINE_SCHEMA, TYPED_LINE_SCHEMA
from tests.support import create_df, collect_sorted_rows, spark_work

VALUES = {
    "string": ("a", "A"),
    "bigint": (1, 2),
    "int": (1, 2),
    "double": (0.5, 0.5000000000000001),
    "date": (date(2024, 1, 1), date(2024, 1, 2)),
}
SAMPLE_LINE = {name: VALUES[dtype][0] for name, dtype in TYPED_LINE_SCHEMA.items()} | {
    "landed_at": datetime(2024, 1, 9)
}


def replay_count(lines_df):
    return count_line_outcomes(lines_df).agg(F.sum("replay_count")).first()[0]


def create_line_variants_df(spark, overrides):
    return create_df(
        spark, STAGED_LINE_SCHEMA, [SAMPLE_LINE | override for override in overrides]
    )


def test_text_columns_are_not_shuffled(spark):
    rng = random.Random(1)
    lines_df = create_line_variants_df(
        spark,
        [{"row_id": n, "product_name": rng.randbytes(1000).hex()} for n in range(1000)],
    )
    with spark_work(spark) as metrics:
        assert collect_sorted_rows(count_line_outcomes(lines_df)) == [
            (date(2024, 1, 1), "in_mart", 1000, 500.0, 0, 0.0)
        ]
    assert metrics["shuffled_bytes"] < 200 * 1000


def test_duplicate_lines_are_aggregated_before_shuffle(spark):
    lines_df = spark.range(0, 20_000, numPartitions=4).select(
        *(
            F.lit(SAMPLE_LINE[name]).cast(dtype).alias(name)
            for name, dtype in STAGED_LINE_SCHEMA.items()
        )
    )
    with spark_work(spark) as metrics:
        assert replay_count(lines_df) == 19_999
    assert metrics["shuffled_rows"] < 50


def test_line_differing_in_any_column_is_not_a_replay(spark):
    overrides = [
        {name: value}
        for name, dtype in TYPED_LINE_SCHEMA.items()
        for value in (VALUES[dtype][1], None)
    ]
    assert replay_count(create_line_variants_df(spark, [{}, *overrides])) == 0


def test_replay_detection_respects_column_boundaries(spark):
    values = [
        None,
        "",
        "NULL",
        "null",
        "-1",
        "a",
        "a ",
        "aa",
        ",",
        "a,",
        ",a",
        "a,1,a",
        "1,a",
        "\0",
    ]
    overrides = [{"city": city, "state": state} for city in values for state in values]
    assert replay_count(create_line_variants_df(spark, overrides * 2)) == len(overrides)


def test_text_is_compared_byte_by_byte(spark):
    # The invalid UTF-8 is synthetic test data.
    lines_df = create_line_variants_df(
        spark, [{"city": "FE"}, {"city": "FF"}, {"city": "FF"}, {"city": "EFBFBD"}]
    )
    assert (
        replay_count(lines_df.withColumn("city", F.unhex("city").cast("string"))) == 1
    )


def test_replay_detection_ignores_sign_of_zero_and_nan(spark):
    overrides = [
        {"profit": profit} for profit in (0.0, -0.0, float("nan"), -float("nan"))
    ]
    assert (
        replay_count(
            create_line_variants_df(
                spark, [*overrides, {"sales": 0.0}, {"sales": -0.0}]
            )
        )
        == 3
    )


def test_replays_are_counted_by_landing_month_and_require_row_id(spark):
    landing_times = [
        datetime(2024, 2, 1),
        datetime(2024, 1, 31),
        datetime(2024, 2, 1),
        None,
    ]
    overrides = [{"landed_at": landed_at} for landed_at in landing_times]
    overrides += [{"row_id": None, "order_id": None}] * 2 + [
        {"customer_id": None, "sales": None}
    ] * 2
    assert collect_sorted_rows(
        count_line_outcomes(create_line_variants_df(spark, overrides))
    ) == [
        (None, "in_mart", 1, 0.5, 1, 0.5),
        (date(2024, 1, 1), "in_mart", 1, 0.5, 0, 0.0),
        (date(2024, 1, 1), "no_customer", 2, 0.0, 1, 0.0),
        (date(2024, 1, 1), "no_order", 2, 1.0, 0, 0.0),
        (date(2024, 2, 1), "in_mart", 2, 1.0, 2, 1.0),
    ]
