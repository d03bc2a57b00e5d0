"""Tests for reports on amounts far outside the range of the decimal type."""

from datetime import date

import pytest

from salesmart.quality.reconciliation import diff_orders
from salesmart.reports.customers import compute_rfm_scores
from salesmart.reports.products import assign_abc_classes, get_top_products
from salesmart.reports.sales import compute_discount_losses
from salesmart.schemas import RAW_LINE_SCHEMA, TYPED_LINE_SCHEMA
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def lines(spark):
    id_columns = ("order_id", "customer_id", "product_id")
    amounts = {"A": 2.5, "B": 2.0**120, "C": 7 * 2.0**120}
    base_row = {"market": "M", "order_date": date(2024, 1, 1)}
    return create_df(
        spark,
        TYPED_LINE_SCHEMA,
        [
            base_row | dict.fromkeys(id_columns, key) | {"sales": amounts[key]}
            for key in amounts
        ],
    )


def test_discount_losses_include_all_finite_profits(spark):
    raw_df = create_df(
        spark,
        RAW_LINE_SCHEMA,
        [
            {"discount": "0", "profit": profit}
            for profit in ("-1e40", "1e40", "2", "1e999")
        ],
    )
    assert collect_sorted_rows(compute_discount_losses(raw_df)) == [
        ("NULL", "none", 3, 1, 2.0, 2e40, 1e40)
    ]


def test_profit_that_rounds_to_zero_is_not_counted_as_loss(spark):
    raw_df = create_df(
        spark,
        RAW_LINE_SCHEMA,
        [{"discount": "0", "profit": profit} for profit in ("-0.00001", "-0.00005")],
    )
    assert collect_sorted_rows(compute_discount_losses(raw_df)) == [
        ("NULL", "none", 2, 1, -0.0001, 0.0001, 0.0001)
    ]


def test_sales_beyond_decimal_range_rank_first(lines):
    top_products_df = get_top_products(lines).select(
        "sales_rank", "product_id", "sales"
    )
    assert collect_sorted_rows(top_products_df) == [
        (1, "C", 7 * 2.0**120),
        (2, "B", 2.0**120),
        (3, "A", 2.5),
    ]
    assert collect_sorted_rows(assign_abc_classes(lines).drop("sales")) == [
        ("A", 3, 1.0, "C"),
        ("B", 2, 1.0, "B"),
        ("C", 1, 0.875, "A"),
    ]
    assert collect_sorted_rows(
        compute_rfm_scores(lines).select("customer_id", "spending_score")
    ) == [("A", 1), ("B", 2), ("C", 4)]


def test_diff_orders_detects_small_difference_in_large_total(spark):
    staged_df, stored_df = (
        create_df(
            spark,
            TYPED_LINE_SCHEMA,
            [
                {"order_id": "O", "sales": 1e35},
                {"order_id": "O", "sales": small_amount},
            ],
        )
        for small_amount in (1.0, 2.0)
    )
    assert collect_sorted_rows(diff_orders(staged_df, stored_df)) == [
        ("O", 2, 2, 1e35, 1e35, "differs")
    ]
