"""Tests that sketch estimates match exact results within their documented error bounds."""

import pytest

from salesmart.sketches import jobs
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "large"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_distinct_customer_estimates_are_within_five_percent(spark, folder):
    exact_result = run_sql(
        """
        SELECT market, date_trunc('month', order_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM staged_lines
        WHERE order_date IS NOT NULL AND market <> 'NULL' AND customer_id <> 'NULL'
        GROUP BY ROLLUP (market, month)
        """,
        folder,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(jobs.approx_distinct_customers(spark, folder)),
        collect_sorted_rows(exact_result),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05)


def test_quantiles_are_input_values_within_rank_error_bound(spark, folder):
    exact_result = run_sql(
        "SELECT category, segment, list(sales) FROM staged_lines WHERE sales NOTNULL GROUP BY ALL",
        folder,
    )
    for approx_row, (*group_key, sales) in zip(
        collect_sorted_rows(jobs.approx_sales_quantiles(spark, folder)),
        collect_sorted_rows(exact_result),
        strict=True,
    ):
        assert (*approx_row[:4], approx_row[-1]) == (
            *group_key,
            len(sales),
            min(sales),
            max(sales),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), approx_row[4:7]):
            assert estimate in sales
            assert sum(value < estimate for value in sales) <= (
                probability + 0.002
            ) * len(sales)
            assert sum(value <= estimate for value in sales) >= (
                probability - 0.002
            ) * len(sales)


def test_heavy_hitters_include_all_keys_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    exact_result = run_sql(
        """
        SELECT name, value, count(*)
        FROM staged_lines UNPIVOT INCLUDE NULLS (value FOR name IN (customer_id, product_id, order_id, country))
        GROUP BY ALL
        """,
        folder,
    )
    exact_counts = {
        (column, value): count
        for column, value, count in collect_sorted_rows(exact_result)
    }
    line_count = sum(exact_counts.values()) // 4
    heavy_hitters = collect_sorted_rows(jobs.approx_dominant_keys(spark, folder))
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * line_count
    } <= {row[:2] for row in heavy_hitters}
    for column, value, estimate, total in heavy_hitters:
        assert total == line_count
        assert exact_counts[column, value] >= 0.005 * line_count
        assert abs(estimate - exact_counts[column, value]) <= 0.002 * line_count


def test_loaded_order_screening_has_no_false_negatives(spark, folder):
    exact_result = run_sql(
        """
        SELECT order_id, count(*), (order_id IN (SELECT order_id FROM dw_facts)) IS TRUE
        FROM staged_lines WHERE order_id <> 'NULL' GROUP BY order_id
        """,
        folder,
    )
    row_pairs = list(
        zip(
            collect_sorted_rows(jobs.approx_screen_loaded_orders(spark, folder)),
            collect_sorted_rows(exact_result),
            strict=True,
        )
    )
    assert all(
        approx_row[:2] == exact_row[:2] and approx_row[2] >= exact_row[2]
        for approx_row, exact_row in row_pairs
    )
    false_positive_flags = [
        approx_row[2] for approx_row, exact_row in row_pairs if not exact_row[2]
    ]
    assert sum(false_positive_flags) <= max(5, 0.01 * len(false_positive_flags))
