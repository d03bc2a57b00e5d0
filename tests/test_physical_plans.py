"""Tests for physical plan properties that matter at scale but are not observable in results on small tables."""

import re
from unittest.mock import Mock

import pytest

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.ingest.jobs import clean_order_messages, preview_staged_lines
from salesmart.market.jobs import type_intraday_bars
from salesmart.operators import joins
from salesmart.operators.joins import can_broadcast, lookup_join, measured
from salesmart.reports.jobs import monthly_sales_growth, top_products_per_market
from salesmart.warehouse.dimensions import customer_dimension
from salesmart.warehouse.integrity import find_key_violations
from salesmart.warehouse.model import STAR_TABLES
from salesmart.warehouse.star import DIMENSION_BUILDERS, described_facts
from tests.support import NO_BROADCAST, get_query_plan, settings


@pytest.fixture
def lines(spark, sample_folder):
    return read_table(spark, sample_folder, "staged_lines")


def test_star_schema_builds_without_joins_when_broadcast_is_disabled(spark, lines):
    with settings(spark, NO_BROADCAST):
        assert not any(
            re.search("Join|file_path", get_query_plan(build(lines)))
            for build in DIMENSION_BUILDERS.values()
        )


def test_key_checks_scan_each_table_once_and_shuffle_once(spark, sample_folder):
    plan = get_query_plan(
        find_key_violations(StoredWarehouse(spark, sample_folder), STAR_TABLES)
    )
    assert (
        plan.count("ReadSchema") == len(STAR_TABLES)
        and plan.count("hashpartitioning") == 1
    )


def test_star_join_detects_all_hot_keys_in_one_pass(spark, sample_folder, monkeypatch):
    commonest_values_spy = Mock(wraps=joins.commonest_values)
    monkeypatch.setattr(joins, "commonest_values", commonest_values_spy)
    with settings(spark, NO_BROADCAST):
        described_facts(StoredWarehouse(spark, sample_folder))
    assert commonest_values_spy.call_count == 1


def test_dimensions_use_partial_aggregation_and_shuffle_once(lines):
    plan = get_query_plan(customer_dimension(lines))
    assert "partial_max" in plan and plan.count("hashpartitioning") == 1


def test_joining_small_aggregate_does_not_shuffle_large_table(spark, lines):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        market_counts_df = lines.groupBy("market").count()
        assert not can_broadcast(market_counts_df)
        assert not re.search(
            r"\bExchange",
            get_query_plan(lookup_join(lines, measured(market_counts_df), ["market"])),
        )
        assert not can_broadcast(measured(lines.groupBy("order_id").count()))


def test_top_products_limit_is_applied_before_shuffle(spark, sample_folder):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(top_products_per_market(spark, sample_folder)),
    )


def test_preview_avoids_global_sort(spark, sample_folder):
    assert "TakeOrderedAndProject" in get_query_plan(
        preview_staged_lines(spark, sample_folder)
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_folder):
    plan = get_query_plan(monthly_sales_growth(spark, sample_folder))
    assert (
        "ReadSchema: struct<order_date:date,market:string,category:string,sales:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


def test_endpoint_and_http_status_filters_are_pushed_down(spark, sample_folder):
    plan = get_query_plan(type_intraday_bars(spark, sample_folder))
    assert "EqualTo(endpoint,intraday)" in plan and "EqualTo(http_status,200)" in plan


def test_filtered_messages_are_parsed_only_once(spark, sample_folder):
    lines_df = clean_order_messages(spark, sample_folder).filter(
        "sales > 0 AND market != 'NULL'"
    )
    assert get_query_plan(lines_df).count("from_json(") == 1
