"""Tests for market data: long histories across block boundaries, repeated merges and other response formats."""

import json
import random
import statistics
from datetime import datetime, timedelta

import pytest

from salesmart.data_folder import read_table
from salesmart.market import answers, fetching, history, indicators, validation
from salesmart.market.jobs import upsert_bar_history
from salesmart.schemas import BAR_SCHEMA, BAR_KEY_SCHEMA, RESPONSE_SCHEMA
from salesmart.sources.market_service import RecordedService
from tests.support import (
    NO_BROADCAST,
    create_df,
    collect_sorted_rows,
    settings,
    spark_work,
    write_data_folder,
)

START = datetime(2024, 1, 1)


def create_close_prices_df(spark, prices):
    rows = [
        ("LONG", START + timedelta(minutes=35 * step), price)
        for step, price in enumerate(prices)
    ]
    return create_df(
        spark,
        BAR_KEY_SCHEMA | {"close_price": "double"},
        [*rows, ("SHORT", START, 7.0)],
    )


def at(day, step=0):
    return START + timedelta(days=day, minutes=5 * step)


def make_stored_bar(symbol, bar_time, fetched_at=START):
    return {
        "symbol": symbol,
        "bar_time": bar_time,
        "volume": 0,
        "fetched_at": fetched_at,
    }


def make_series_response(response_id, symbol, bar_times, fetched_at=START):
    """Build a synthetic intraday API response, using the response ID as each bar's volume."""
    body = json.dumps(
        {
            "Time Series (5min)": {
                str(time): {"volume": response_id} for time in bar_times
            }
        }
    )
    return response_id, "intraday", symbol, fetched_at, 200, body


def test_exponential_averages_match_recurrence_across_blocks(spark):
    rng = random.Random(1)
    prices = [1e150] + [
        rng.choice([rng.uniform(9, 11), 1e-3, 5e4]) for _ in range(6000)
    ]
    spans = {"quick": 2, "usual": 26, "sluggish": 900}
    *long_rows, short_row = collect_sorted_rows(
        indicators.with_exponential_averages(
            create_close_prices_df(spark, prices), spans
        )
    )

    assert short_row[2:] == pytest.approx((1, 7, 7, 7, 7))
    assert [row[2] for row in long_rows] == list(range(1, len(prices) + 1))
    for column_index, span in enumerate(spans.values(), start=4):
        alpha, expected = 2 / (span + 1), prices[:1]
        for price in prices[1:]:
            expected.append(alpha * price + (1 - alpha) * expected[-1])
        assert [row[column_index] for row in long_rows] == pytest.approx(
            expected, rel=1e-10
        )


def test_rolling_windows_span_block_boundaries(spark):
    rng = random.Random(2)
    prices = [rng.uniform(9, 11) for _ in range(150)] + [0.1] * 30
    *long_rows, short_row = collect_sorted_rows(
        indicators.with_rolling_statistics(
            create_close_prices_df(spark, prices), length=20, block_size=23
        )
    )

    assert [row[3:] for row in [*long_rows[:19], short_row]] == [(None,) * 4] * 20
    assert len(long_rows) == len(prices)
    for end, row in enumerate(long_rows[19:], start=20):
        window = prices[end - 20 : end]
        assert row[3:] == pytest.approx(
            (
                statistics.mean(window),
                statistics.stdev(window),
                min(window),
                max(window),
            )
        )


def test_upsert_bars_is_idempotent(spark, awkward_folder, tmp_path):
    table = history.get_history_table(spark, f"{tmp_path}/history")
    table.write(history.current_bars(read_table(spark, awkward_folder, "staged_bars")))
    fetched_df = answers.parse_bars(read_table(spark, awkward_folder, "api_responses"))
    history.upsert_bars(table, fetched_df)
    merged_rows = collect_sorted_rows(table.read())
    history.upsert_bars(table, fetched_df)
    assert collect_sorted_rows(table.read()) == merged_rows


def test_reading_merged_history_does_not_shuffle_unchanged_or_new_days(spark, tmp_path):
    bars = [make_stored_bar("A", at(0, step)) for step in range(200)] + [
        make_stored_bar("A", at(1))
    ]
    response = make_series_response(
        1, "A", [at(1), *(at(2, step) for step in range(200))]
    )
    with settings(spark, NO_BROADCAST):
        merged_df = upsert_bar_history(
            spark,
            write_data_folder(tmp_path, staged_bars=bars, api_responses=[response]),
        )
        with spark_work(spark) as metrics:
            assert [row[-1] for row in collect_sorted_rows(merged_df)] == [
                "kept"
            ] * 200 + ["replaced"] + ["inserted"] * 200
    assert metrics["shuffled_rows"] == 2


def test_new_day_bars_are_shuffled_only_to_deduplicate_and_write(spark, tmp_path):
    table = history.get_history_table(spark, f"{tmp_path}/history")
    table.write(create_df(spark, BAR_SCHEMA, [make_stored_bar("A", at(0))]))
    bar_times = [at(0), *(at(1, step) for step in range(1000))]
    fetched_df = create_df(
        spark,
        BAR_SCHEMA | {"response_id": "bigint"},
        [make_stored_bar("A", time) for time in bar_times],
    )
    with settings(spark, NO_BROADCAST), spark_work(spark) as metrics:
        history.upsert_bars(table, fetched_df)
    assert table.read().count() == len(bar_times)
    assert metrics["shuffled_rows"] < 2.5 * len(bar_times)


def test_merge_actions_handle_duplicates_out_of_order_fetches_and_null_keys(
    spark, tmp_path
):
    bars = [make_stored_bar("A", time) for time in (None, at(1), at(1), at(1, 1))]
    bars += [
        make_stored_bar("A", at(0), at(9)),
        make_stored_bar("A", at(1, 2), None),
        make_stored_bar(None, at(1)),
    ]
    responses = [
        make_series_response(1, "A", [at(0), at(1), at(1, 2), at(1, 3), at(2)]),
        make_series_response(2, "A", [at(1), at(2)]),
        make_series_response(3, "A", [at(1, 1), at(2)], at(-1)),
        make_series_response(4, None, [at(1), at(2)]),
    ]
    merged_df = upsert_bar_history(
        spark,
        write_data_folder(tmp_path, staged_bars=bars, api_responses=responses * 2),
    )
    assert collect_sorted_rows(
        merged_df.select(*BAR_KEY_SCHEMA, "volume", "merge_action")
    ) == [
        (None, at(1), 0, "kept"),
        (None, at(1), 4, "kept"),
        (None, at(2), 4, "kept"),
        ("A", None, 0, "kept"),
        ("A", at(0), 0, "kept"),
        ("A", at(1), 2, "replaced"),
        ("A", at(1, 1), 0, "kept"),
        ("A", at(1, 2), 1, "inserted"),
        ("A", at(1, 3), 1, "inserted"),
        ("A", at(2), 2, "inserted"),
    ]


@pytest.mark.parametrize(
    ("tables", "action"),
    [
        ({"staged_bars": [make_stored_bar("A", START)]}, "kept"),
        ({"api_responses": [make_series_response(1, "A", [START])]}, "inserted"),
    ],
)
def test_merge_handles_empty_source_or_target(spark, tmp_path, tables, action):
    merged_df = upsert_bar_history(spark, write_data_folder(tmp_path, **tables))
    assert collect_sorted_rows(merged_df.select(*BAR_KEY_SCHEMA, "merge_action")) == [
        ("A", START, action)
    ]


def test_union_of_valid_and_quarantined_bars_equals_input(
    spark, awkward_folder, tmp_path
):
    bars_df = history.current_bars(read_table(spark, awkward_folder, "staged_bars"))
    valid_df, quarantined_df = validation.quarantine_bars(bars_df, f"{tmp_path}/bars")
    assert collect_sorted_rows(
        valid_df.union(quarantined_df).drop("violations")
    ) == collect_sorted_rows(bars_df)
    assert collect_sorted_rows(valid_df.select("violations").distinct()) == [([],)]


def test_fetch_supports_custom_series_format_and_reports_missing_symbols(
    spark, tmp_path
):
    series_format = answers.SeriesFormat(
        "Time Series (1min)", ("1. open", "2. high", "3. low", "4. close", "5. volume")
    )
    body = json.dumps(
        {series_format.series_key: {"noon": dict(zip(series_format.bar_keys, "12345"))}}
    )
    responses = [
        (1, "intraday", "A", START, 200, body),
        (2, "intraday", "B", START, 200, '{"Note": "Over quota"}'),
    ]
    symbols_df = create_df(spark, {"symbol": "string"}, [("A",), ("B",), ("C",)])
    service = RecordedService(create_df(spark, RESPONSE_SCHEMA, responses))
    bars_df, missing_df = fetching.fetch_intraday(
        symbols_df, service, str(tmp_path), series_format
    )
    assert collect_sorted_rows(bars_df) == [("A", "noon", *"12345")]
    assert collect_sorted_rows(missing_df) == [("B", "failed"), ("C", "unanswered")]


def test_unquoted_json_numbers_are_read_as_written(spark):
    bodies = {
        "intraday": '{"Time Series (5min)": {"2024-01-02 09:30:00": {"open": 1.50, "volume": 20000000.0}}}',
        "overview": '{"Symbol": "A", "MarketCap": 25000000.0, "Quarters": [{"Revenue": 25000000.0}]}',
    }
    rows = [
        {"endpoint": endpoint, "symbol": "A", "http_status": 200, "body": body}
        for endpoint, body in bodies.items()
    ]
    responses_df = create_df(spark, RESPONSE_SCHEMA, rows)
    assert collect_sorted_rows(
        answers.explode_series_entries(responses_df).select("open_text", "volume_text")
    ) == [("1.50", "20000000.0")]
    assert collect_sorted_rows(answers.parse_bars(responses_df).select("volume")) == [
        (20_000_000,)
    ]
    assert collect_sorted_rows(
        answers.get_latest_company_records(responses_df).select("market_cap")
    ) == [(25_000_000,)]
    assert collect_sorted_rows(
        answers.extract_quarterly_figures(responses_df).select("revenue")
    ) == [(25_000_000,)]
