"""Fetch data for a list of symbols. Raw responses are persisted first so downstream steps never repeat API calls."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.market import answers
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.joins import lookup_join, measured
from salesmart.runtime import materialise
from salesmart.sources.files import write_csv, write_parquet
from salesmart.sources.market_service import INTRADAY_ENDPOINT, OVERVIEW, MarketService


class FetchResult(NamedTuple):
    """The stored rows, and the symbols that returned no data with a ``status`` of ``failed`` or ``unanswered``."""

    rows: DataFrame
    missed: DataFrame


def get_distinct_symbols(symbol_list: DataFrame) -> DataFrame:
    return drop_null_keys(symbol_list, "symbol").select("symbol").distinct()


def fetch_intraday(
    symbol_list: DataFrame,
    service: MarketService,
    output_dir: str,
    series_format: answers.SeriesFormat = answers.FIVE_MINUTE_SERIES,
) -> FetchResult:
    """Overwrite the Parquet staging data in ``output_dir`` with each listed symbol's latest series, as strings."""
    symbols = get_distinct_symbols(symbol_list)
    responses = write_parquet(
        service.fetch(INTRADAY_ENDPOINT, symbols), f"{output_dir}/answers"
    )
    series = materialise(answers.get_latest_series(responses, series_format))
    entries = write_parquet(
        answers.explode_series_entries(series, series_format), f"{output_dir}/bars"
    )
    return FetchResult(
        entries,
        write_parquet(
            _find_missing_symbols(symbols, responses, series), f"{output_dir}/missed"
        ),
    )


def fetch_overviews(
    symbol_list: DataFrame, service: MarketService, output_dir: str
) -> FetchResult:
    """Overwrite the CSV dataset in ``output_dir`` with one company record per listed symbol."""
    symbols = get_distinct_symbols(symbol_list)
    responses = write_parquet(service.fetch(OVERVIEW, symbols), f"{output_dir}/answers")
    # CSV reads empty strings back as null. Restore them, since an empty string is a valid symbol.
    companies = write_csv(
        answers.get_latest_company_records(responses), f"{output_dir}/companies"
    ).fillna({"symbol": ""})
    return FetchResult(
        companies,
        write_parquet(
            _find_missing_symbols(symbols, responses, companies), f"{output_dir}/missed"
        ),
    )


def get_symbols_to_retry(symbol_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listed symbols that have no overview response, or whose latest response is unusable.

    ``failure_count`` counts the responses since the last usable one. The result can be used as the next symbol list.
    """
    attempt_key = F.struct(*answers.RECENCY_COLUMNS)
    attempts = materialise(
        answers.parse_overview_responses(responses).select(
            "symbol", *answers.RECENCY_COLUMNS, "http_status", "is_usable"
        )
    )
    last_successes = measured(
        attempts.filter("is_usable")
        .groupBy("symbol")
        .agg(F.max(attempt_key).alias("success"))
    )
    since_last_success = lookup_join(attempts, last_successes, ["symbol"]).filter(
        F.isnull("success") | (attempt_key >= F.col("success"))
    )
    last_attempts = get_latest_per_key(
        since_last_success,
        ["symbol"],
        [*answers.RECENCY_COLUMNS, "http_status", "is_usable", "success"],
        F.count_if(~F.col("is_usable")).alias("failures"),
    )
    return (
        get_distinct_symbols(symbol_list)
        .join(last_attempts, "symbol", "left")
        .filter("is_usable IS NOT TRUE")
        .selectExpr(
            "symbol",
            "zeroifnull(failures) AS failure_count",
            "fetched_at AS last_attempt_at",
            "http_status AS last_status",
            "success.fetched_at AS last_success_at",
        )
    )


def _find_missing_symbols(
    symbols: DataFrame, responses: DataFrame, fetched: DataFrame
) -> DataFrame:
    symbols_with_response = responses.select(
        "symbol", F.lit("failed").alias("status")
    ).distinct()
    missing_symbols = symbols.join(fetched.select("symbol"), "symbol", "left_anti")
    return missing_symbols.join(symbols_with_response, "symbol", "left").fillna(
        {"status": "unanswered"}
    )
