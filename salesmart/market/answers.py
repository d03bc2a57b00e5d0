"""Parse market data API responses. Refused requests and truncated bodies can also have HTTP status 200."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date, parse_local_time
from salesmart.functions.numbers import parse_double, parse_whole_number
from salesmart.functions.text import empty_to_null
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.json_objects import (
    flatten_entries,
    flatten_records,
    quote_numbers,
    to_struct_ddl,
    with_parsed_json,
)
from salesmart.schemas import ISO_DATE_PATTERN, PRICE_COLUMNS
from salesmart.sources.market_service import INTRADAY_ENDPOINT, OVERVIEW

# Ordering columns that determine the latest response for a symbol.
RECENCY_COLUMNS = ("fetched_at", "response_id")

BAR_TEXT_COLUMNS = ("open_text", "high_text", "low_text", "close_text", "volume_text")

# Output column names mapped to their JSON keys in the API response.
COMPANY_TEXT_FIELDS = {
    "company_name": "Name",
    "sector": "Sector",
    "exchange_name": "Exchange",
    "description": "Description",
}
QUARTER_FIELDS = {
    "period_end": "PeriodEnd",
    "revenue": "Revenue",
    "net_income": "NetIncome",
}


@dataclass(frozen=True)
class SeriesFormat:
    """The JSON keys of an intraday response's time series and of each bar's open, high, low, close and volume."""

    series_key: str = "Time Series (5min)"
    bar_keys: Sequence[str] = ("open", "high", "low", "close", "volume")


FIVE_MINUTE_SERIES = SeriesFormat()


def get_latest_series(
    responses: DataFrame, series_format: SeriesFormat = FIVE_MINUTE_SERIES
) -> DataFrame:
    """Return each ``symbol`` with the ``body`` of its latest response that contains a series."""
    schema = to_struct_ddl({series_format.series_key: "struct<>"})
    parsed = with_parsed_json(
        _filter_successful_responses(responses, INTRADAY_ENDPOINT),
        "outline",
        "body",
        schema,
    )
    usable = parsed.filter(F.col("outline")[series_format.series_key].isNotNull())
    return get_latest_per_key(usable, ["symbol"], [*RECENCY_COLUMNS, "body"]).drop(
        *RECENCY_COLUMNS
    )


def explode_series_entries(
    responses: DataFrame, series_format: SeriesFormat = FIVE_MINUTE_SERIES
) -> DataFrame:
    """Explode each ``body`` into one row per series entry, with ``time_text`` and the bar's fields as strings."""
    return flatten_entries(
        responses,
        "body",
        [series_format.series_key],
        "time_text",
        dict(zip(BAR_TEXT_COLUMNS, series_format.bar_keys)),
    )


def parse_bars(
    responses: DataFrame, series_format: SeriesFormat = FIVE_MINUTE_SERIES
) -> DataFrame:
    """Parse responses into typed bars. Entries with an invalid timestamp are dropped; other invalid fields are null."""
    metadata_columns = ["response_id", "symbol", "fetched_at"]
    bars = explode_series_entries(
        _filter_successful_responses(responses, INTRADAY_ENDPOINT).select(
            *metadata_columns, "body"
        ),
        series_format,
    ).select(
        *metadata_columns,
        parse_local_time("time_text").alias("bar_time"),
        *(
            parse_double(text_column).alias(price_column)
            for text_column, price_column in zip(BAR_TEXT_COLUMNS, PRICE_COLUMNS)
        ),
        parse_whole_number("volume_text").alias("volume"),
    )
    return drop_null_keys(bars, "bar_time")


def parse_overview_responses(responses: DataFrame) -> DataFrame:
    """Return every overview response with its parsed ``record`` and an ``is_usable`` flag."""
    keys = ["Symbol", "MarketCap", *COMPANY_TEXT_FIELDS.values()]
    overviews = responses.filter(F.col("endpoint") == OVERVIEW)
    parsed = with_parsed_json(
        overviews,
        "record",
        quote_numbers("body"),
        to_struct_ddl(dict.fromkeys(keys, "string")),
    )
    return parsed.withColumn(
        "is_usable", F.expr("http_status <=> 200 AND record.Symbol IS NOT NULL")
    )


def get_latest_company_records(responses: DataFrame) -> DataFrame:
    """Return each symbol's company record from its latest usable response. Empty and unparsable fields are null."""
    latest = get_latest_per_key(
        parse_overview_responses(responses).filter("is_usable"),
        ["symbol"],
        [*RECENCY_COLUMNS, "record"],
    )
    record = F.col("record")
    return latest.select(
        "symbol",
        *(
            empty_to_null(record[key]).alias(name)
            for name, key in COMPANY_TEXT_FIELDS.items()
        ),
        parse_whole_number(record["MarketCap"]).alias("market_cap"),
    )


def extract_quarterly_figures(
    responses: DataFrame,
    record_path: Sequence[str] = ("Quarters",),
    fields: Mapping[str, str] = QUARTER_FIELDS,
) -> DataFrame:
    """Return one row per quarter in each overview response. The first field is a date and the rest are integers."""
    overviews = _filter_successful_responses(responses, OVERVIEW).select(
        "response_id", "symbol", "body"
    )
    period_column, *metric_columns = fields
    typed_columns = {period_column: parse_date(period_column, [ISO_DATE_PATTERN])} | {
        name: parse_whole_number(name) for name in metric_columns
    }
    return flatten_records(
        overviews, "body", record_path, "record_no", fields
    ).withColumns(typed_columns)


def build_response_documents(
    responses: DataFrame, series_format: SeriesFormat = FIVE_MINUTE_SERIES
) -> DataFrame:
    """Return each usable response's ``endpoint`` and its records as a single JSON ``document``.

    An overview is passed through unchanged as one record. A series becomes an array of its object-valued entries,
    each with its key in the ``timestamp`` field.
    """
    overviews = (
        parse_overview_responses(responses)
        .filter("is_usable")
        .selectExpr("endpoint", "body AS document")
    )
    schema = to_struct_ddl({series_format.series_key: "map<string,variant>"})
    parsed = with_parsed_json(
        _filter_successful_responses(responses, INTRADAY_ENDPOINT),
        "outline",
        "body",
        schema,
    )
    series = F.col("outline")[series_format.series_key]

    def to_record(entry: Column) -> Column:
        fields = F.map_filter(
            entry.value.cast("map<string,variant>"), lambda key, _: key != "timestamp"
        )
        return F.map_concat(
            F.create_map(F.lit("timestamp"), entry.key.cast("variant")), fields
        )

    object_entries = F.filter(
        F.map_entries(series),
        lambda entry: F.schema_of_variant(entry.value).startswith("OBJECT"),
    )
    series_documents = parsed.filter(series.isNotNull()).select(
        "endpoint", F.to_json(F.transform(object_entries, to_record))
    )
    return overviews.union(series_documents)


def count_daily_outcomes(
    responses: DataFrame, series_format: SeriesFormat = FIVE_MINUTE_SERIES
) -> DataFrame:
    """Count requests and distinct symbols per day, endpoint and ``outcome``.

    Outcomes are ``no_answer``, ``http_error``, ``broken_body``, ``refused`` (an object missing the data) or ``usable``.
    """
    parsed = with_parsed_json(
        responses,
        "outline",
        "body",
        to_struct_ddl({"Symbol": "string", series_format.series_key: "struct<>"}),
    )
    parsed_body = F.col("outline")
    has_data = F.when(
        F.col("endpoint") == INTRADAY_ENDPOINT,
        parsed_body[series_format.series_key].isNotNull(),
    )
    outcome = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(parsed_body.isNull(), "broken_body")
        .when(has_data.otherwise(parsed_body["Symbol"].isNotNull()), "usable")
        .otherwise("refused")
    )
    return parsed.groupBy(
        F.to_date("fetched_at").alias("fetch_date"),
        "endpoint",
        outcome.alias("outcome"),
    ).agg(
        F.count("*").alias("request_count"),
        F.count_distinct("symbol").alias("symbol_count"),
    )


def _filter_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(
        (F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
    )
