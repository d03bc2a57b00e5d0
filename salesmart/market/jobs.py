"""Market data jobs that read from a data directory, using its recorded responses in place of the live API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.data_folder import read_table
from salesmart.market import (
    answers,
    cross_section,
    fetching,
    history,
    indicators,
    resampling,
    validation,
)
from salesmart.operators.columns import union_all
from salesmart.runtime import new_scratch_path, write_scratch_table
from salesmart.schemas import BAR_KEY_SCHEMA
from salesmart.sources.market_service import RecordedService


def ingest_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each listed symbol's five-minute series into Parquet staging, one row of strings per entry."""
    symbol_list = read_table(spark, data_dir, "symbol_list")
    service = RecordedService(_read_responses(spark, data_dir))
    return fetching.fetch_intraday(
        symbol_list, service, new_scratch_path(spark, "intraday")
    ).rows


def fetch_company_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each listed symbol's company record into CSV, and return every symbol with its fetch status."""
    symbol_list = read_table(spark, data_dir, "symbol_list")
    service = RecordedService(_read_responses(spark, data_dir))
    companies, missing_symbols = fetching.fetch_overviews(
        symbol_list, service, new_scratch_path(spark, "overviews")
    )
    return union_all([missing_symbols, companies.withColumn("status", F.lit("ok"))])


def plan_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of symbols whose company overview request must be retried."""
    retries = fetching.get_symbols_to_retry(
        read_table(spark, data_dir, "symbol_list"), _read_responses(spark, data_dir)
    )
    return write_scratch_table(retries, "retries")


def report_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests by outcome, to distinguish outages from quota exhaustion."""
    return answers.count_daily_outcomes(_read_responses(spark, data_dir))


def type_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every fetched series into typed bars, dropping entries without a valid timestamp."""
    return answers.parse_bars(_read_responses(spark, data_dir)).drop("fetched_at")


def flatten_overview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the quarterly figures in each company record into one row per quarter."""
    return answers.extract_quarterly_figures(_read_responses(spark, data_dir))


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched series into a copy of the bar history, and return each bar with its merge action."""
    table = history.get_history_table(spark, new_scratch_path(spark, "bar_history"))
    table.write(_read_current_bars(spark, data_dir))
    previous_partitions = table.partitions()
    actions = history.upsert_bars(
        table, answers.parse_bars(_read_responses(spark, data_dir))
    )
    return history.read_with_merge_actions(table, actions, previous_partitions)


def validate_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the current bars with missing, invalid or anomalous values, and return one row per violation."""
    quarantine_result = validation.quarantine_bars(
        _read_current_bars(spark, data_dir), new_scratch_path(spark, "validated_bars")
    )
    return quarantine_result.rejected.select(
        *BAR_KEY_SCHEMA, F.explode("violations").alias("violation")
    )


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to daily bars, with a volume-weighted price and the previous close."""
    return resampling.resample_daily(_read_current_bars(spark, data_dir))


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each symbol's trading days to a full five-minute grid, forward-filling the close across gaps."""
    return resampling.fill_gaps(_read_current_bars(spark, data_dir))


def rolling_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's moving average, standard deviation and price channel over the last 20 bars."""
    return indicators.with_rolling_statistics(_read_current_closes(spark, data_dir))


def bar_exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages of the close over each symbol's full history."""
    return indicators.with_exponential_averages(_read_current_closes(spark, data_dir))


def sector_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sector's daily traded value, using the sector from each symbol's latest company record."""
    companies = answers.get_latest_company_records(_read_responses(spark, data_dir))
    return cross_section.compute_sector_turnover(
        _read_current_bars(spark, data_dir), companies
    )


def symbol_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta and correlation from five-minute returns."""
    return cross_section.compute_market_betas(_read_current_closes(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_bars(read_table(spark, data_dir, "staged_bars"))


def _read_current_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_current_closes(read_table(spark, data_dir, "staged_bars"))
