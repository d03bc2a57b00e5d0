"""Customer reports: RFM scores, cohort retention and rolling activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_number, month_start
from salesmart.functions.numbers import make_sum_struct, exact_sum, total
from salesmart.functions.text import all_known
from salesmart.operators.groups import sum_by
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import materialise


def compute_rfm_scores(lines: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score recency, frequency and spending from 1 to ``num_quantiles`` by the share of customers ranked lower."""
    customers = materialise(
        lines.filter(all_known("customer_id", "order_id") & F.isnotnull("order_date"))
        .groupBy("customer_id")
        .agg(
            F.max(F.unix_date("order_date")).alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            exact_sum("sales").alias("sales"),
        )
    )
    customer_count, latest_order_day = customers.agg(
        F.count("*"), F.zeroifnull(F.max("last_day"))
    ).first()
    measures = [
        make_sum_struct(F.col("last_day")),
        make_sum_struct(F.col("order_count")),
        F.col("sales"),
    ]
    scores = _compute_quantile_scores(
        customers, customer_count, measures, num_quantiles
    )
    return customers.select(
        "customer_id",
        (latest_order_day - F.col("last_day")).alias("recency_days"),
        "order_count",
        F.col("sales.amount").alias("sales"),
        *(
            score.alias(f"{name}_score")
            for name, score in zip(["recency", "frequency", "spending"], scores)
        ),
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first order month."""
    customer_months = (
        lines.filter(all_known("customer_id") & F.isnotnull("order_date"))
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(total("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", month_number("order_month") - month_number("cohort_month")
        )
    )
    cohorts = sum_by(
        customer_months,
        ["cohort_month", "months_since"],
        ["sales"],
        F.count("*").alias("active_customers"),
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "sales",
    )


def compute_rolling_activity(lines: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact distinct customers and sales over the trailing ``window_days``, per market and order date.

    A customer is active from each order date until their next one, or until that date leaves the window. A running
    sum of interval starts minus ends gives the distinct count without exploding customers into every window.
    """
    customer_days = (
        lines.filter(all_known("market", "customer_id") & F.isnotnull("order_date"))
        .groupBy("market", "customer_id", F.unix_date("order_date").alias("day"))
        .agg(total("sales").alias("sales"))
    )
    next_order_day = F.lead("day").over(
        Window.partitionBy("market", "customer_id").orderBy("day")
    )
    events = customer_days.withColumn(
        "end_day", F.least(next_order_day, F.col("day") + window_days)
    ).selectExpr(
        "market",
        "stack(2, day, 1, 0, sales, end_day, 0, 1, 0D) AS (day, starts, ends, sales)",
    )
    market_window = Window.partitionBy("market").orderBy("day")
    daily_activity = sum_by(
        events, ["market", "day"], ["starts", "ends", "sales"]
    ).select(
        "market",
        F.date_from_unix_date("day").alias("order_date"),
        F.col("starts").alias("day_customers"),
        F.sum(F.col("starts") - F.col("ends"))
        .over(market_window)
        .alias("window_customers"),
        F.sum("sales")
        .over(market_window.rangeBetween(1 - window_days, 0))
        .alias("window_sales"),
    )
    return daily_activity.filter("day_customers > 0")


def _compute_quantile_scores(
    df: DataFrame, row_count: int, measures: list[Column], num_quantiles: int
) -> list[Column]:
    """Return a score column per measure: 1 + floor(num_quantiles * share of rows with a lower value).

    The distinct values of all measures are ranked in one sort. Only each score's lower bound is collected.
    """
    counts = (
        df.select(F.posexplode(F.array(*measures)).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    ranked = rank_rows(
        counts, ["measure", "value"], "position", {"rows_so_far": "count"}
    )
    # The running total spans all measures, so subtract row_count for each preceding measure.
    rows_below_sql = f"rows_so_far - count - measure * {row_count}L"
    score_col = F.expr(
        f"int(1 + {num_quantiles} * ({rows_below_sql}) DIV {max(row_count, 1)})"
    ).alias("grade")
    lower_bounds = (
        ranked.groupBy("measure", score_col)
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    candidates = [[F.lit(1)] for _ in measures]
    for index, score, bound in lower_bounds:
        candidates[index].append(
            F.when(
                measures[index] >= make_sum_struct(F.lit(bound.exact), bound.huge),
                score,
            )
        )
    return [F.array_max(F.array(*scores)) for scores in candidates]
