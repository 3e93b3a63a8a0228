"""Weekly aggregations of integer amounts. Weeks run from Monday to Sunday and are keyed by their start date."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywharf.functions.calendar import week_start

# Beyond this magnitude, a double cannot represent every integer exactly.
_EXACT_DOUBLE_LIMIT = 1 << 53


def truncate_to_week(df: DataFrame, date_col: str) -> DataFrame:
    """Truncate ``date_col`` to the Monday of its week, dropping rows where it is null."""
    return df.filter(F.isnotnull(date_col)).withColumn(date_col, week_start(date_col))


def overflow_safe_sum(amount_col: str) -> Column:
    """Sum as an exact decimal so that partial aggregates cannot overflow, regardless of row order."""
    return F.sum(F.col(amount_col).cast("decimal(28,0)"))


def weekly_totals(
    df: DataFrame,
    date_col: str,
    amount_col: str,
    start_date: date | None = None,
    end_date: date | None = None,
    as_type: str = "bigint",
) -> DataFrame:
    """Sum ``amount_col`` for each non-empty week that starts between ``start_date`` and ``end_date``, inclusive.

    The range selects whole weeks, and either bound may be omitted. The filter is applied to the original date column
    to allow predicate pushdown.
    """
    if start_date and end_date and start_date > end_date:
        raise ValueError(
            f"the lower date {start_date} lies after the upper date {end_date}"
        )
    date_type = df.schema[date_col].dataType
    if start_date:
        df = df.filter(
            F.col(date_col)
            >= week_start(F.date_add(F.lit(start_date), 6)).cast(date_type)
        )
    if end_date:
        df = df.filter(
            F.col(date_col) < F.date_add(week_start(F.lit(end_date)), 7).cast(date_type)
        )
    return (
        truncate_to_week(df, date_col)
        .groupBy(date_col)
        .agg(overflow_safe_sum(amount_col).cast(as_type).alias("amount"))
    )


def week_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with the ``first_week`` and ``last_week`` that span all the data."""
    return df.agg(
        week_start(F.min(date_col)).alias("first_week"),
        week_start(F.max(date_col)).alias("last_week"),
    )


def weekly_quantiles(
    df: DataFrame,
    date_col: str,
    amount_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each week's ``row_count`` and named approximate quantiles using a mergeable sketch.

    Each estimate is an actual amount from that week, with a relative rank error of at most ``rank_error``.
    """
    amounts = truncate_to_week(df.filter(F.isnotnull(amount_col)), date_col).select(
        date_col, F.col(amount_col).alias("amount")
    )
    probabilities = list(quantiles.values())
    sketch = F.percentile_approx(
        F.col("amount").cast("double"), probabilities, int(1 / rank_error)
    )
    weeks = amounts.groupBy(date_col).agg(
        F.count("*").alias("row_count"), sketch.alias("estimates")
    )
    estimates = weeks.select(
        date_col, "row_count", F.posexplode("estimates").alias("slot", "estimate")
    )
    estimates = estimates.withColumn(
        "rank", F.ceil(F.get(F.lit(probabilities), "slot") * F.col("row_count"))
    )
    quantile_columns = (
        F.max(F.when(F.col("slot") == index, F.col("amount"))).alias(name)
        for index, name in enumerate(quantiles)
    )
    return (
        _recover_exact_amounts(estimates, amounts, date_col)
        .groupBy(date_col, "row_count")
        .agg(*quantile_columns)
    )


def weekly_forecast(
    df: DataFrame, keys: Sequence[str], date_col: str, amount_col: str, weeks_ahead: int
) -> DataFrame:
    """Fit a linear regression to each key's weekly totals and forecast the weeks after the last week in the data.

    Weeks without rows are treated as missing, not zero, and each key needs at least two weeks of data. The output
    includes ``forecast_amount``, the slope ``weekly_trend`` and the number of ``training_weeks``.
    """
    valid_df = truncate_to_week(df.dropna(subset=[*keys, amount_col]), date_col)
    totals = valid_df.groupBy(*keys, date_col).agg(
        overflow_safe_sum(amount_col).alias("total")
    )
    epoch_week = F.unix_date(date_col) / 7
    trends = totals.groupBy(*keys).agg(
        F.regr_slope("total", epoch_week).alias("weekly_trend"),
        F.count("*").alias("training_weeks"),
        F.avg(epoch_week).alias("mean_week"),
        (F.sum("total").cast("double") / F.count("*")).alias("mean_total"),
    )
    last_week = valid_df.agg(F.max(date_col)).scalar()
    horizons = trends.filter("training_weeks > 1").withColumn(
        "ahead", F.explode(F.lit(list(range(1, weeks_ahead + 1))))
    )
    forecast = F.col("mean_total") + F.col("weekly_trend") * (
        epoch_week - F.col("mean_week")
    )
    return horizons.withColumn(
        date_col, F.date_add(last_week, F.col("ahead") * 7)
    ).select(
        *keys,
        date_col,
        forecast.alias("forecast_amount"),
        "weekly_trend",
        "training_weeks",
    )


def _recover_exact_amounts(
    estimates: DataFrame, amounts: DataFrame, date_col: str
) -> DataFrame:
    """Map double estimates back to exact amounts. If a quantile yields several rows, the caller must take the maximum.

    Beyond 2^53, up to 2,048 amounts round to the same double. These rare amounts are ranked exactly, which is cheap
    because they lie in the tails of their week's distribution.
    """
    large_amounts = amounts.filter(
        f"amount >= {_EXACT_DOUBLE_LIMIT} OR amount <= -{_EXACT_DOUBLE_LIMIT}"
    )
    value_counts = (
        large_amounts.groupBy(date_col, "amount")
        .count()
        .withColumn("estimate", F.col("amount").cast("double"))
    )
    week_window = Window.partitionBy(date_col)
    value_counts = value_counts.withColumns(
        {
            "at_most": F.sum("count").over(week_window.orderBy("amount")),
            "at_least": F.sum("count").over(week_window.orderBy(F.desc("amount"))),
            "least": F.min("amount").over(Window.partitionBy(date_col, "estimate")),
        }
    )
    count_below = "IF(amount < 0, at_most - count, row_count - at_least)"
    candidates = estimates.join(value_counts, [date_col, "estimate"], "left")
    candidates = candidates.filter(
        f"amount IS NULL OR amount = least OR {count_below} < rank"
    )
    return candidates.withColumn(
        "amount", F.expr("coalesce(amount, try_cast(estimate AS bigint))")
    )
