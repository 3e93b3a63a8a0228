"""Card payment reports: weekly totals, quantiles, a trend forecast and chronological row numbering."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.parsing import parse_month_day_year
from tallywharf.operators.ordering import number_rows
from tallywharf.operators.weekly import (
    week_range,
    weekly_forecast,
    weekly_quantiles,
    weekly_totals,
)
from tallywharf.plans.csv_loads import consolidate_files
from tallywharf.sources.csv_files import CsvFeed, read_exports
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import SCHEMAS, read_table


class WeeklyReport(NamedTuple):
    """Weekly totals for the selected range, plus the first and last week of the full dataset (the default range)."""

    totals: DataFrame
    first_week: date | None
    last_week: date | None


def load_weekly_report(
    paths: Sequence[str],
    target: Table,
    start_date: date | None = None,
    end_date: date | None = None,
    multi_line: bool = False,
) -> WeeklyReport:
    """Load clean CSV exports into the typed table ``target`` and compute weekly totals, over all weeks by default.

    Totals are decimals, so they stay exact beyond the 64-bit integer range.
    """
    payments = create_table_as(
        read_exports(target.spark, paths, SCHEMAS["payments"], multi_line), target
    )
    totals = weekly_totals(
        payments,
        "payment_date",
        "amount_spent",
        start_date,
        end_date,
        as_type="decimal(38,0)",
    )
    first_week, last_week = week_range(payments, "payment_date").first()
    return WeeklyReport(totals.orderBy("payment_date"), first_week, last_week)


def load_text_date_totals(feed: CsvFeed, target: Table) -> DataFrame:
    """Load exports with month/day/year date strings, keep the raw strings in ``target`` and return weekly totals.

    Records with unparseable dates remain in the table but are excluded from the totals.
    """
    payments = consolidate_files(feed, target)
    parsed_payments = payments.withColumn(
        "payment_date", parse_month_day_year(payments["payment_date"])
    )
    return weekly_totals(parsed_payments, "payment_date", "amount_spent")


def weekly_totals_in_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2021, 2, 3),
    end_date: date = date(2021, 11, 24),
) -> DataFrame:
    """Return full-week totals for weeks whose Monday falls between ``start_date`` and ``end_date``, inclusive."""
    return weekly_totals(
        read_table(spark, data_dir, "payments"),
        "payment_date",
        "amount_spent",
        start_date,
        end_date,
    )


def payment_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last week with a payment, which form the weekly report's default range."""
    return week_range(read_table(spark, data_dir, "payments"), "payment_date")


def approx_weekly_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's payment count and approximate median and 95th percentile amounts."""
    quantiles = {"median_amount": 0.5, "p95_amount": 0.95}
    weekly_stats = weekly_quantiles(
        read_table(spark, data_dir, "payments"),
        "payment_date",
        "amount_spent",
        quantiles,
    )
    return weekly_stats.withColumnRenamed("row_count", "payment_count")


def forecast_weekly_totals(
    spark: SparkSession, data_dir: str, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast weekly totals for each card type using a linear trend."""
    payments = read_table(spark, data_dir, "payments")
    return weekly_forecast(
        payments, ["card_type"], "payment_date", "amount_spent", weeks_ahead
    )


def number_payments_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment a consecutive ``row_id`` in chronological order, nulls last."""
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("payment_date", "id", "card_type", "amount_spent")
    ]
    return number_rows(read_table(spark, data_dir, "payments"), sort_order, "row_id")
