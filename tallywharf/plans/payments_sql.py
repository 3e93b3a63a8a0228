"""DuckDB SQL equivalents of the payment reports."""

_WEEK = "date_trunc('week', payment_date)::DATE"

WEEKLY_TOTALS_IN_RANGE = f"""
    SELECT {_WEEK} AS payment_date, sum(amount_spent)::BIGINT AS amount
    FROM payments WHERE {_WEEK} BETWEEN DATE '2021-02-03' AND DATE '2021-11-24' GROUP BY 1
"""

PAYMENT_WEEK_RANGE = (
    f"SELECT min({_WEEK}) AS first_week, max({_WEEK}) AS last_week FROM payments"
)

FORECAST_WEEKLY_TOTALS = f"""
    WITH totals AS (
        SELECT card_type, {_WEEK} AS monday, sum(amount_spent) AS total FROM payments
        WHERE payment_date IS NOT NULL AND card_type IS NOT NULL AND amount_spent IS NOT NULL GROUP BY ALL),
    timed AS (SELECT *, max(monday) OVER () AS last_monday, (monday - last_monday) / 7 AS week FROM totals),
    fitted AS (
        SELECT card_type, last_monday, regr_slope(total, week) AS weekly_trend, regr_intercept(total, week) AS latest,
               count(*) AS training_weeks
        FROM timed GROUP BY ALL HAVING training_weeks > 1)
    SELECT card_type, last_monday + 7 * ahead::INTEGER AS payment_date,
           latest + weekly_trend * ahead AS forecast_amount,
           weekly_trend, training_weeks
    FROM fitted, range(1, 5) weeks(ahead)
"""

NUMBER_PAYMENTS_GLOBALLY = """
    SELECT row_number() OVER (
        ORDER BY payment_date NULLS LAST, id NULLS LAST, card_type NULLS LAST, amount_spent NULLS LAST) AS row_id, *
    FROM payments
"""
