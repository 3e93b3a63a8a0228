"""DuckDB SQL for the final state of each live table."""

from tallywharf.plans.change_capture_sql import APPLY_EMPLOYEE_CHANGES
from tallywharf.plans.tagging_sql import CURRENT_TAG_REFERENCES

WEEKLY_TOTALS = """
    SELECT date_trunc('week', payment_date)::DATE AS payment_date, card_type,
           count(*) AS payment_count, sum(amount_spent)::BIGINT AS amount
    FROM payments WHERE payment_date IS NOT NULL GROUP BY 1, 2
"""

CURRENT_TAGS = CURRENT_TAG_REFERENCES

EMPLOYEE_REPLICA = (
    f"SELECT employee_id, dept, job_title FROM ({APPLY_EMPLOYEE_CHANGES})"
)
