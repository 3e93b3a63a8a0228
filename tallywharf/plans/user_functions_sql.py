"""DuckDB SQL equivalents of the multiply-by-three UDF queries."""

_TRIPLE_EXPR = "try_cast(amount_spent::HUGEINT * 3 AS BIGINT)"

TIMES_THREE_FUNCTION_PARITY = f"""
    SELECT id, amount_spent AS start_int, {_TRIPLE_EXPR} AS sql_result, {_TRIPLE_EXPR} AS python_result FROM payments
"""

TIMES_THREE_BATCHED = (
    f"SELECT id, amount_spent AS start_int, {_TRIPLE_EXPR} AS result FROM payments"
)
