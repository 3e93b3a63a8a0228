"""DuckDB SQL equivalents of the employee load, update and nesting plans."""

SCAN_PARQUET_TYPED_FIELDS = """
    SELECT NULL::BIGINT AS id, employee_id::VARCHAR AS employee_code, first_name, last_name, email, dept, job_title
    FROM employees
"""

INSERT_WITH_LENGTH_LIMITS = """
    SELECT employee_id, first_name, last_name, email, job_title, NULL::VARCHAR AS alias FROM employees
    WHERE greatest(0, length(first_name), length(last_name), length(email), length(job_title)) <= 50
"""

BULK_UPDATE_WHERE = (
    "SELECT * REPLACE (if(dept = 'Dispatch', 'Marketing', dept) AS dept) FROM employees"
)

NEST_EMPLOYEES_BY_JOB = """
    SELECT dept, job_title, country, count(*) AS headcount,
           list(struct_pack(employee_id, first_name, last_name)
                ORDER BY employee_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) AS members
    FROM employees GROUP BY dept, job_title, country
"""
