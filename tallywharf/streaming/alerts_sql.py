"""DuckDB SQL for the final state of the alerts table."""

from tallywharf.plans.audit_sql import READS_CTE

SECRET_READS = f"""
    WITH {READS_CTE}
    SELECT query_id, object_id, role_name, user_name, start_time FROM reads SEMI JOIN secrets USING (object_id)
"""
