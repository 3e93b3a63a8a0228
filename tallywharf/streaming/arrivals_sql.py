"""DuckDB SQL for the final state of the flattened monarchs table."""

from tallywharf.plans.monarchs_sql import MONARCHS_CTE, json_date, json_text

FLATTENED_MONARCHS = f"""
    WITH {MONARCHS_CTE}
    SELECT file_path, era_index, house_index, monarch_index + 1 AS inter_house_id, {json_text("era_doc", "Era")} AS era,
           {json_text("house_doc", "House")} AS house, {json_text("monarch", "Name")} AS name,
           {json_date("Birth")} AS birth, {json_date("Death")} AS death
    FROM monarchs
"""
