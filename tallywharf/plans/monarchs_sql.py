"""DuckDB SQL equivalents of the monarch archive reports."""


def json_text(document: str, key: str) -> str:
    """Build SQL that extracts the value of ``key`` if it is a string, or NULL otherwise."""
    return f"""CASE WHEN json_type({document}, '$."{key}"') = 'VARCHAR' THEN {document} ->> '$."{key}"' END"""


def json_date(key: str) -> str:
    """Build SQL that parses a monarch field as a yyyy-MM-dd date, or NULL if it is invalid."""
    value_sql = f"""(monarch ->> '$."{key}"')"""
    return rf"CASE WHEN regexp_full_match({value_sql}, '\d{{4}}-\d\d-\d\d') THEN try_cast({value_sql} AS DATE) END"


def _has_value(key: str) -> str:
    return f"""json_type(monarch, '$."{key}"') <> 'NULL'"""


MONARCHS_CTE = """
    eras AS (
        SELECT file_path, unnest(items) AS era_doc, generate_subscripts(items, 1) - 1 AS era_index
        FROM (SELECT file_path,
                     CASE WHEN NOT json_valid(content) THEN []
                          WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]')
                          ELSE [content::JSON] END AS items
              FROM monarch_files)),
    houses AS (
        SELECT * EXCLUDE (items), unnest(items) AS house_doc, generate_subscripts(items, 1) - 1 AS house_index
        FROM (SELECT *, json_extract(era_doc, '$.Houses[*]') AS items FROM eras)),
    monarchs AS (
        SELECT * EXCLUDE (items), unnest(items) AS monarch, generate_subscripts(items, 1) - 1 AS monarch_index
        FROM (SELECT *, json_extract(house_doc, '$.Monarchs[*]') AS items FROM houses))
"""

_INVALID_DATE_COUNT = " + ".join(
    f"count(*) FILTER ({_has_value(key)} AND {json_date(key)} IS NULL)"
    for key in ("Birth", "Start of Reign", "End of Reign", "Death")
)
_NON_ARRAY_NAME_COUNT = " + ".join(
    f"""count(*) FILTER ({_has_value(key)} AND json_type(monarch, '$."{key}"') <> 'ARRAY')"""
    for key in ("Nickname", "Consort/Queen Consort")
)

VALIDATE_MONARCH_FILES = f"""
    WITH {MONARCHS_CTE}
    SELECT file_path, is_json, count(monarch_index) AS monarchs,
           count(house_index) FILTER (monarch_index IS NULL) AS empty_houses,
           {_INVALID_DATE_COUNT} AS bad_dates, {_NON_ARRAY_NAME_COUNT} AS non_array_names
    FROM (SELECT file_path, json_valid(content) AS is_json FROM monarch_files)
    LEFT JOIN houses USING (file_path)
    LEFT JOIN monarchs USING (file_path, era_index, house_index)
    GROUP BY file_path, is_json
"""

FLATTEN_KEEP_CHILDLESS = f"""
    WITH {MONARCHS_CTE}
    SELECT file_path, era_index, house_index, monarch_index, {json_text("eras.era_doc", "Era")} AS era,
           {json_text("houses.house_doc", "House")} AS house, {json_text("monarch", "Name")} AS name
    FROM eras LEFT JOIN houses USING (file_path, era_index) LEFT JOIN monarchs USING (file_path, era_index, house_index)
"""

MONARCH_KEY_PROFILE = f"""
    WITH {MONARCHS_CTE},
    entries AS (SELECT file_path, monarch, unnest(json_keys(monarch)) AS key_name FROM monarchs)
    SELECT key_name,
           CASE json_type(monarch, '$."' || key_name || '"')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
               WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
           count(*) AS monarchs, count(DISTINCT file_path) AS files
    FROM entries GROUP BY ALL
"""

MONARCH_NAMES_AS_ROWS = f"""
    WITH {MONARCHS_CTE},
    lists AS (
        SELECT file_path, era_index, house_index, monarch_index, kind, json_extract(monarch, path) AS given,
               if(json_type(given) = 'ARRAY', json_extract(given, '$[*]'), [given]) AS items
        FROM monarchs, (VALUES ('nickname', '$.Nickname'), ('consort', '$."Consort/Queen Consort"')) kinds(kind, path))
    SELECT * EXCLUDE (item), item ->> '$' AS value
    FROM (SELECT * EXCLUDE (given, items), generate_subscripts(items, 1) - 1 AS name_index, unnest(items) AS item
          FROM lists)
    WHERE json_type(item) = 'VARCHAR'
"""

HOUSE_SUCCESSION_SUMMARY = f"""
    WITH {MONARCHS_CTE},
    reigns AS (
        SELECT {json_text("era_doc", "Era")} AS era, {json_text("house_doc", "House")} AS house,
               {json_text("monarch", "Name")} AS name, {json_date("Start of Reign")} AS began,
               {json_date("End of Reign")} AS ended
        FROM monarchs)
    SELECT era, house, count(*) AS monarchs, min(began) AS first_reign_start, max(ended) AS last_reign_end,
           string_agg(name, ',' ORDER BY began NULLS LAST, name) AS succession
    FROM reigns GROUP BY era, house
"""
