"""DuckDB reference queries for the jobs in `extract`."""

from playshelf.plans.inputs_sql import IN_INT32_RANGE, ID_OFFSET, PLAYED

EXTRACTED_ROWS = PLAYED

CLASSIFIED_LINES = rf"""
    SELECT *, regexp_replace(line, '\r$', '') AS text,
           [trim(field, ' ') FOR field IN string_split(text, e'\t')] AS fields,
           [try_cast(field AS BIGINT) FOR field IN fields] AS numbers,
           CASE WHEN text IN ('', e'user_id\tapp_id\tplaytime_forever') THEN 'skipped'
                WHEN len(fields) != 3 THEN 'field_count'
                WHEN list_has_any(fields, ['', 'NULL', '\N']) THEN 'missing_value'
                WHEN NOT list_bool_and([regexp_full_match(field, '-?[0-9]+') FOR field IN fields]) THEN 'not_integer'
                WHEN numbers[1]::HUGEINT - {ID_OFFSET} {IN_INT32_RANGE} AND numbers[2] {IN_INT32_RANGE} AND numbers[3] {IN_INT32_RANGE} THEN 'good'
                ELSE 'out_of_range' END AS verdict
    FROM export_lines"""

LOADED_ROWS = f"""
    SELECT numbers[1] AS user_id, (numbers[1] - {ID_OFFSET})::INT AS user_idx, numbers[2] AS app_id,
           numbers[3]::INT AS playtime_forever
    FROM ({CLASSIFIED_LINES}) WHERE verdict = 'good'"""

QUARANTINED_LINES = f"""
    SELECT file_name, line_no, verdict AS reason, line
    FROM ({CLASSIFIED_LINES}) WHERE verdict NOT IN ('good', 'skipped')"""

_MINUTES_PER_PAIR = "SELECT user_id, app_id, list_sort(list(playtime_forever)) AS minutes FROM ({}) GROUP BY ALL"
EXPORT_DIFFERENCES = f"""
    SELECT user_id, app_id,
           CASE WHEN e.minutes IS NULL THEN 'not_exported' WHEN s.minutes IS NULL THEN 'not_in_source'
                ELSE 'changed' END AS status,
           coalesce(len(s.minutes), 0) AS n_source, coalesce(len(e.minutes), 0) AS n_export,
           list_max(s.minutes) AS source_minutes, list_max(e.minutes) AS export_minutes
    FROM ({_MINUTES_PER_PAIR.format(PLAYED)}) s
    FULL JOIN ({_MINUTES_PER_PAIR.format(LOADED_ROWS)}) e USING (user_id, app_id)
    WHERE s.minutes IS DISTINCT FROM e.minutes"""
