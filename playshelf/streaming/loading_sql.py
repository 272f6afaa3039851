"""DuckDB SQL equivalents of the final results of the streaming jobs in `loading`."""

from playshelf.plans.extract_sql import CLASSIFIED_LINES
from playshelf.plans.inputs_sql import COUNTED_SESSIONS, LIBRARIES

FILE_AUDIT = f"""
    SELECT file_name, count(*) FILTER (verdict = 'skipped') AS n_skipped, count(*) FILTER (verdict = 'good') AS n_good,
           count(*) - n_skipped - n_good AS n_quarantined,
           coalesce(sum(numbers[3]) FILTER (verdict = 'good'), 0)::BIGINT AS total_minutes
    FROM ({CLASSIFIED_LINES}) GROUP BY file_name"""

SESSION_TOTALS = f"""
    SELECT user_id, app_id, sum(minutes_played)::BIGINT AS total_minutes, count(*) AS n_sessions,
           max(started_at) AS last_started_at
    FROM ({COUNTED_SESSIONS}) GROUP BY ALL HAVING total_minutes >= 5"""

CURRENT_LIBRARIES = f"SELECT user_id, fetch_id, app_ids FROM ({LIBRARIES})"
