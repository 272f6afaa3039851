"""DuckDB SQL for the final results of the streams in `pages`."""

from playshelf.plans.inputs_sql import (
    COUNTED_SESSIONS,
    PERSONAL_SHELVES,
    POPULAR_SHELF,
    VALID_REQUESTS,
)

PAGE_RESPONSES = f"""
    SELECT request_id, user_id, coalesce(personal, []) AS personal,
           (SELECT coalesce(list(app_id ORDER BY pos), []) FROM ({POPULAR_SHELF})) AS popular
    FROM ({VALID_REQUESTS})
    LEFT JOIN (SELECT user_id, list(app_id ORDER BY pos) AS personal FROM ({PERSONAL_SHELVES}) GROUP BY ALL)
        USING (user_id)"""

HITS = f"""
    SELECT request_id, app_id, user_id, pos, count(*) AS n_sessions, sum(minutes_played)::BIGINT AS total_minutes
    FROM ({VALID_REQUESTS}) JOIN ({PERSONAL_SHELVES}) USING (user_id) JOIN ({COUNTED_SESSIONS}) USING (user_id, app_id)
    WHERE started_at >= requested_at AND started_at < requested_at + INTERVAL 7 DAY GROUP BY ALL"""
