"""DuckDB reference queries for the jobs in `trending`."""

from playshelf.plans.inputs_sql import (
    COUNTED_SESSIONS,
    GRID_COLUMNS,
    AVAILABLE_GAMES,
    chart,
    select_top_n,
    select_popular_shelf,
)

_TOTALS = f"""
    SELECT app_id, sum(minutes_played)::BIGINT AS total_minutes, count(DISTINCT user_id) AS n_players
    FROM ({COUNTED_SESSIONS}) WHERE started_at >= TIMESTAMP '2024-03-11' AND started_at < TIMESTAMP '2024-03-25'
    GROUP BY ALL"""
SESSION_CHART = f"""
    SELECT pos, app_id, total_minutes, n_players FROM ({select_top_n(_TOTALS, "", "total_minutes DESC, app_id", 100)})"""

SESSION_POPULAR_SHELF = f"""
    SELECT pos, chart_pos, {GRID_COLUMNS}, app_id, name, banner_url, store_url
    FROM ({select_popular_shelf(SESSION_CHART)}) JOIN ({AVAILABLE_GAMES}) USING (app_id)"""

WINDOWED_SESSIONS = f"SELECT *, started_at::DATE + unnest(range(1, 15))::INT AS chart_date FROM ({COUNTED_SESSIONS})"


def select_daily_charts(condition: str = "true") -> str:
    totals_sql = f"""
        SELECT chart_date, app_id, sum(minutes_played)::BIGINT AS total_minutes
        FROM ({WINDOWED_SESSIONS}) WHERE {condition} GROUP BY ALL"""
    ranked_sql = select_top_n(
        totals_sql, "chart_date", "total_minutes DESC, app_id", 100
    )
    return f"SELECT chart_date, pos, app_id, total_minutes FROM ({ranked_sql})"


POINT_IN_TIME_CHARTS = select_daily_charts(
    "arrived_at < chart_date AND chart_date BETWEEN DATE '2024-02-15' AND DATE '2024-04-01'"
)

CHART_COMPARISON = f"""
    SELECT app_id, own.pos AS own_pos, outside.pos AS outside_pos, own.pos - outside.pos AS pos_gap,
           coalesce(own.pos <= 10 AND outside.pos <= 10, false) AS in_both_top_10
    FROM ({SESSION_CHART}) own FULL JOIN ({chart("fetched_at < TIMESTAMP '2024-03-25'")}) outside USING (app_id)"""

EXACT_WINDOW_PLAYERS = f"""
    SELECT chart_date, app_id, count(*) AS n_sessions, count(DISTINCT user_id) AS n_players
    FROM ({WINDOWED_SESSIONS}) GROUP BY ALL"""
