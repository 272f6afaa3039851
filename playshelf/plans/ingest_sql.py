"""DuckDB reference queries for the jobs in `ingest`."""

from playshelf.plans import inputs_sql as inputs

OWNED_GAMES = inputs.OWNED

CATALOG = f"""
    SELECT asked.app_id, offer.app_id IS NOT NULL AS available, name, banner_url, store_id, store_url
    FROM (SELECT DISTINCT app_id FROM detail_responses) asked
    LEFT JOIN ({inputs.AVAILABLE_GAMES}) offer ON asked.app_id = offer.app_id"""

CHARTS = f"""
    SELECT fetch_id, pos, app_id, rank() OVER ({inputs.NEWEST_FIRST}) = 1 AS is_current
    FROM ({inputs.CHART_ENTRIES})"""

REQUEST_STATUSES = (
    f"SELECT request_id, status, user_id, user_idx FROM ({inputs.PARSED_REQUESTS})"
)

_READABLE = {
    "library": inputs.LIBRARY_RESPONSES,
    "detail": inputs.DETAIL_RESPONSES,
    "chart": inputs.CHART_ENTRIES,
}
_RESPONSES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, fetched_at, payload, fetch_id IN (SELECT fetch_id FROM ({query})) AS is_readable
        FROM {source}_responses"""
    for source, query in _READABLE.items()
)
DAILY_OUTCOMES = f"""
    SELECT source, fetched_at::DATE AS fetch_date,
           count(*) FILTER (coalesce(payload, '') = '') AS n_no_body,
           count(*) FILTER (payload != '' AND NOT json_valid(payload)) AS n_not_json,
           count(*) FILTER (is_readable) AS n_readable,
           count(*) FILTER (json_valid(payload) AND NOT is_readable) AS n_no_data
    FROM ({_RESPONSES}) GROUP BY ALL"""
