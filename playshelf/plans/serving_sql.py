"""DuckDB reference queries for the jobs in `serving`."""

from playshelf.plans import inputs_sql as inputs

PAGES = f"""
    SELECT user_id, shelf, pos, {inputs.GRID_COLUMNS}, app_id, name, banner_url, store_url
    FROM (SELECT user_id, 'personal' AS shelf, pos, app_id FROM ({inputs.PERSONAL_SHELVES})
          UNION ALL SELECT user_id, 'popular', pos, app_id FROM ({inputs.REQUESTERS}), ({inputs.POPULAR_SHELF}))
    JOIN ({inputs.AVAILABLE_GAMES}) USING (app_id)"""

REQUESTER_CANDIDATES = f"SELECT user_id, pos, app_id, score FROM ({inputs.CANDIDATES})"

ALL_CANDIDATE_LISTS = f"""
    SELECT user_id, list(app_id ORDER BY pos) AS app_ids, list(score ORDER BY pos) AS scores
    FROM ({inputs.select_top_games(inputs.USER_VECTORS, 100)}) GROUP BY user_id"""

SHORTLISTS = (
    f"SELECT user_id, pos, candidate_pos, app_id, score FROM ({inputs.SHORTLISTS})"
)

DETAILS_TO_FETCH = f"""
    SELECT app_id, coalesce(n_users, 0) AS n_users, pos IS NOT NULL AS on_chart, last_read_at,
           'https://store.example/api/appdetails?appids=' || app_id AS details_url
    FROM (SELECT app_id, count(*) AS n_users FROM ({inputs.SHORTLISTS}) GROUP BY ALL)
    FULL JOIN (FROM ({inputs.CHART}) WHERE pos <= 10) USING (app_id)
    LEFT JOIN (SELECT app_id, max(fetched_at) AS last_read_at FROM ({inputs.DETAIL_RESPONSES}) GROUP BY ALL)
        USING (app_id)
    WHERE last_read_at IS NULL OR last_read_at < TIMESTAMP '2024-03-01'"""

_REFILL_ORDER = f"""
    FROM (SELECT user_id, app_id, 'model' AS source, -{inputs.DOT_PRODUCT} AS place
          FROM (FROM ({inputs.REQUESTERS}) JOIN ({inputs.USER_VECTORS}) USING (user_id) WHERE {inputs.IS_NONZERO}) u,
               game_factors g
          UNION ALL SELECT user_id, app_id, 'chart', pos FROM ({inputs.REQUESTERS}), ({inputs.CHART}))
    SEMI JOIN ({inputs.AVAILABLE_GAMES}) USING (app_id) ANTI JOIN ({inputs.OWNED}) USING (user_id, app_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, app_id ORDER BY source DESC) = 1"""
REFILLED_SHELVES = f"""
    SELECT user_id, pos, app_id, source
    FROM ({inputs.select_top_n(_REFILL_ORDER, "user_id", "source DESC, place, app_id", 10)})"""

REASONS = f"""
    WITH directed AS (FROM game_factors WHERE {inputs.IS_NONZERO}), shelves AS ({inputs.PERSONAL_SHELVES}),
    nearest AS (
        SELECT s.user_id, s.pos, o.app_id AS because_app_id, {inputs.cosine_similarity("a.features", "b.features")} AS similarity
        FROM shelves s JOIN ({inputs.OWNED}) o ON s.user_id = o.user_id
        JOIN directed a ON a.app_id = s.app_id JOIN directed b ON b.app_id = o.app_id
        QUALIFY row_number() OVER (PARTITION BY s.user_id, s.pos ORDER BY similarity DESC, because_app_id) = 1)
    SELECT user_id, pos, app_id, because_app_id, similarity FROM shelves LEFT JOIN nearest USING (user_id, pos)"""


def _deduplicate_fetches(responses_sql: str, keys: str) -> str:
    return f"FROM ({responses_sql}) QUALIFY rank() OVER (PARTITION BY {keys} ORDER BY fetch_id DESC) = 1"


_UNOWNED_AS_OF_REQUEST = f"""
    SELECT request_id, r.user_id, requested_at, app_id, pos AS place
    FROM ({inputs.VALID_REQUESTS}) r
    ASOF LEFT JOIN ({_deduplicate_fetches(inputs.LIBRARY_RESPONSES, "user_id, fetched_at")}) l
        ON r.user_id = l.user_id AND requested_at >= l.fetched_at
    JOIN ({inputs.CANDIDATES}) c ON c.user_id = r.user_id
    WHERE list_contains(app_ids, app_id) IS NOT TRUE"""
_AVAILABLE_AS_OF_REQUEST = f"""
    WITH charts AS ({_deduplicate_fetches(inputs.CHART_ENTRIES, "fetched_at")}),
    listed AS (
        SELECT * EXCLUDE (pos), 'personal' AS shelf FROM ({inputs.select_top_n(_UNOWNED_AS_OF_REQUEST, "request_id", "place", 20)})
        UNION ALL
        SELECT request_id, user_id, requested_at, app_id, pos, 'popular'
        FROM ({inputs.VALID_REQUESTS}) ASOF JOIN (SELECT DISTINCT fetch_id, fetched_at FROM charts) f
            ON requested_at >= f.fetched_at
        JOIN charts USING (fetch_id) WHERE pos <= 10)
    SELECT listed.*
    FROM listed ASOF JOIN ({_deduplicate_fetches(inputs.DETAIL_RESPONSES, "app_id, fetched_at")}) d
        ON listed.app_id = d.app_id AND requested_at >= d.fetched_at
    WHERE available"""
IMPRESSIONS = inputs.select_top_n(
    _AVAILABLE_AS_OF_REQUEST, "request_id, shelf", "place", 10
)
REPLAYED_PAGES = f"SELECT request_id, shelf, pos, user_id, app_id FROM ({IMPRESSIONS})"
