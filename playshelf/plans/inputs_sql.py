"""DuckDB SQL for the views in `inputs`, used to build the jobs' reference queries.

The queries read the input tables as views of the same names. They are written for clarity rather
than performance, since they exist to validate job results on small datasets.
"""

ID_OFFSET = 76561197960265729
IN_INT32_RANGE = "BETWEEN -2147483648 AND 2147483647"
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], g.features::DOUBLE[])"
GRID_COLUMNS = (
    "((pos - 1) // 5 + 1)::INT AS grid_row, ((pos - 1) % 5 + 1)::INT AS grid_col"
)
ERROR_METRICS = "count(z) AS n_scored, sqrt(avg((prediction - z) ** 2)) AS rmse, sqrt(avg(z * z)) AS zero_rmse"
NEWEST_FIRST = "ORDER BY fetched_at DESC, fetch_id DESC"


def hash_pair(salt: str) -> str:
    return f"('0x' || md5('{salt}:42:' || user_id || ':' || app_id)[:8])::BIGINT"


def cosine_similarity(left: str, right: str) -> str:
    a, b = f"{left}::DOUBLE[]", f"{right}::DOUBLE[]"
    return f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))"


def stats(query: str, keys: str = "app_id") -> str:
    return f"""
        SELECT {keys}, count(*) AS n_rows, avg(playtime_forever) AS mean_minutes,
               stddev_samp(playtime_forever) * (min(playtime_forever) < max(playtime_forever))::INT AS stddev_minutes
        FROM ({query}) GROUP BY ALL"""


def scaled(query: str, is_training: str, keys: str = "app_id") -> str:
    return f"""
        SELECT *, (playtime_forever - mean_minutes) / stddev_minutes AS z
        FROM ({query}) JOIN ({stats(f"FROM ({query}) WHERE {is_training}", keys)}) USING ({keys})
        WHERE stddev_minutes > 0"""


def with_predictions(query: str) -> str:
    return f"""
        SELECT r.*, {DOT_PRODUCT} AS prediction
        FROM ({query}) r JOIN ({USER_VECTORS}) u USING (user_id) JOIN game_factors g USING (app_id)"""


def select_top_n(
    query: str, keys: str, order_by: str, n: int, columns: str = "*"
) -> str:
    partition = f"PARTITION BY {keys}" if keys else ""
    return f"""
        FROM (SELECT {columns}, row_number() OVER ({partition} ORDER BY {order_by})::INT AS pos FROM ({query}) r)
        WHERE pos <= {n}"""


PLAYED = (
    "SELECT user_id, app_id, playtime_forever FROM playtime WHERE playtime_forever >= 5"
)
INTERACTIONS = f"FROM ({PLAYED}) WHERE app_id {IN_INT32_RANGE} AND user_id::HUGEINT - {ID_OFFSET} {IN_INT32_RANGE}"
HOLDOUT = (
    f"SELECT *, {hash_pair('holdout')} >= 3221225472 AS is_test FROM ({INTERACTIONS})"
)
SHARDS = f"""
    SELECT * EXCLUDE (is_test), ({hash_pair("fold")} % 3)::INT AS fold, {hash_pair("inner")} >= 3221225472 AS is_val
    FROM ({HOLDOUT}) WHERE NOT is_test"""
GAME_STATS = stats(INTERACTIONS)
SCALED = scaled(INTERACTIONS, "true")
SCALED_HOLDOUT = scaled(HOLDOUT, "NOT is_test")
SCALED_SHARDS = scaled(SHARDS, "NOT is_val", "fold, app_id")

USER_VECTORS = f"SELECT user_idx + {ID_OFFSET} AS user_id, features FROM user_factors"
IS_NONZERO = "(list_min(features) != 0 OR list_max(features) != 0)"
COUNTED_SESSIONS = "SELECT DISTINCT * FROM play_sessions WHERE app_id IS NOT NULL AND minutes_played > 0"

PARSED_REQUESTS = rf"""
    SELECT request_id, requested_at, status,
           if(status = 'valid', number, NULL)::BIGINT AS user_id,
           if(status = 'valid', number - {ID_OFFSET}, NULL)::INT AS user_idx
    FROM (
        SELECT *, trim(raw_id, e' \t\r\n') AS typed, try_cast(typed AS BIGINT)::HUGEINT AS number,
               CASE WHEN coalesce(typed, '') = '' THEN 'missing'
                    WHEN NOT regexp_full_match(typed, '[+-]?[0-9]+') THEN 'malformed'
                    WHEN number - {ID_OFFSET} {IN_INT32_RANGE} THEN 'valid'
                    ELSE 'out_of_range' END AS status
        FROM (SELECT DISTINCT * FROM page_requests))"""
VALID_REQUESTS = f"SELECT request_id, requested_at, user_id FROM ({PARSED_REQUESTS}) WHERE status = 'valid'"
REQUESTERS = f"SELECT DISTINCT user_id FROM ({VALID_REQUESTS})"

_DOCUMENT = "if(json_valid(payload), payload, NULL) AS document"
LIBRARY_RESPONSES = f"""
    SELECT fetch_id, user_id, fetched_at,
           list_sort(list_distinct([
               try_cast(id AS BIGINT) FOR id IN json_extract(document, '$.response.games[*].appid')
               IF json_type(id) IN ('BIGINT', 'UBIGINT')])) AS app_ids
    FROM (SELECT *, {_DOCUMENT} FROM library_responses)
    WHERE json_type(document, '$.response.games') = 'ARRAY'"""
DETAIL_RESPONSES = f"""
    SELECT fetch_id, app_id, fetched_at,
           ((answer ->> 'success') = 'true' AND json_type(answer, '$.data') = 'OBJECT') IS TRUE AS available,
           if(available, answer ->> '$.data.name', NULL) AS name,
           if(available, answer ->> '$.data.header_image', NULL) AS banner_url,
           if(available AND json_type(answer, '$.data.store_appid') IN ('BIGINT', 'UBIGINT'),
              try_cast(answer ->> '$.data.store_appid' AS BIGINT), NULL) AS store_id
    FROM (SELECT *, {_DOCUMENT}, json_extract(document, '$."' || app_id || '"') AS answer FROM detail_responses)
    WHERE json_type(answer, '$.success') = 'BOOLEAN'"""
CHART_ENTRIES = f"""
    SELECT fetch_id, fetched_at, row_number() OVER (PARTITION BY fetch_id ORDER BY min(key_no))::INT AS pos,
           try_cast(key AS BIGINT) AS app_id
    FROM (SELECT *, unnest(keys) AS key, generate_subscripts(keys, 1) AS key_no
          FROM (SELECT fetch_id, fetched_at, {_DOCUMENT}, json_keys(document) AS keys FROM chart_responses))
    WHERE regexp_full_match(key, '[0-9]{{1,18}}')
    GROUP BY fetch_id, fetched_at, app_id"""


def libraries(condition: str = "true") -> str:
    return f"""
        FROM ({LIBRARY_RESPONSES}) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY user_id {NEWEST_FIRST}) = 1"""


def select_available_games(condition: str = "true") -> str:
    return f"""
        SELECT app_id, name, banner_url, store_id, 'https://store.example/app/' || store_id AS store_url
        FROM ({DETAIL_RESPONSES}) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY app_id {NEWEST_FIRST}) = 1 AND available"""


def chart(condition: str = "true") -> str:
    return f"SELECT pos, app_id FROM ({CHART_ENTRIES}) WHERE {condition} QUALIFY rank() OVER ({NEWEST_FIRST}) = 1"


def select_top_games(users: str, n: int, condition: str = "true") -> str:
    """Select the top `n` games (alias `g`) for each row of `users` (alias `u`), which must include `features`."""
    scores = f"SELECT u.user_id, g.app_id, {DOT_PRODUCT} AS score FROM ({users}) u, game_factors g WHERE {condition}"
    return select_top_n(scores, "user_id", "score DESC, app_id", n)


LIBRARIES = libraries()
OWNED = f"SELECT user_id, unnest(app_ids) AS app_id, fetch_id FROM ({LIBRARIES})"
AVAILABLE_GAMES = select_available_games()
CHART = chart()
CANDIDATES = select_top_games(
    f"FROM ({REQUESTERS}) JOIN ({USER_VECTORS}) USING (user_id)", 100
)


def select_shortlists(condition: str = "true", size: int = 20) -> str:
    unowned = f"""
        SELECT user_id, pos AS candidate_pos, app_id, score
        FROM ({CANDIDATES}) LEFT JOIN ({libraries(condition)}) USING (user_id)
        WHERE list_contains(app_ids, app_id) IS NOT TRUE"""
    return select_top_n(unowned, "user_id", "candidate_pos", size)


def personal_shelves(condition: str = "true") -> str:
    available = f"FROM ({select_shortlists(condition)}) SEMI JOIN ({select_available_games(condition)}) USING (app_id)"
    return select_top_n(
        available, "user_id", "candidate_pos", 10, "user_id, app_id, score"
    )


def select_popular_shelf(ranked: str) -> str:
    top_games = f"SELECT pos AS chart_pos, app_id FROM ({ranked}) SEMI JOIN ({AVAILABLE_GAMES}) USING (app_id) WHERE pos <= 10"
    return select_top_n(top_games, "", "chart_pos", 10)


SHORTLISTS = select_shortlists()
PERSONAL_SHELVES = personal_shelves()
POPULAR_SHELF = select_popular_shelf(CHART)
