"""DuckDB reference queries for the jobs in `discovery`."""

from playshelf.plans.inputs_sql import (
    DOT_PRODUCT,
    IS_NONZERO,
    PLAYED,
    USER_VECTORS,
    cosine_similarity,
    select_top_n,
)

_AUDIENCE_CANDIDATES = f"""
    FROM (SELECT app_id, user_id, {DOT_PRODUCT} AS score FROM game_factors g, ({USER_VECTORS}) u)
    ANTI JOIN playtime USING (user_id, app_id) WHERE score > 0"""
AUDIENCES = f"SELECT app_id, pos, user_id, score FROM ({select_top_n(_AUDIENCE_CANDIDATES, 'app_id', 'score DESC, user_id', 100)})"

_PLAYERS = f"SELECT *, count(*) OVER (PARTITION BY app_id) AS n FROM (SELECT DISTINCT user_id, app_id FROM ({PLAYED}))"
_OVERLAPS = f"""
    SELECT a.app_id, b.app_id AS other_app_id, count(*) AS n_shared_players,
           count(*) / (min(a.n) + min(b.n) - count(*)) AS jaccard
    FROM ({_PLAYERS}) a JOIN ({_PLAYERS}) b ON a.user_id = b.user_id AND a.app_id != b.app_id GROUP BY ALL"""

_COSINE_SIMILARITIES = f"""
    WITH directed AS (FROM game_factors WHERE {IS_NONZERO})
    SELECT a.app_id, b.app_id AS other_app_id, {cosine_similarity("a.features", "b.features")} AS similarity
    FROM directed a JOIN directed b ON a.app_id != b.app_id"""
NEAREST_GAMES = f"""
    SELECT app_id, pos, other_app_id, similarity, coalesce(n_shared_players, 0) AS n_shared_players
    FROM ({select_top_n(_COSINE_SIMILARITIES, "app_id", "similarity DESC, other_app_id", 10)})
    LEFT JOIN ({_OVERLAPS}) USING (app_id, other_app_id)"""

MOST_OVERLAPPING_GAMES = f"""
    SELECT app_id, pos, other_app_id, n_shared_players, jaccard
    FROM ({select_top_n(_OVERLAPS, "app_id", "jaccard DESC, other_app_id", 10)})"""
