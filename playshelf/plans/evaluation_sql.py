"""DuckDB reference queries for the jobs in `evaluation`."""

from playshelf.plans import inputs_sql as inputs
from playshelf.plans.serving_sql import IMPRESSIONS

HOLDOUT_PREDICTIONS = inputs.with_predictions(
    f"SELECT user_id, app_id, playtime_forever, z FROM ({inputs.SCALED_HOLDOUT}) WHERE is_test"
)

ERRORS_BY_EVALUATION = f"""
    WITH folds AS (
        SELECT 'fold_' || fold AS evaluation, {inputs.ERROR_METRICS}
        FROM range(3) numbers(fold)
        LEFT JOIN ({inputs.with_predictions(f"FROM ({inputs.SCALED_SHARDS}) WHERE is_val")}) USING (fold) GROUP BY ALL)
    SELECT 'holdout' AS evaluation, {inputs.ERROR_METRICS} FROM ({HOLDOUT_PREDICTIONS})
    UNION ALL FROM folds
    UNION ALL SELECT 'fold_mean', sum(n_scored)::BIGINT, if(count(rmse) = 3, avg(rmse), NULL),
                     if(count(rmse) = 3, avg(zero_rmse), NULL) FROM folds"""

ERRORS_BY_GAME = f"""
    SELECT app_id, {inputs.ERROR_METRICS}, avg(prediction - z) AS mean_error,
           sum((prediction - z) ** 2) / nullif(sum(sum((prediction - z) ** 2)) OVER (), 0) AS error_share
    FROM ({HOLDOUT_PREDICTIONS}) GROUP BY app_id"""

_NOT_CRAWLED = (
    "NOT EXISTS (FROM playtime p WHERE p.user_id = u.user_id AND p.app_id = g.app_id)"
)
LATER_PLAY_QUALITY = f"""
    WITH relevant AS (
        SELECT DISTINCT user_id, app_id FROM ({inputs.COUNTED_SESSIONS}) ANTI JOIN playtime USING (user_id, app_id)),
    evaluated AS (
        FROM (SELECT user_id, count(*) AS n FROM relevant GROUP BY ALL) JOIN ({inputs.USER_VECTORS}) USING (user_id)),
    hits AS (FROM ({inputs.select_top_games("FROM evaluated", 100, _NOT_CRAWLED)}) JOIN relevant USING (user_id, app_id)),
    per_user AS (
        SELECT k, j.user_id, n, count(pos) AS n_hits, coalesce(sum(1 / log2(pos + 1)), 0) AS gain
        FROM (SELECT *, unnest([10, 20, 100]) AS k FROM evaluated) j
        LEFT JOIN hits h ON j.user_id = h.user_id AND pos <= k
        GROUP BY ALL)
    SELECT k, count(user_id) AS n_users, avg(n_hits / k) AS precision_at_k, avg(n_hits / n) AS recall_at_k,
           avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(k, n))])) AS ndcg_at_k
    FROM unnest([10, 20, 100]) cutoffs(k) LEFT JOIN per_user USING (k) GROUP BY k"""

_FUNNEL_STAGES = {
    "n_owned": inputs.OWNED,
    "n_candidates": inputs.CANDIDATES,
    "n_unowned": inputs.select_shortlists(size=100),
    "n_shortlisted": inputs.SHORTLISTS,
    "n_available": f"FROM ({inputs.SHORTLISTS}) SEMI JOIN ({inputs.AVAILABLE_GAMES}) USING (app_id)",
    "n_shown": inputs.PERSONAL_SHELVES,
}
_FUNNEL_STAGE_JOINS = " ".join(
    f"LEFT JOIN (SELECT user_id, count(*) AS {name} FROM ({query}) GROUP BY ALL) USING (user_id)"
    for name, query in _FUNNEL_STAGES.items()
)
FUNNEL = f"""
    SELECT user_id,
           CASE WHEN features IS NULL THEN 'none' WHEN {inputs.IS_NONZERO} THEN 'usable'
                ELSE 'zero' END AS vector_state,
           {", ".join(f"coalesce({name}, 0)::INT AS {name}" for name in _FUNNEL_STAGES)}
    FROM ({inputs.REQUESTERS}) LEFT JOIN ({inputs.USER_VECTORS}) USING (user_id) {_FUNNEL_STAGE_JOINS}"""

EXPOSURE = f"""
    SELECT *, n_shelves / nullif(sum(n_shelves) OVER (), 0) AS shelf_share,
           n_players / nullif(sum(n_players) OVER (), 0) AS player_share
    FROM (SELECT app_id, count(pos) AS n_shelves, avg(pos) AS mean_pos
          FROM game_factors LEFT JOIN ({inputs.PERSONAL_SHELVES}) USING (app_id) GROUP BY ALL)
    JOIN (SELECT app_id, count(DISTINCT user_id) AS n_players
          FROM game_factors LEFT JOIN ({inputs.PLAYED}) USING (app_id) GROUP BY ALL) USING (app_id)"""

PLAY_RATES = f"""
    SELECT shelf, pos, count(*) AS n_shown, count(*) FILTER (is_played) AS n_played,
           count(*) FILTER (is_played AND NOT played_before) AS n_first_played, n_played / n_shown AS play_rate
    FROM (SELECT request_id, shelf, pos, bool_or(started_at < requested_at) AS played_before,
                 bool_or(started_at >= requested_at AND started_at < requested_at + INTERVAL 7 DAY) AS is_played
          FROM ({IMPRESSIONS}) LEFT JOIN ({inputs.COUNTED_SESSIONS}) USING (user_id, app_id) GROUP BY ALL)
    GROUP BY shelf, pos"""
