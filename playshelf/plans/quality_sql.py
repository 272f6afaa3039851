"""DuckDB reference queries for the jobs in `quality`."""

from playshelf.plans.inputs_sql import (
    GAME_STATS,
    HOLDOUT,
    IN_INT32_RANGE,
    ID_OFFSET,
    SHARDS,
)

ROWS_BY_CAUSE = f"""
    WITH causes AS (
        SELECT app_id, count(*) AS n_rows,
               count(*) FILTER (playtime_forever IS NULL) AS n_null,
               count(*) FILTER (playtime_forever < 0) AS n_negative,
               count(*) FILTER (playtime_forever BETWEEN 0 AND 4) AS n_short,
               count(*) FILTER (playtime_forever >= 5 AND NOT ids_fit) AS n_bad_id,
               count(*) FILTER (playtime_forever >= 5 AND ids_fit) AS n_kept
        FROM (SELECT *, app_id {IN_INT32_RANGE} AND user_id::HUGEINT - {ID_OFFSET} {IN_INT32_RANGE} AS ids_fit FROM playtime) GROUP BY ALL),
    repeats AS (
        SELECT app_id, count(*) AS n_users, count(*) FILTER (n > 1) AS n_repeated_users,
               count(*) FILTER (n_values > 1) AS n_conflicting_users
        FROM (SELECT app_id, user_id, count(*) AS n, count(DISTINCT playtime_forever) AS n_values
              FROM playtime GROUP BY ALL)
        GROUP BY ALL)
    FROM causes JOIN repeats USING (app_id)"""

COLD_START_OUTCOMES = f"""
    WITH sides AS (
        SELECT 'holdout' AS evaluation, user_id, app_id, playtime_forever, is_test FROM ({HOLDOUT})
        UNION ALL SELECT 'fold_' || fold, user_id, app_id, playtime_forever, is_val FROM ({SHARDS})),
    games AS (
        SELECT evaluation, app_id, count(DISTINCT playtime_forever) AS n_values
        FROM sides WHERE NOT is_test GROUP BY ALL),
    users AS (
        SELECT DISTINCT evaluation, user_id, true AS is_trained
        FROM sides JOIN games USING (evaluation, app_id) WHERE NOT is_test AND n_values > 1),
    tested AS (
        SELECT evaluation, user_id,
               CASE WHEN n_values IS NULL THEN 'unseen_game' WHEN n_values < 2 THEN 'no_deviation'
                    WHEN is_trained THEN 'scored' ELSE 'unseen_user' END AS outcome
        FROM sides LEFT JOIN games USING (evaluation, app_id) LEFT JOIN users USING (evaluation, user_id)
        WHERE is_test),
    labels AS (
        SELECT evaluation, unnest(['unseen_game', 'no_deviation', 'unseen_user', 'scored']) AS outcome
        FROM unnest(['holdout', 'fold_0', 'fold_1', 'fold_2']) names(evaluation))
    SELECT evaluation, outcome, count(user_id) AS n_rows,
           count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY evaluation), 0) AS share
    FROM labels LEFT JOIN tested USING (evaluation, outcome) GROUP BY evaluation, outcome"""

MATRIX_SIZES = """
    WITH thresholds AS (FROM unnest([1, 5, 10, 30, 60, 120]) cuts(min_minutes)),
    kept AS (
        SELECT *, count(DISTINCT playtime_forever) OVER (PARTITION BY min_minutes, app_id) > 1 AS varies
        FROM thresholds LEFT JOIN playtime ON playtime_forever >= min_minutes)
    SELECT min_minutes, count(user_id) AS n_rows, count(DISTINCT user_id || ':' || app_id) AS n_pairs,
           count(DISTINCT user_id) AS n_users, count(DISTINCT app_id) AS n_games,
           count(DISTINCT app_id) FILTER (varies) AS n_scalable_games, n_pairs / nullif(n_users * n_games, 0) AS density
    FROM kept GROUP BY min_minutes"""

DRIFT_BY_GAME = f"""
    WITH newest AS (
        FROM playtime_updates
        QUALIFY row_number() OVER (PARTITION BY user_id, app_id ORDER BY retrieved_at DESC, update_id DESC) = 1)
    SELECT app_id, count(*) AS n_new, avg(z) AS mean_z, avg((z > 0)::INT) AS share_above
    FROM (SELECT app_id, (playtime_forever - mean_minutes) / nullif(stddev_minutes, 0) AS z
          FROM newest LEFT JOIN ({GAME_STATS}) USING (app_id) WHERE NOT is_removed AND playtime_forever >= 5)
    GROUP BY ALL"""
