"""DuckDB reference queries for the jobs in `preparation`."""

from playshelf.plans import inputs_sql as inputs

_USER_COLUMNS = f"user_id, (user_id - {inputs.ID_OFFSET})::INT AS user_idx"

COMPACT_IDS = f"""
    SELECT user_id, min(user_id) OVER () AS id_offset, try_cast(user_id::HUGEINT - id_offset AS INT) AS user_idx,
           count(*) AS n_rows
    FROM ({inputs.PLAYED}) GROUP BY user_id"""

USER_NUMBERS = """
    SELECT user_id, row_number() OVER (ORDER BY min(is_new), user_id) - 1 AS user_no, min(is_new) AS is_new
    FROM (SELECT user_id, false AS is_new FROM playtime UNION ALL SELECT user_id, true FROM playtime_updates)
    GROUP BY user_id"""

GAME_STATS = inputs.GAME_STATS

Z_SCORES = f"SELECT {_USER_COLUMNS}, app_id, playtime_forever, mean_minutes, stddev_minutes, z FROM ({inputs.SCALED})"

HOLDOUT_SPLIT = (
    f"SELECT {_USER_COLUMNS}, app_id, playtime_forever, is_test FROM ({inputs.HOLDOUT})"
)

SHARDS = inputs.SHARDS

SCALED_HOLDOUT = f"SELECT user_id, app_id, playtime_forever, is_test, z FROM ({inputs.SCALED_HOLDOUT})"

SCALED_SHARDS = f"SELECT fold, is_val, user_id, app_id, playtime_forever, z FROM ({inputs.SCALED_SHARDS})"
