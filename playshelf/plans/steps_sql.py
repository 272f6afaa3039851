"""DuckDB reference queries for the jobs in `steps`."""

from playshelf.plans import inputs_sql as inputs
from playshelf.plans.evaluation_sql import HOLDOUT_PREDICTIONS

TYPED_FIELDS = r"""
    SELECT file_name, line_no, try_cast(digits[1] AS BIGINT) AS user_id, try_cast(digits[2] AS INT) AS app_id,
           try_cast(digits[3] AS INT) AS playtime_forever
    FROM (SELECT *, [regexp_extract(field, '^\s*([+-]?[0-9]+)\s*$', 1) FOR field IN string_split(line, e'\t')] AS digits
          FROM export_lines)"""

COMPLETE_READINGS = "SELECT user_id, app_id, playtime_forever FROM playtime WHERE playtime_forever IS NOT NULL"

NEWEST_READINGS = """
    SELECT DISTINCT ON (user_id, app_id) user_id, app_id, retrieved_at, playtime_forever
    FROM playtime ORDER BY retrieved_at DESC, playtime_forever DESC NULLS LAST"""

PLAYED_ROWS = inputs.PLAYED

REBASED_ROWS = f"""
    SELECT user_id, try_cast(user_id::HUGEINT - {inputs.ID_OFFSET} AS INT) AS user_idx, app_id, playtime_forever
    FROM ({inputs.PLAYED})"""

ROWS_WITH_GAME_STATS = f"""
    SELECT *, avg(playtime_forever) OVER game AS mean_minutes, stddev_samp(playtime_forever) OVER game AS stddev_minutes
    FROM ({inputs.INTERACTIONS}) WINDOW game AS (PARTITION BY app_id)"""

HELD_OUT_STATS = f"""
    SELECT user_id, app_id, playtime_forever, mean_minutes, stddev_minutes
    FROM ({inputs.HOLDOUT}) LEFT JOIN ({inputs.stats(f"FROM ({inputs.HOLDOUT}) WHERE NOT is_test")}) USING (app_id)
    WHERE is_test"""

HELD_OUT_SCORES = f"""
    SELECT user_id, app_id, playtime_forever, (playtime_forever - mean_minutes) / nullif(stddev_minutes, 0) AS z
    FROM ({HELD_OUT_STATS})"""

SCORABLE_HELD_OUT_ROWS = f"FROM ({HELD_OUT_SCORES}) WHERE z IS NOT NULL"

HOLDOUT_ERROR = f"SELECT {inputs.ERROR_METRICS} FROM ({HOLDOUT_PREDICTIONS})"

REQUESTERS = f"SELECT DISTINCT user_id, user_idx FROM ({inputs.PARSED_REQUESTS}) WHERE status = 'valid'"

CANDIDATE_LISTS = f"""
    SELECT user_id, list(app_id ORDER BY pos) AS app_ids, list(score ORDER BY pos) AS scores
    FROM ({inputs.CANDIDATES}) GROUP BY user_id"""

UNOWNED_CANDIDATES = f"SELECT user_id, pos, candidate_pos, app_id, score FROM ({inputs.select_shortlists(size=100)})"

DETAILED_SHORTLISTS = f"""
    SELECT user_id, pos, app_id, name, banner_url, store_url
    FROM ({inputs.SHORTLISTS}) JOIN ({inputs.AVAILABLE_GAMES}) USING (app_id)"""

SHELF_SLOTS = f"SELECT user_id, pos, app_id, score, {inputs.GRID_COLUMNS} FROM ({inputs.PERSONAL_SHELVES})"

CHART_LEADERS = f"FROM ({inputs.CHART}) WHERE pos <= 10"

AVAILABLE_CHART_ENTRIES = (
    f"FROM ({inputs.CHART}) SEMI JOIN ({inputs.AVAILABLE_GAMES}) USING (app_id)"
)

GAME_LINKS = f"""
    SELECT app_id, banner_url, store_url, 'https://store.example/api/appdetails?appids=' || app_id AS details_url
    FROM ({inputs.AVAILABLE_GAMES})"""
