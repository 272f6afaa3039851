"""DuckDB SQL equivalents of the final results of the streaming jobs in `monitoring`."""

from playshelf.plans.inputs_sql import ERROR_METRICS, GAME_STATS, with_predictions
from playshelf.plans.trending_sql import select_daily_charts

DAILY_CHARTS = select_daily_charts()

_VALID_UPDATES = "SELECT DISTINCT * FROM playtime_updates WHERE NOT is_removed AND playtime_forever >= 5"
_SCALED = f"""
    SELECT update_id, user_id, app_id, (playtime_forever - mean_minutes) / stddev_minutes AS z
    FROM ({_VALID_UPDATES}) JOIN ({GAME_STATS}) USING (app_id) WHERE stddev_minutes > 0"""
DAILY_ERRORS = f"""
    SELECT retrieved_at::DATE AS reading_date, count(*) AS n_updates, {ERROR_METRICS}
    FROM ({_VALID_UPDATES}) LEFT JOIN ({with_predictions(_SCALED)}) USING (update_id) GROUP BY ALL"""
