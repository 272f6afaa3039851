"""DuckDB reference query for the only job in `training` that does not fit a model."""

from playshelf.plans.inputs_sql import USER_VECTORS

PUBLISHED_VECTORS = f"""
    SELECT 'user' AS side, user_id AS id, features FROM ({USER_VECTORS})
    UNION ALL SELECT 'game', app_id, features FROM game_factors"""
