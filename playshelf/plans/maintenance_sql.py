"""DuckDB reference queries for the jobs in `maintenance`."""

from playshelf.plans import inputs_sql as inputs

CURRENT_PLAYTIME = """
    SELECT user_id, app_id, playtime_forever, retrieved_at
    FROM (FROM playtime UNION ALL BY NAME FROM playtime_updates)
    QUALIFY is_removed IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY user_id, app_id
        ORDER BY retrieved_at DESC, update_id DESC NULLS LAST, playtime_forever DESC NULLS LAST)"""

CURRENT_GAME_STATS = inputs.stats(
    f"FROM ({CURRENT_PLAYTIME}) WHERE playtime_forever >= 5"
)

LIBRARY_CHANGES = f"""
    WITH steps AS (
        SELECT *, lag(app_ids) OVER (PARTITION BY user_id ORDER BY fetched_at, fetch_id) AS earlier
        FROM ({inputs.LIBRARY_RESPONSES}) QUALIFY earlier IS NOT NULL)
    SELECT fetch_id, app_id, user_id, fetched_at, if(app_id IN app_ids, 'added', 'removed') AS change
    FROM (SELECT *, unnest(app_ids || earlier) AS app_id FROM steps)
    WHERE (app_id IN app_ids) != (app_id IN earlier)"""

LISTING_VERSIONS = f"""
    WITH changes AS (
        SELECT *, (available, name, banner_url, store_id) AS listing FROM ({inputs.DETAIL_RESPONSES})
        QUALIFY listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY app_id ORDER BY fetched_at, fetch_id))
    SELECT app_id, (row_number() OVER game)::INT AS version_no, fetched_at AS valid_from,
           lead(fetched_at) OVER game AS valid_to, available, name, banner_url, store_id
    FROM changes WINDOW game AS (PARTITION BY app_id ORDER BY fetched_at, fetch_id)"""

SHELF_CHANGES = f"""
    SELECT user_id, app_id, earlier.pos AS old_pos, later.pos AS new_pos,
           CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed' ELSE 'moved' END AS change
    FROM ({inputs.personal_shelves("fetched_at < TIMESTAMP '2024-03-01'")}) earlier
    FULL JOIN ({inputs.PERSONAL_SHELVES}) later USING (user_id, app_id)
    WHERE old_pos IS DISTINCT FROM new_pos"""
