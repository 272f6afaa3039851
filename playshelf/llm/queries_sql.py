"""Brute-force DuckDB reference queries that validate the results in `queries` that are expressible in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_FINITE_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"""


def _reachability_cte(table: str, key: str) -> str:
    """Build a recursive CTE that pairs each id with itself and the smaller ids reachable through `links`."""
    return f"""reachable AS (
        SELECT {key}, {key} AS other FROM {table}
        UNION SELECT links.{key}, reachable.other FROM links JOIN reachable ON links.other = reachable.{key}
        WHERE reachable.other < links.{key})"""


DOCUMENT_COMPONENTS_SQL = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWER_TEXT_SQL)} AS words FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', {", ".join(f"lead(word, {n}) OVER text" for n in range(5))}) AS shingle
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)),
    sets AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    members AS (FROM shingles JOIN sets USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
    {_reachability_cte("documents", "doc_id")}
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM sets JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""

TOP_INNER_PRODUCTS_SQL = f"""
    WITH steps AS (SELECT vec_id, [floor(256 * x) FOR x IN vector] AS vector FROM ({_FINITE_VECTORS_SQL})),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM steps q, steps c WHERE q.vec_id % 50 = 0 AND c.vec_id != q.vec_id)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""

VECTOR_COMPONENTS_SQL = f"""
    WITH RECURSIVE directed AS (FROM ({_FINITE_VECTORS_SQL}) WHERE len([x FOR x IN vector IF x != 0]) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM directed a JOIN directed b USING (label)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
    {_reachability_cte("embeddings", "vec_id")}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
           min(other) AS component_id, vec_id = component_id AS kept
    FROM reachable GROUP BY vec_id"""

SUBSTRING_DEDUP_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("coalesce(text, '')")} AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(generate_series(1, len(words) - 49)) AS start,
               unnest([array_to_string(words[i:i + 49], ' ') FOR i IN generate_series(1, len(words) - 49)]) AS passage
        FROM texts),
    removed AS (
        SELECT DISTINCT doc_id, unnest(generate_series(start, start + 49)) AS place
        FROM (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""
