"""Brute-force DuckDB SQL versions of the two deduplication queries, used as reference implementations in tests."""

_REACHABILITY_CTES = """
reach(id, reached) AS (SELECT id, id FROM items UNION SELECT id, b FROM reach JOIN links ON a = reached),
components AS (SELECT id, min(reached) AS component_id, id = component_id AS kept FROM reach GROUP BY id)
"""

SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (SELECT id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    QUALIFY place <= greatest(total - 4, 1)
),
items AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
links AS (
    SELECT a, b
    FROM (SELECT x.id AS a, y.id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN items x ON x.id = a JOIN items y ON y.id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
),
{_REACHABILITY_CTES}
SELECT id AS doc_id, n_shingles, component_id, kept FROM items JOIN components USING (id)
"""

COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, label,
           CASE WHEN list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
                 AND list_bool_or([x <> 0 FOR x IN embedding]) THEN embedding::DOUBLE[] END AS vector
    FROM embeddings
),
links AS (
    SELECT x.id AS a, y.id AS b FROM items x JOIN items y USING (label)
    WHERE x.id <> y.id AND if(len(x.vector) = len(y.vector), list_cosine_similarity(x.vector, y.vector), 0) >= 0.98
),
{_REACHABILITY_CTES}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, kept FROM components
"""
