"""DuckDB SQL equivalents of the simple search jobs, used as expected results in tests."""


def _lexemes_sql(table: str, key_col: str, text_col: str) -> str:
    """Build a subquery that tokenizes ``text_col`` into distinct (lexeme, row key) pairs."""
    return rf"""(
        SELECT DISTINCT
               CASE WHEN length(word) < 4 THEN word WHEN word LIKE '%ies' THEN word[:-4] || 'y'
                    ELSE regexp_replace(word, '([^su])s$', '\1') END AS lexeme,
               {key_col}
        FROM (SELECT {key_col}, unnest(regexp_extract_all(lower({text_col}), '[\pL\p{{Nd}}]+')) AS word FROM {table})
        WHERE word NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on',
                           'or', 'some', 'that', 'the', 'this', 'to', 'was', 'with')
    )"""


_POSTINGS = f"WITH postings AS {_lexemes_sql('documents', 'doc_id', 'text')}"

_MATCHES = "doc_id IN (SELECT doc_id FROM postings WHERE lexeme = 'thing')"

POSTINGS_SQL = f"{_POSTINGS} SELECT * FROM postings"

DOCUMENT_LEXEMES_SQL = f"""{_POSTINGS}
SELECT doc_id, CASE WHEN has_text THEN coalesce(string_agg(lexeme, ' ' ORDER BY lexeme), '') END AS lexemes,
       CASE WHEN has_text THEN count(lexeme)::INTEGER END AS lexeme_count
FROM (SELECT doc_id, text IS NOT NULL AS has_text FROM documents) LEFT JOIN postings USING (doc_id)
GROUP BY doc_id, has_text
"""

MATCH_FLAGS_SQL = f"""{_POSTINGS}
SELECT doc_id, CASE WHEN text IS NOT NULL THEN {_MATCHES} END AS is_match FROM documents
"""

MATCHING_DOCUMENTS_SQL = (
    f"{_POSTINGS} SELECT doc_id, lang, source, text FROM documents WHERE {_MATCHES}"
)

LEXEME_COUNTS_SQL = f"""{_POSTINGS}
SELECT lexeme, count(*) AS doc_count, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id FROM postings GROUP BY 1
"""

PRODUCT_HITS_SQL = f"""
WITH products AS (SELECT goods_id, arg_max(good_name, seq) AS good_name FROM goods_history GROUP BY 1),
searches AS (SELECT DISTINCT good_name AS search_text FROM goods_history),
asked AS (
    SELECT *, count(*) OVER (PARTITION BY search_text) AS needed
    FROM {_lexemes_sql("searches", "search_text", "search_text")}
),
matches AS (
    SELECT search_text, goods_id FROM asked JOIN {_lexemes_sql("products", "goods_id", "good_name")} USING (lexeme)
    GROUP BY search_text, goods_id, needed HAVING count(*) = needed
)
SELECT search_text, count(goods_id) AS hits, min(goods_id) AS first_goods_id, max(goods_id) AS last_goods_id
FROM searches LEFT JOIN matches USING (search_text) GROUP BY 1
"""
