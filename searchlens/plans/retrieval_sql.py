"""DuckDB SQL equivalents of the ``retrieval`` jobs that do not use stemming."""

ANALYZE_TEXT = """
    WITH strings AS (
        SELECT 'doc' AS kind, doc_id AS item_id, unnest([title, text]) AS content FROM corpus_docs
        UNION ALL SELECT 'claim', query_id, text FROM eval_queries
    ), words AS (
        SELECT kind, item_id, unnest(regexp_extract_all(strip_accents(lower(content)), '[a-z]+')) AS token FROM strings
    )
    SELECT *, count(*) AS n FROM words
    WHERE NOT list_contains(string_split('a an and are by for in is of on the to with', ' '), token) GROUP BY ALL"""

BM25_SCORES = f"""
    WITH counted AS ({ANALYZE_TEXT}), postings AS (
        SELECT item_id AS doc_id, token, n AS tf, count(*) OVER (PARTITION BY token) AS df,
               sum(n) OVER (PARTITION BY item_id) AS dl, sum(n) OVER () AS all_dl,
               (SELECT count(*) FROM corpus_docs) AS n_docs
        FROM counted WHERE kind = 'doc'
    )
    SELECT item_id AS query_id, doc_id, count(*) AS n_terms,
           sum(log10(1 + (n_docs - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * (dl * n_docs / all_dl))))
               AS score
    FROM counted JOIN postings USING (token) WHERE kind = 'claim' GROUP BY ALL"""

BM25_TOP_SCORES = f"""
    SELECT query_id, doc_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank, score
    FROM ({BM25_SCORES}) QUALIFY rank <= 10"""

BM25_CANDIDATES = f"SELECT * EXCLUDE (score), 'bm25' AS source FROM ({BM25_TOP_SCORES})"
