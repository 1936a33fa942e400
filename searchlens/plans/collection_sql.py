"""DuckDB reference SQL for the ``collection`` jobs."""

INGEST_DOCS = "SELECT doc_id, title, text FROM corpus_docs"

INGEST_QUERIES = "SELECT * EXCLUDE (split) FROM eval_queries WHERE split = 'test'"

INGEST_QRELS = "SELECT * EXCLUDE (split) FROM qrels WHERE split = 'test'"

LOAD_EVAL_COLLECTION = f"""
    SELECT table_name, query_id, doc_id, title, text, relevance, iteration FROM (
        SELECT 'docs' AS table_name, * FROM ({INGEST_DOCS})
        UNION ALL BY NAME SELECT 'queries' AS table_name, * FROM ({INGEST_QUERIES})
        UNION ALL BY NAME SELECT 'qrels' AS table_name, * FROM ({INGEST_QRELS})
    )"""

RELEVANT_PAIRS = "SELECT query_id, doc_id FROM qrels WHERE relevance > 0"

POSITIVES = f"({RELEVANT_PAIRS})"
POSITIVE_FLAGS = f"(SELECT DISTINCT *, true AS positive FROM {POSITIVES})"
POSITIVES_PER_QUERY = (
    f"(SELECT query_id, count(*) AS n_rel FROM {POSITIVES} GROUP BY ALL)"
)

POSITIVE_COUNTS = f"""
    SELECT query_id, count(doc_id) AS n_pos FROM eval_queries LEFT JOIN {POSITIVES} USING (query_id) GROUP BY ALL"""

COLLECTION_INTEGRITY_AUDIT = """
    WITH pairs AS (
        SELECT query_id, doc_id, count(*) AS n_labels, count(*) FILTER (relevance > 0) AS n_positive
        FROM qrels GROUP BY ALL
    ), claims AS (
        SELECT query_id, text, count(relevance) AS n_labels, count(*) FILTER (relevance > 0) AS n_positive
        FROM eval_queries LEFT JOIN qrels USING (query_id) GROUP BY ALL
    )
    SELECT 'unknown_claim' AS problem, query_id, doc_id, n_labels FROM pairs ANTI JOIN eval_queries USING (query_id)
    UNION ALL SELECT 'unknown_doc', query_id, doc_id, n_labels FROM pairs ANTI JOIN corpus_docs USING (doc_id)
    UNION ALL SELECT 'repeated_positive', query_id, doc_id, n_labels FROM pairs WHERE n_positive > 1
    UNION ALL SELECT 'conflicting_labels', query_id, doc_id, n_labels FROM pairs WHERE n_positive NOT IN (0, n_labels)
    UNION ALL SELECT 'no_positive', query_id, NULL, n_labels FROM claims WHERE n_positive = 0
    UNION ALL SELECT 'blank_claim', query_id, NULL, n_labels FROM claims WHERE trim(concat(text), ' ') = ''
    UNION ALL SELECT 'blank_doc', NULL, doc_id, (SELECT count(*) FROM qrels l WHERE l.doc_id = d.doc_id)
              FROM corpus_docs d WHERE trim(concat(title, text), ' ') = ''"""

MISSING_LABELS = """(
    SELECT query_id, doc_id, count(DISTINCT model) AS n_models
    FROM judge_picks ANTI JOIN qrels USING (query_id, doc_id) GROUP BY ALL HAVING n_models >= 2)"""

EXPAND_QRELS = f"""
    SELECT *, NULL::BIGINT AS n_models FROM qrels
    UNION ALL SELECT query_id, doc_id, 1, 'judge', split, n_models
    FROM {MISSING_LABELS} JOIN eval_queries USING (query_id)"""
