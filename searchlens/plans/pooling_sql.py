"""DuckDB SQL equivalents of the ``pooling`` jobs."""

from searchlens.plans.collection_sql import POSITIVES, POSITIVES_PER_QUERY

FUSE_CANDIDATE_RUNS = """
    WITH votes AS (
        SELECT query_id, doc_id, round(sum(1 / (60 + rank)), 9) AS score
        FROM candidate_runs WHERE rank >= 1 GROUP BY ALL
    )
    SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
           'fused' AS source
    FROM votes QUALIFY rank <= 10"""

JUDGE_SET = f"""
    WITH members AS (
        SELECT query_id, doc_id, NULL::INT AS rank, 'qrels_pos' AS source FROM {POSITIVES}
        UNION ALL
        SELECT query_id, doc_id, rank, 'bm25_fill'
        FROM candidate_runs SEMI JOIN eval_queries USING (query_id) ANTI JOIN {POSITIVES} USING (query_id, doc_id)
        WHERE source = 'lexical'
    )
    SELECT query_id, doc_id,
           row_number() OVER (PARTITION BY query_id ORDER BY rank NULLS FIRST, doc_id)::INT AS slot, source
    FROM members QUALIFY slot <= 10 OR rank IS NULL"""

POSITIVE_SLOTS = (
    f"SELECT * EXCLUDE (source) FROM ({JUDGE_SET}) WHERE source = 'qrels_pos'"
)

POOL_FILL = f"SELECT * EXCLUDE (source) FROM ({JUDGE_SET}) WHERE source = 'bm25_fill'"

# Matches any Unicode whitespace character.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_whitespace_sql(text_expr: str) -> str:
    return f"regexp_replace(coalesce({text_expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


JUDGE_ITEMS = f"""
    SELECT query_id, q.text AS query_text, n_rel, doc_id, title, d.text, slot,
           if(length(bare) > 600, {strip_whitespace_sql("left(bare, 600)")} || '…', bare) AS clipped_text
    FROM judge_pools JOIN eval_queries q USING (query_id) JOIN {POSITIVES_PER_QUERY} USING (query_id)
    JOIN (SELECT *, {strip_whitespace_sql("text")} AS bare FROM corpus_docs) d USING (doc_id)"""

DEEPEN_JUDGE_POOLS = f"""
    WITH offered AS (
        SELECT query_id, doc_id, if(count(*) > count(rank), NULL, min(rank)) AS best
        FROM (SELECT query_id, doc_id, rank FROM candidate_runs UNION ALL SELECT *, NULL FROM {POSITIVES})
        ANTI JOIN judge_pools USING (query_id, doc_id) GROUP BY ALL
    )
    SELECT *, false AS added FROM judge_pools
    UNION ALL (
        SELECT query_id, doc_id,
               (taken + row_number() OVER (PARTITION BY query_id ORDER BY best NULLS FIRST, doc_id))::INT AS slot,
               if(best IS NULL, 'qrels_pos', 'run_fill'), true
        FROM offered JOIN (SELECT query_id, max(slot) AS taken FROM judge_pools GROUP BY ALL) USING (query_id)
        QUALIFY slot <= 20 OR best IS NULL
    )"""
