"""DuckDB SQL equivalents of the ``verification`` jobs, excluding output that depends on stemming or prompt wording."""

from searchlens.plans.collection_sql import POSITIVE_FLAGS
from searchlens.plans.judge_replies_sql import (
    PICK_REQUIREMENTS,
    LATEST_REPLIES,
    cited_evidence_sql,
    picks,
)

_VERIFICATION_REPLIES = f"""(
    SELECT query_id, 'judge-l:70b' AS model, 'v3' AS prompt_v, reply_id, coalesce(response, '') AS response
    FROM eval_queries SEMI JOIN {PICK_REQUIREMENTS} USING (query_id)
    LEFT JOIN (FROM {LATEST_REPLIES} WHERE model = 'judge-l:70b' AND prompt_v = 'v3') USING (query_id))"""

VERIFIED_CLAIMS = f"""
    WITH answers AS {_VERIFICATION_REPLIES}, picks AS ({picks("answers")}), latest AS (
        SELECT query_id, count(*) AS n_picks, count(positive) AS n_agreed
        FROM picks LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) GROUP BY ALL
    ), earlier AS (
        SELECT query_id, count(positive) AS n_agreed_before FROM judge_picks
        LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) WHERE model = 'judge-l:70b' AND prompt_v = 'v1' GROUP BY ALL
    )
    SELECT query_id, verdict, found_slot AS cited_slot, coalesce(n_picks, 0) AS n_picks,
           coalesce(n_agreed, 0) AS n_agreed, n_agreed_before
    FROM answers LEFT JOIN ({cited_evidence_sql("answers", "picks")}) USING (query_id)
    LEFT JOIN latest USING (query_id) LEFT JOIN earlier USING (query_id)"""
