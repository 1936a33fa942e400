"""DuckDB SQL equivalents of the ``index_and_picks`` job results after all input has been processed."""

from searchlens.plans.collection_sql import POSITIVE_FLAGS
from searchlens.plans.judge_replies_sql import LATEST_REPLIES, picks
from searchlens.plans.retrieval_sql import ANALYZE_TEXT
from searchlens.plans.review_sql import SINGLE_POSITIVE_QUERIES

STREAM_INDEX_TERMS = f"""
    SELECT token, count(*) AS df, sum(n)::BIGINT AS total_tf,
           log10(1 + ((SELECT count(*) FROM corpus_docs) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM ({ANALYZE_TEXT}) WHERE kind = 'doc' GROUP BY token"""

STREAM_JUDGE_PICKS = f"SELECT model, prompt_v, query_id, slot, doc_id, padded, reply_id FROM ({picks(LATEST_REPLIES)})"

STREAM_REPLIES_TO_REVIEW = f"""
    WITH claims AS (
        SELECT model, prompt_v, query_id, count(*) AS n, count(positive) AS agreed, arg_min(doc_id, slot) AS first_doc,
               list_sort(list(DISTINCT doc_id)) AS docs
        FROM ({STREAM_JUDGE_PICKS}) LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) GROUP BY ALL
    ), earlier AS (
        SELECT model, prompt_v, query_id, list_sort(list(DISTINCT doc_id)) AS old_docs FROM judge_picks GROUP BY ALL
    ), findable AS (
        FROM ({SINGLE_POSITIVE_QUERIES}) SEMI JOIN eval_queries USING (query_id)
        SEMI JOIN corpus_docs ON doc_id = qrels_doc_id
    )
    SELECT model, prompt_v, count(*) AS n_claims, sum(n)::BIGINT AS n_picks, sum(agreed)::BIGINT AS n_agreed,
           sum(agreed) / sum(n) AS agreement, count(*) FILTER (first_doc <> qrels_doc_id) AS n_missed,
           count(old_docs) AS n_rejudged, avg((docs = old_docs)::INT) AS same_picks_rate
    FROM claims LEFT JOIN earlier USING (model, prompt_v, query_id) LEFT JOIN findable USING (query_id) GROUP BY ALL"""
