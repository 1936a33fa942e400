"""DuckDB SQL equivalents of the ``review`` jobs."""

from searchlens.plans.collection_sql import POSITIVE_FLAGS, POSITIVES
from searchlens.plans.retrieval_sql import ANALYZE_TEXT

_JUDGED_QUERIES = "(SELECT DISTINCT model, prompt_v, query_id FROM judge_picks)"
_PICKED_DOCS = "(SELECT DISTINCT model, prompt_v, query_id, doc_id, true AS picked FROM judge_picks)"

JUDGE_OUTCOMES = f"""
    SELECT model, prompt_v, query_id, doc_id, min(slot) AS slot,
           if(positive, if(picked, 'both', 'human_only'), if(picked, 'judge_only', 'neither')) AS outcome
    FROM {_JUDGED_QUERIES} JOIN judge_pools USING (query_id) LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id)
    LEFT JOIN {_PICKED_DOCS} USING (model, prompt_v, query_id, doc_id) GROUP BY ALL"""

JUDGE_RECALL_PER_QUERY = f"""
    SELECT model, prompt_v, query_id, count(*) AS n_rel, count(picked) AS n_agreed, count(picked) / count(*) AS recall
    FROM {_JUDGED_QUERIES} JOIN {POSITIVE_FLAGS} USING (query_id) LEFT JOIN {_PICKED_DOCS} USING (model, prompt_v, query_id, doc_id)
    GROUP BY ALL"""

JUDGE_AGREEMENT = f"""
    WITH chances AS (
        SELECT query_id, count(positive) / count(*) AS chance
        FROM judge_pools LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) GROUP BY ALL
    )
    SELECT model, prompt_v, count(DISTINCT query_id) AS n_claims, count(*) AS n_picks, count(positive) AS n_agreed,
           count(positive) / count(*) AS agreement, avg(coalesce(chance, 0)) AS chance_agreement
    FROM judge_picks LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) LEFT JOIN chances USING (query_id)
    GROUP BY ALL"""

DISAGREEMENT_QUEUE = f"""
    SELECT o.*, q.text AS query_text, d.title, d.text
    FROM ({JUDGE_OUTCOMES}) o JOIN eval_queries q USING (query_id) JOIN corpus_docs d USING (doc_id)
    WHERE outcome IN ('human_only', 'judge_only')"""

SINGLE_POSITIVE_QUERIES = f"""
    SELECT query_id, doc_id AS qrels_doc_id FROM {POSITIVES} QUALIFY count(*) OVER (PARTITION BY query_id) = 1"""

FIRST_PICK = """
    SELECT query_id, first(doc_id ORDER BY slot, created_at, doc_id) AS judge_doc_id
    FROM judge_picks WHERE model = 'judge-s:8b' GROUP BY ALL"""

EXPORT_MISSED_POSITIVES = f"""
    SELECT query_id, claim.text AS query_text, qrels_doc_id, human.title AS qrels_title, human.text AS qrels_text,
           judge_doc_id, judge.title AS judge_title, judge.text AS judge_text
    FROM ({SINGLE_POSITIVE_QUERIES}) JOIN ({FIRST_PICK}) USING (query_id) JOIN eval_queries claim USING (query_id)
    JOIN corpus_docs human ON human.doc_id = qrels_doc_id JOIN corpus_docs judge ON judge.doc_id = judge_doc_id
    WHERE qrels_doc_id <> judge_doc_id
    ORDER BY try_cast(regexp_extract(query_id, '^[+-]?[0-9]+$') AS BIGINT) NULLS LAST, query_id LIMIT 10"""

SLOT_POSITION_BIAS = f"""
    SELECT model, prompt_v, slot, count(*) AS n_offered, count(positive) AS n_positive, count(created_at) AS n_picked,
           count(created_at) / count(*) AS pick_rate,
           avg((created_at IS NOT NULL)::INT) FILTER (positive IS NULL) AS non_positive_pick_rate
    FROM {_JUDGED_QUERIES} JOIN judge_pools USING (query_id) LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id)
    LEFT JOIN (SELECT * EXCLUDE (doc_id) FROM judge_picks) USING (model, prompt_v, query_id, slot) GROUP BY ALL"""

JUDGE_KEYWORD_BIAS = f"""
    WITH words AS ({ANALYZE_TEXT}), items AS (
        SELECT model, prompt_v, outcome, query_id, doc_id, count(d.token) / count(*) AS shared
        FROM ({JUDGE_OUTCOMES}) SEMI JOIN corpus_docs USING (doc_id)
        JOIN words c ON c.kind = 'claim' AND c.item_id = query_id
        LEFT JOIN (SELECT * FROM words WHERE kind = 'doc') d ON d.item_id = doc_id AND d.token = c.token GROUP BY ALL
    )
    SELECT model, prompt_v, outcome, count(*) AS n_items, avg(shared) AS avg_overlap FROM items GROUP BY ALL"""

INTER_JUDGE_AGREEMENT = f"""
    WITH votes AS (SELECT *, outcome IN ('both', 'judge_only') AS yes FROM ({JUDGE_OUTCOMES})), counts AS (
        SELECT a.model AS model_a, a.prompt_v AS prompt_v_a, b.model AS model_b, b.prompt_v AS prompt_v_b,
               count(*) AS n_items, count(*) FILTER (a.yes AND b.yes) AS n_both,
               count(*) FILTER (a.yes AND NOT b.yes) AS n_only_a, count(*) FILTER (b.yes AND NOT a.yes) AS n_only_b,
               avg((a.yes = b.yes)::INT) AS alike,
               avg(a.yes::INT) * avg(b.yes::INT) + (1 - avg(a.yes::INT)) * (1 - avg(b.yes::INT)) AS chance
        FROM votes a JOIN votes b USING (query_id, doc_id)
        WHERE (a.model, a.prompt_v) < (b.model, b.prompt_v) GROUP BY ALL
    )
    SELECT * EXCLUDE (alike, chance), (alike - chance) / nullif(1 - chance, 0) AS kappa FROM counts"""

PROMPT_VERSION_COMPARISON = f"""
    WITH versions AS (
        SELECT model, prompt_v, query_id, count(positive) AS agreed, list(doc_id) AS docs
        FROM {_PICKED_DOCS} LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) GROUP BY ALL
    )
    SELECT model, a.prompt_v AS prompt_a, b.prompt_v AS prompt_b, query_id, a.agreed AS agreed_a, b.agreed AS agreed_b,
           len(list_intersect(a.docs, b.docs)) AS n_common,
           ['worse', 'same', 'better'][2 + sign(b.agreed - a.agreed)] AS change
    FROM versions a JOIN versions b USING (model, query_id) WHERE a.prompt_v < b.prompt_v"""
