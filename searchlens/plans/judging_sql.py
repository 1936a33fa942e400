"""DuckDB SQL equivalents of the ``judging`` jobs, excluding output that depends on the prompt template."""

from searchlens.plans.judge_replies_sql import LATEST_REPLIES, picks
from searchlens.plans.pooling_sql import JUDGE_ITEMS, strip_whitespace_sql

CLIP_ITEMS = f"""
    SELECT * EXCLUDE (clipped_text) REPLACE ({strip_whitespace_sql("title")} AS title, clipped_text AS text) FROM ({JUDGE_ITEMS})"""

PROMPT_CONTENTS = f"""
    SELECT query_id, n_rel, count(*)::INT AS pool_size,
           string_agg(slot || '. ' || title || chr(10) || '   ' || text, chr(10) || chr(10) ORDER BY slot) AS item_list
    FROM ({CLIP_ITEMS}) GROUP BY ALL"""

REPLAYED_ANSWERS = f"""
    SELECT query_id, 'judge-s:8b' AS model, 'v1' AS prompt_v, reply_id, coalesce(response, '') AS response
    FROM eval_queries
    LEFT JOIN (SELECT * FROM {LATEST_REPLIES} WHERE model = 'judge-s:8b' AND prompt_v = 'v1') USING (query_id)"""

RUN_MODEL_JUDGE = f"SELECT * EXCLUDE (reply_id) FROM ({picks(f'({REPLAYED_ANSWERS})')})"

# Without an endpoint, a run's n-th attempt for a claim replays the outcome of its n-th logged call.
_REPLAYED_CALLS = f"""(
    SELECT model, prompt_v, query_id, attempt::INT AS attempt, status, response, reply_id
    FROM (SELECT DISTINCT model, prompt_v FROM judge_replies)
    CROSS JOIN (SELECT query_id, unnest([1, 2, 3]) AS attempt FROM ({PROMPT_CONTENTS}))
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY model, prompt_v, query_id ORDER BY reply_id) AS attempt
        FROM (SELECT DISTINCT * FROM judge_replies)
    ) USING (model, prompt_v, query_id, attempt)
    QUALIFY attempt <= coalesce(min(attempt) FILTER (status = 200) OVER (PARTITION BY model, prompt_v, query_id), 3))"""

JUDGE_WITH_RETRIES = f"""
    WITH calls AS {_REPLAYED_CALLS}
    SELECT calls.* EXCLUDE (reply_id), coalesce(n, 0) AS n_picks FROM calls
    LEFT JOIN (SELECT reply_id, count(*) AS n FROM ({picks("(FROM calls WHERE status = 200)")}) GROUP BY ALL)
    USING (reply_id)"""
