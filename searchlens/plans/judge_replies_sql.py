"""DuckDB SQL equivalents of the ``judge_replies`` jobs."""

from searchlens.plans.collection_sql import POSITIVE_FLAGS, POSITIVES_PER_QUERY
from searchlens.plans.pooling_sql import strip_whitespace_sql

SHOWN_SLOTS = "(SELECT query_id, slot, doc_id FROM judge_pools SEMI JOIN corpus_docs USING (doc_id))"
PICK_REQUIREMENTS = f"""(
    SELECT query_id, n_rel, count(*)::INT AS pool_size
    FROM {SHOWN_SLOTS} JOIN {POSITIVES_PER_QUERY} USING (query_id) GROUP BY ALL)"""
SUCCESSFUL_REPLIES = "(SELECT DISTINCT * FROM judge_replies WHERE status = 200)"
LATEST_REPLIES = f"""(
    SELECT * FROM {SUCCESSFUL_REPLIES} QUALIFY reply_id = max(reply_id) OVER (PARTITION BY model, prompt_v, query_id))"""


def _extract_json_sql(answers: str) -> str:
    """Return SQL that adds an ``object`` column holding the response if it is a valid JSON object.

    DuckDB accepts trailing commas, NaN and Infinity, so these are rejected explicitly outside string literals.
    """
    return rf"""(
        SELECT *, CASE WHEN starts_with(bare, '{{') AND json_valid(bare) AND NOT regexp_matches(
                           regexp_replace(bare, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]|(?i:nan|inf)')
                       THEN bare END AS object
        FROM (SELECT *, {strip_whitespace_sql("response")} AS bare FROM {answers}))"""


def _parse_replies_sql(answers: str) -> str:
    return f"""(
        SELECT *, coalesce(json_type(object, '$.slots') = 'ARRAY' AND list_count(elements) = len(elements), false)
                   AS parse_ok,
               if(parse_ok, elements, []) AS numbers
        FROM (
            SELECT *, list_transform(json_extract(object, '$.slots[*]'), lambda e: CASE
                WHEN json_type(e) = 'BOOLEAN' THEN (e::VARCHAR = 'true')::BIGINT
                WHEN json_type(e) = 'DOUBLE' THEN try_cast(trunc(e::DOUBLE) AS BIGINT)
                WHEN regexp_full_match(e ->> '$', ' *[+-]?[0-9]+ *') THEN try_cast(e ->> '$' AS BIGINT) END) AS elements
            FROM {_extract_json_sql(answers)}))"""


def _repair_slots_sql(answers: str) -> str:
    """Return SQL with one row per answer and selected slot, including its pick order (``turn``) and ``padded`` flag."""
    return f"""(
        SELECT *, mention IS NULL AS padded,
               row_number() OVER (PARTITION BY reply_id, query_id ORDER BY mention NULLS LAST, slot) AS turn
        FROM (
            SELECT *, least(list_position(numbers, slot), list_position(numbers, -slot)) AS mention
            FROM (SELECT *, unnest(generate_series(1, pool_size))::INT AS slot
                  FROM {_parse_replies_sql(answers)} JOIN {PICK_REQUIREMENTS} USING (query_id))
        ) QUALIFY turn <= n_rel)"""


def picks(answers: str) -> str:
    return f"""
        SELECT query_id, slot, doc_id, model, prompt_v, padded, reply_id
        FROM {_repair_slots_sql(answers)} JOIN {SHOWN_SLOTS} USING (query_id, slot)"""


PARSE_JUDGE_REPLIES = f"""
    SELECT reply_id, query_id, model, prompt_v, parse_ok, coalesce(array_to_string(numbers, ','), '') AS raw_slots
    FROM {_parse_replies_sql(SUCCESSFUL_REPLIES)}"""

REPAIR_JUDGE_SLOTS = f"""
    SELECT reply_id, query_id, n_rel, pool_size, string_agg(slot::VARCHAR, ',' ORDER BY turn) AS slots,
           (count(*) FILTER (padded))::INT AS n_padded
    FROM {_repair_slots_sql(SUCCESSFUL_REPLIES)} GROUP BY ALL"""

PICKS_FROM_REPLIES = f"SELECT * EXCLUDE (reply_id) FROM ({picks(LATEST_REPLIES)})"

PADDING_EFFECT = f"""
    SELECT model, prompt_v, padded, count(*) AS n_picks, count(positive) AS n_agreed,
           count(positive) / count(*) AS agreement
    FROM ({PICKS_FROM_REPLIES}) LEFT JOIN {POSITIVE_FLAGS} USING (query_id, doc_id) GROUP BY ALL"""

JUDGE_REPLY_HEALTH = f"""
    SELECT model, prompt_v, count(*) AS n_calls, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
           count(*) FILTER (status = 200 AND NOT parse_ok) AS n_unreadable, count(DISTINCT query_id) AS n_claims,
           count(DISTINCT query_id) FILTER (attempts > 1) AS n_retried,
           avg(parse_ok::INT) FILTER (status = 200) AS readable_rate
    FROM (
        SELECT *, count(*) OVER (PARTITION BY model, prompt_v, query_id) AS attempts
        FROM {_parse_replies_sql("(SELECT DISTINCT * FROM judge_replies)")}
    ) GROUP BY ALL"""

PENDING_JUDGE_WORK = f"""
    WITH wanted AS (
        SELECT unnest((SELECT list(DISTINCT {{'model': model, 'prompt_v': prompt_v}}) FROM judge_replies),
                      recursive := true),
               query_id
        FROM {PICK_REQUIREMENTS} SEMI JOIN eval_queries USING (query_id)
    )
    SELECT model, prompt_v, query_id, count(DISTINCT reply_id) AS n_attempts,
           last(status ORDER BY reply_id) AS last_status, last(received_at ORDER BY reply_id) AS last_received_at
    FROM wanted LEFT JOIN judge_replies USING (model, prompt_v, query_id)
    GROUP BY ALL HAVING count(*) FILTER (status = 200) = 0"""


def _normalize_text_sql(text: str) -> str:
    return rf"trim(regexp_replace(lower({text}), '[\t-\r ]+', ' ', 'g'), ' ')"


def cited_evidence_sql(answers: str, pools: str) -> str:
    return f"""
    WITH cited AS (
        SELECT reply_id, query_id, lower(object ->> '$.verdict') AS said,
               if(json_type(object, '$.quote') = 'VARCHAR',
                  nullif({_normalize_text_sql("object ->> '$.quote'")}, ''), NULL) AS quote
        FROM {_extract_json_sql(answers)} WHERE prompt_v = 'v3' AND object IS NOT NULL
    ), searched AS (
        SELECT *, (SELECT min(slot) FROM {pools} p JOIN corpus_docs USING (doc_id)
                   WHERE p.query_id = c.query_id AND contains({_normalize_text_sql("text")}, c.quote)) AS found_slot
        FROM cited c
    )
    SELECT reply_id, query_id, if(said IN ('support', 'refute', 'insufficient'), said, NULL) AS verdict,
           CASE WHEN quote IS NULL THEN 'no_quote' WHEN found_slot IS NULL THEN 'not_found'
                ELSE 'found' END AS evidence,
           found_slot
    FROM searched"""


VERIFY_CITED_EVIDENCE = cited_evidence_sql(SUCCESSFUL_REPLIES, "judge_pools")
