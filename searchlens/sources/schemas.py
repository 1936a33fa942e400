"""Explicit schemas for the stored tables, keyed by table name. Schemas are never inferred from input data."""

_SEARCH_COLUMNS = "event_id BIGINT, user_id STRING, query_id STRING, query_norm STRING, query_orig STRING, ts TIMESTAMP_NTZ"
_CLICK_COLUMNS = (
    "event_id BIGINT, user_id STRING, query_id STRING, doc_id STRING, rank INT"
)
_CLICK_FEATURE_COLUMNS = "best_click_rank INT, has_click INT, rr DOUBLE"
_DOCUMENT_COLUMNS = "doc_id STRING, title STRING, text STRING"
_CANDIDATE_COLUMNS = "query_id STRING, doc_id STRING, rank INT, source STRING"
_POOL_SLOT_COLUMNS = "query_id STRING, doc_id STRING, slot INT, source STRING"
_PICK_COLUMNS = "query_id STRING, slot INT, doc_id STRING, model STRING, prompt_v STRING, created_at TIMESTAMP_NTZ"

SCHEMAS = {
    "query_log": (
        "seq BIGINT, user_id STRING, query_id STRING, query STRING, query_orig STRING, time TIMESTAMP_NTZ, "
        "items ARRAY<STRUCT<doc_id: STRING, rank: INT, clicked: BOOLEAN>>"
    ),
    "search_events": _SEARCH_COLUMNS,
    "search_events_sess": f"{_SEARCH_COLUMNS}, sess_num STRING, session_id STRING",
    "click_events": _CLICK_COLUMNS,
    "query_click_features": f"event_id BIGINT, {_CLICK_FEATURE_COLUMNS}",
    "session_metrics": (
        "session_id STRING, n_queries BIGINT, n_distinct_queries BIGINT, no_click_session INT, "
        "possible_reformulation INT, session_start TIMESTAMP_NTZ"
    ),
    "click_backfill": f"{_CLICK_COLUMNS}, sent_at TIMESTAMP_NTZ",
    "sessions": "user_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_searches BIGINT",
    "daily_query_kpis": "day DATE, queries BIGINT, ctr DOUBLE, mrr DOUBLE",
    "usual_hourly_ctr": "hour INT, usual_ctr DOUBLE",
    "query_labels": "query_norm STRING, query_class STRING, split STRING",
    "corpus_docs": _DOCUMENT_COLUMNS,
    "eval_queries": "query_id STRING, text STRING, split STRING",
    "qrels": "query_id STRING, doc_id STRING, relevance INT, iteration STRING, split STRING",
    "docs": _DOCUMENT_COLUMNS,
    "queries": "query_id STRING, text STRING",
    "candidate_runs": _CANDIDATE_COLUMNS,
    "candidates": _CANDIDATE_COLUMNS,
    "judge_pools": _POOL_SLOT_COLUMNS,
    "judge_set": _POOL_SLOT_COLUMNS,
    "judge_picks": _PICK_COLUMNS,
    "decisions": "query_id STRING, doc_id STRING, decision STRING",
    "judge_replies": (
        "reply_id BIGINT, query_id STRING, model STRING, prompt_v STRING, status INT, response STRING, "
        "received_at TIMESTAMP_NTZ"
    ),
}

# Maps each input table to the job-built table to fall back on when the input is missing from the folder.
BUILT_TABLE_ALIASES = {
    "corpus_docs": "docs",
    "eval_queries": "queries",
    "judge_pools": "judge_set",
}

# Extended schemas for maintained copies of some tables. The extra columns read as null from files that lack them.
SCORED_SESSIONS_SCHEMA = f"{SCHEMAS['search_events_sess']}, {_CLICK_FEATURE_COLUMNS}"
CORRECTED_CLICKS_SCHEMA = SCHEMAS["click_backfill"]
FLAGGED_PICKS_SCHEMA = f"{_PICK_COLUMNS}, padded BOOLEAN"
EXPANDED_QRELS_SCHEMA = f"{SCHEMAS['qrels']}, n_models BIGINT"
DEEPENED_POOLS_SCHEMA = f"{_POOL_SLOT_COLUMNS}, added BOOLEAN"
STREAMED_PICKS_SCHEMA = f"{FLAGGED_PICKS_SCHEMA}, reply_id BIGINT"
LOGGED_CALLS_SCHEMA = f"{SCHEMAS['judge_replies']}, attempt INT, prompt_digest STRING"
REVIEWED_QRELS_SCHEMA = f"{SCHEMAS['qrels']}, action STRING, relevance_before INT"
