"""DuckDB SQL equivalents of the ``log_loading`` jobs."""

from searchlens.plans.log_reports_sql import (
    SCORED_SEARCHES,
    sessionize_sql,
    daily_query_kpis_sql,
    score_searches_sql,
)

_NUMBERED_RECORDS = (
    "(SELECT row_number() OVER (ORDER BY seq) AS event_id, * FROM query_log)"
)

INGEST_SEARCH_EVENTS = f"""
    SELECT event_id, user_id, query_id, query AS query_norm, query_orig, time AS ts FROM {_NUMBERED_RECORDS}"""

INGEST_CLICK_EVENTS = f"""
    SELECT event_id, user_id, query_id, item.doc_id AS doc_id, item.rank AS rank
    FROM (SELECT *, unnest(items) AS item FROM {_NUMBERED_RECORDS}) WHERE item.clicked"""

SCORED_RECORDS = (
    f"({score_searches_sql(f'({INGEST_SEARCH_EVENTS})', f'({INGEST_CLICK_EVENTS})')})"
)

INGEST_QUERY_LOG = f"""
    SELECT s.*, c.event_id IS NOT NULL AS is_click, c.doc_id, c.rank
    FROM ({INGEST_SEARCH_EVENTS}) s LEFT JOIN ({INGEST_CLICK_EVENTS}) c ON c.event_id = s.event_id"""

APPEND_LOG_DELIVERY = f"""
    WITH stored AS (
        SELECT coalesce(max(event_id), 0) AS last_id
        FROM (SELECT event_id FROM search_events UNION ALL SELECT event_id FROM click_events)
    ), searches AS (
        SELECT * FROM search_events
        UNION ALL SELECT * REPLACE (event_id + (SELECT last_id FROM stored) AS event_id) FROM ({INGEST_SEARCH_EVENTS})
    ), clicks AS (
        SELECT event_id FROM click_events
        UNION ALL SELECT event_id + (SELECT last_id FROM stored) FROM ({INGEST_CLICK_EVENTS})
    )
    SELECT *, (SELECT count(*) FROM clicks c WHERE c.event_id = s.event_id) AS n_clicks FROM searches s"""

EXTEND_SESSIONS = f"""
    WITH stored AS (SELECT * FROM search_events WHERE user_id IS NOT NULL AND ts IS NOT NULL), together AS (
        SELECT event_id, user_id, ts, session_no AS old_no FROM ({sessionize_sql("stored")})
        UNION ALL SELECT seq, user_id, time, NULL FROM query_log WHERE user_id IS NOT NULL AND time IS NOT NULL
    )
    SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_searches,
           count(*) - count(old_no) AS n_new, count(DISTINCT old_no) AS n_stored_sessions
    FROM ({sessionize_sql("together")}) GROUP BY user_id, session_no HAVING n_new > 0"""

MERGE_CLICK_BACKFILL = """
    SELECT *, NULL::TIMESTAMP AS sent_at FROM click_events ANTI JOIN click_backfill USING (event_id)
    UNION ALL (SELECT DISTINCT * FROM click_backfill QUALIFY sent_at = max(sent_at) OVER (PARTITION BY event_id))"""

RESTATE_DAILY_KPIS = f"""
    WITH corrected AS ({score_searches_sql(clicks=f"({MERGE_CLICK_BACKFILL})")}), touched AS (
        SELECT ts::DATE AS day, count(*) AS n_backfilled
        FROM corrected SEMI JOIN click_backfill USING (event_id) WHERE counted GROUP BY ALL
    )
    SELECT day, b.queries, n_backfilled, b.ctr AS ctr_before, a.ctr AS ctr_after,
           b.mrr AS mrr_before, a.mrr AS mrr_after
    FROM touched JOIN ({daily_query_kpis_sql(SCORED_SEARCHES)}) b USING (day) JOIN ({daily_query_kpis_sql("corrected")}) a USING (day)"""
