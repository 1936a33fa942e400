"""DuckDB SQL equivalents of the ``report_store`` jobs: a full rebuild from the backfilled and appended log."""

from searchlens.plans.log_loading_sql import (
    INGEST_CLICK_EVENTS,
    INGEST_SEARCH_EVENTS,
    MERGE_CLICK_BACKFILL,
)
from searchlens.plans.log_reports_sql import (
    DAILY_KPIS,
    daily_report,
    score_searches_sql,
    sessions,
)

_OFFSET_ID_PROJECTION = """* REPLACE (event_id + (
    SELECT coalesce(max(event_id), 0) FROM (
        SELECT event_id FROM search_events UNION ALL SELECT event_id FROM click_events
        UNION ALL SELECT event_id FROM click_backfill)) AS event_id)"""
_MERGED_SEARCHES = f"(FROM search_events UNION ALL SELECT {_OFFSET_ID_PROJECTION} FROM ({INGEST_SEARCH_EVENTS}))"
_MERGED_CLICKS = f"(FROM ({MERGE_CLICK_BACKFILL}) UNION ALL BY NAME SELECT {_OFFSET_ID_PROJECTION} FROM ({INGEST_CLICK_EVENTS}))"

REFRESH_SEARCH_REPORTS = f"""
    WITH rebuilt AS ({score_searches_sql(_MERGED_SEARCHES, _MERGED_CLICKS)}), started AS (
        SELECT session_start::DATE AS day, count(*) AS n FROM ({sessions("rebuilt")}) GROUP BY ALL
    )
    SELECT r.*, coalesce(n, 0) AS n_sessions, b.queries AS queries_before, b.ctr AS ctr_before
    FROM ({daily_report("rebuilt")}) r LEFT JOIN started ON started.day = r.day
    LEFT JOIN ({DAILY_KPIS}) b ON b.day IS NOT DISTINCT FROM r.day"""
