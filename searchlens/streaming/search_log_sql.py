"""DuckDB SQL equivalents of the ``search_log`` job results after all input has been processed."""

from searchlens.plans.log_diagnostics_sql import reformulation_pairs_sql
from searchlens.plans.log_loading_sql import MERGE_CLICK_BACKFILL, SCORED_RECORDS
from searchlens.plans.log_reports_sql import (
    CLICK_FEATURES,
    SCORED_SEARCHES,
    daily_report,
    daily_query_kpis_sql,
    query_report_sql,
    score_searches_sql,
    sessions,
)

_DATED_RECORDS = f"(SELECT * FROM {SCORED_RECORDS} WHERE ts IS NOT NULL)"

# IDs are excluded because a stored search keeps the ``seq`` of whichever duplicate arrived first.
DISTINCT_SEARCHES = """
    SELECT user_id, query_id, query AS query_norm, query_orig, time AS ts,
           coalesce(len(list_filter(items, lambda item: item.clicked)), 0) AS n_clicks
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM query_log)"""

STREAM_DAILY_QUERY_KPIS = daily_query_kpis_sql(_DATED_RECORDS)

STREAM_SESSIONS = f"SELECT * EXCLUDE (session_no) FROM ({sessions(_DATED_RECORDS)})"

STREAM_DAILY_REPORT = daily_report(_DATED_RECORDS)

STREAM_REFORMULATION_PAIRS = reformulation_pairs_sql(
    f"(SELECT * FROM {_DATED_RECORDS} WHERE user_id IS NOT NULL)"
)

STREAM_CLICK_FEATURES = CLICK_FEATURES

_CORRECTED_SEARCHES = score_searches_sql(clicks=f"({MERGE_CLICK_BACKFILL})")

STREAM_CORRECTED_KPIS = daily_query_kpis_sql(f"({_CORRECTED_SEARCHES})")

STREAM_CLICK_OUTAGE_ALERTS = f"""
    SELECT h.*, usual_ctr, coalesce(n_searches >= 5 AND ctr < usual_ctr / 2, false) AS alert
    FROM (
        SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_searches, avg(clicked::INT) AS ctr
        FROM {_DATED_RECORDS} GROUP BY ALL
    ) h
    LEFT JOIN (SELECT hour(ts) AS hour_of_day, avg(clicked::INT) AS usual_ctr FROM {SCORED_SEARCHES} GROUP BY ALL)
    ON hour_of_day = hour(hour_start)"""

STREAM_QUERY_METRICS = query_report_sql(
    f"(SELECT * FROM {SCORED_SEARCHES} UNION ALL SELECT * FROM {SCORED_RECORDS})"
)
