"""DuckDB reference SQL for the ``journeys`` jobs and the tables they write."""

from searchlens.plans.log_diagnostics_sql import REFORMULATION_PAIRS
from searchlens.plans.log_reports_sql import (
    ATTRIBUTABLE_SEARCHES,
    SCORED_SEARCHES,
    sessionize_sql,
    sessions,
)

_DISTINCT_SEARCHES = f"(SELECT DISTINCT * FROM {ATTRIBUTABLE_SEARCHES})"
_TIMELINE = f"""(
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS place FROM ({sessionize_sql(_DISTINCT_SEARCHES)}))"""

TIME_TO_NEXT_CLICK = f"""
    WITH timeline AS {_TIMELINE}
    SELECT s.event_id, s.user_id, s.ts, c.event_id AS next_event_id,
           (epoch_us(c.ts) - epoch_us(s.ts)) / 1e6 AS wait_seconds, c.session_no = s.session_no AS same_session,
           if(c.event_id IS NULL, NULL, coalesce(c.query_norm = s.query_norm, false)) AS same_query
    FROM timeline s ASOF LEFT JOIN (FROM timeline WHERE clicked) c ON s.user_id = c.user_id AND s.place < c.place
    WHERE NOT s.clicked"""

LOST_RESULTS = f"""
    WITH own AS (
        FROM {_TIMELINE} LEFT JOIN (
            SELECT event_id, first(doc_id ORDER BY rank NULLS LAST, doc_id) AS doc_id
            FROM click_events WHERE doc_id IS NOT NULL GROUP BY ALL
        ) USING (event_id) WHERE counted
    )
    SELECT s.query_norm, f.doc_id, count(*) AS n_returns, count(*) FILTER (NOT s.clicked) AS n_lost,
           count(DISTINCT s.user_id) FILTER (NOT s.clicked) AS n_users, n_lost / n_returns AS lost_rate,
           max(s.ts) FILTER (NOT s.clicked) AS last_lost_at
    FROM own s ASOF JOIN (FROM own WHERE clicked) f
      ON s.user_id = f.user_id AND s.query_norm = f.query_norm AND s.place > f.place
    GROUP BY s.query_norm, f.doc_id HAVING n_lost > 0"""

REFORMULATION_CHAINS = f"""
    WITH marked AS (
        SELECT *, lag(clicked, 1, true) OVER (PARTITION BY user_id, session_no ORDER BY place) AS begins
        FROM {_TIMELINE}
    )
    SELECT user_id, arg_min(event_id, place) AS first_event_id, arg_max(event_id, place) AS last_event_id,
           count(*) AS n_searches, count(DISTINCT query_norm) FILTER (counted) AS n_texts,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
           string_agg(query_norm, ' > ' ORDER BY place) FILTER (counted) AS path, arg_max(clicked, place) AS succeeded
    FROM (SELECT *, max(place) FILTER (begins) OVER (PARTITION BY user_id ORDER BY place) AS chain FROM marked)
    GROUP BY user_id, chain HAVING n_texts >= 2"""

REWRITE_DESTINATIONS = f"""
    WITH RECURSIVE usual AS (
        FROM ({REFORMULATION_PAIRS})
        QUALIFY row_number() OVER (PARTITION BY from_query ORDER BY n_rewrites DESC, to_query) = 1
    ), walks AS (
        SELECT [from_query, to_query] AS texts, n_rewrites, success_rate FROM usual
        UNION ALL SELECT list_append(texts, to_query), least(w.n_rewrites, u.n_rewrites), u.success_rate
        FROM walks w JOIN usual u ON from_query = texts[-1] WHERE w.success_rate < 0.5 AND to_query NOT IN texts
    )
    SELECT texts[1] AS query_norm, texts[-1] AS destination, (len(texts) - 1)::INT AS n_steps,
           array_to_string(texts, ' > ') AS path, n_rewrites, success_rate, success_rate >= 0.5 AS resolved
    FROM walks QUALIFY len(texts) = max(len(texts)) OVER (PARTITION BY texts[1])"""

OUTAGE_PERIODS = f"""
    WITH hours AS (
        SELECT date_trunc('hour', ts) AS hour, count(*) AS n, count_if(clicked) AS n_clicked
        FROM (SELECT DISTINCT * FROM {SCORED_SEARCHES} WHERE ts IS NOT NULL) GROUP BY ALL
    ), faulty AS (FROM hours QUALIFY n >= 5 AND 2 * n_clicked * sum(n) OVER () < n * sum(n_clicked) OVER ())
    SELECT hour AS outage_start, (
        SELECT min(hour) + INTERVAL 1 HOUR FROM faulty
        WHERE hour >= f.hour AND hour + INTERVAL 1 HOUR NOT IN (SELECT hour FROM faulty)
    ) AS outage_end
    FROM faulty f WHERE hour - INTERVAL 1 HOUR NOT IN (SELECT hour FROM faulty)"""

OUTAGE_SESSION_IMPACT = f"""
    SELECT outage_start, outage_end, user_id, session_start, session_end, n_queries AS n_searches, (
        SELECT count(*) FROM {_DISTINCT_SEARCHES}
        WHERE user_id = s.user_id AND ts BETWEEN session_start AND session_end
          AND ts >= outage_start AND ts < outage_end
    ) AS n_inside, no_click_session
    FROM ({sessions(_DISTINCT_SEARCHES)}) s
    JOIN ({OUTAGE_PERIODS}) ON session_start < outage_end AND session_end >= outage_start"""

NO_CLICK_RATES = f"""
    SELECT session_start::DATE AS day, count(*) AS n_sessions, count(touched) AS n_touched,
           avg(no_click_session) AS no_click_rate,
           avg(no_click_session) FILTER (touched IS NULL) AS no_click_rate_untouched
    FROM ({sessions(_DISTINCT_SEARCHES)})
    LEFT JOIN (SELECT DISTINCT user_id, session_start, true AS touched FROM ({OUTAGE_SESSION_IMPACT}))
    USING (user_id, session_start) GROUP BY ALL"""

CONCURRENT_SESSIONS = f"""
    WITH reached AS (
        SELECT *, unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS hour_start
        FROM ({sessions(_DISTINCT_SEARCHES)})
    ), pieces AS (
        SELECT hour_start, no_click_session, greatest(session_start, hour_start) AS begins,
               least(session_end, hour_start + INTERVAL 1 HOUR) AS ends
        FROM reached
    ), counted AS (
        SELECT *, (SELECT count(*) FROM pieces o
                   WHERE o.hour_start = p.hour_start AND p.begins BETWEEN o.begins AND o.ends) AS at_once
        FROM pieces p
    )
    SELECT hour_start, count(*) AS n_sessions, max(at_once) AS peak_sessions,
           first(begins ORDER BY at_once DESC, begins) AS peak_at,
           sum(epoch_us(ends) - epoch_us(begins)) / 3.6e9 AS mean_sessions, avg(no_click_session) AS no_click_rate
    FROM counted GROUP BY hour_start"""
