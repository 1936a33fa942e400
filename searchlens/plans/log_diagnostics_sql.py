"""DuckDB SQL equivalents of the ``log_diagnostics`` jobs."""

from searchlens.plans.log_reports_sql import (
    ATTRIBUTABLE_SEARCHES,
    DATED_SEARCHES,
    SCORED_SEARCHES,
    daily_query_kpis_sql,
    sessions,
)

ANOMALOUS_DAYS = f"""
    WITH gaps AS (
        SELECT *, ctr - median(ctr) OVER () AS ctr_gap, mrr - median(mrr) OVER () AS mrr_gap FROM ({daily_query_kpis_sql(DATED_SEARCHES)})
    ), scores AS (
        SELECT day, ctr, mrr, 0.6745 * ctr_gap / nullif(median(abs(ctr_gap)) OVER (), 0) AS ctr_z,
               0.6745 * mrr_gap / nullif(median(abs(mrr_gap)) OVER (), 0) AS mrr_z
        FROM gaps
    )
    SELECT *, coalesce(ctr_z < -3.5 OR mrr_z < -3.5, false) AS is_anomaly FROM scores"""

DIAGNOSE_BAD_DAYS = f"""
    WITH searches AS (
        SELECT day, query_norm, clicked::INT AS clicked, is_anomaly, (
            SELECT bool_or(coalesce(doc_id, '') = '' OR coalesce(rank, -1) < 0)::INT
            FROM click_events c WHERE c.event_id = s.event_id) AS malformed
        FROM {DATED_SEARCHES} s JOIN ({ANOMALOUS_DAYS}) USING (day)
    ), normal AS (FROM searches WHERE NOT is_anomaly),
    overall AS (SELECT avg(clicked) AS usual_ctr, avg(malformed) AS usual_malformed FROM normal)
    SELECT day, count(*) AS queries, avg(clicked) - min(usual_ctr) AS ctr_change,
           avg(coalesce(clicked - usual, 0)) AS rate_effect, ctr_change - rate_effect AS mix_effect,
           avg(malformed) AS malformed_share, min(usual_malformed) AS usual_malformed_share,
           CASE WHEN malformed_share IS NULL OR malformed_share > 3 * usual_malformed_share THEN 'logging'
                WHEN mix_effect < rate_effect THEN 'query_mix' ELSE 'behaviour' END AS cause
    FROM overall, searches
    LEFT JOIN (SELECT query_norm, avg(clicked) AS usual FROM normal GROUP BY ALL) USING (query_norm)
    WHERE is_anomaly GROUP BY day"""

SUGGEST_SPELLING_FIXES = f"""
    WITH texts AS (
        SELECT query_norm, count(*) AS q_count, avg(clicked::INT) AS ctr FROM {SCORED_SEARCHES} WHERE counted GROUP BY ALL
    ), pairs AS (
        SELECT t.*, f.query_norm AS fix, f.q_count AS fix_count, f.ctr AS fix_ctr,
               unnest(range(length(f.query_norm) + 1)) AS i
        FROM texts t JOIN texts f ON f.q_count > greatest(t.q_count, 19) AND f.ctr > t.ctr
        WHERE abs(length(t.query_norm) - length(f.query_norm)) <= 1
    )
    SELECT DISTINCT ON (query_norm) * EXCLUDE (i), q_count * (fix_ctr - ctr) AS gained_clicks FROM pairs
    WHERE left(query_norm, i) = left(fix, i) AND (
        query_norm[i + 1:] IN (fix[i + 2:], fix[i + 2] || fix[i + 1] || fix[i + 3:])
        OR query_norm[i + 2:] IN (fix[i + 1:], fix[i + 2:]))
    ORDER BY fix_count DESC, fix"""

CLICK_RANK_PROFILE = f"""
    SELECT day, count(*) AS n_clicked, count(*) FILTER (best = 1) / count(*) AS share_rank_1,
           count(*) FILTER (best IN (2, 3)) / count(*) AS share_rank_2_to_3,
           count(*) FILTER (best BETWEEN 4 AND 10) / count(*) AS share_rank_4_to_10,
           count(*) FILTER (best > 10) / count(*) AS share_deeper,
           count(*) FILTER (best < 1 OR best IS NULL) / count(*) AS share_invalid
    FROM {DATED_SEARCHES} WHERE clicked GROUP BY day"""

HOURLY_CLICK_VOLUME = """
    WITH hours AS (
        SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT s.event_id) AS n_searches,
               count(c.event_id) AS n_clicks
        FROM (SELECT DISTINCT * FROM search_events WHERE ts IS NOT NULL) s
        LEFT JOIN click_events c ON c.event_id = s.event_id GROUP BY ALL
    )
    SELECT *, n_clicks / n_searches AS clicks_per_search,
           (SELECT sum(o.n_clicks) / sum(o.n_searches) FROM hours o
            WHERE hour(o.hour_start) = hour(h.hour_start) AND o.hour_start <> h.hour_start) AS usual_clicks_per_search
    FROM hours h"""

MALFORMED_CLICK_AUDIT = """
    SELECT s.ts::DATE AS day, count(*) AS n_clicks, count(*) FILTER (s.event_id IS NULL) AS n_orphans,
           count(*) FILTER (c.doc_id IS NULL OR c.doc_id = '') AS n_missing_doc,
           count(*) FILTER (c.rank IS NULL) AS n_missing_rank, count(*) FILTER (c.rank < 1) AS n_rank_below_one,
           count(*) FILTER (s.event_id IS NOT NULL AND s.user_id IS DISTINCT FROM c.user_id) AS n_wrong_user,
           count(*) - count(DISTINCT (c.event_id, c.user_id, c.query_id, c.doc_id, c.rank)) AS n_repeats
    FROM click_events c LEFT JOIN (SELECT DISTINCT * FROM search_events) s ON s.event_id = c.event_id GROUP BY ALL"""

QUERY_MIX_SHIFT = f"""
    WITH texts AS (
        SELECT *, n / sum(n) OVER (PARTITION BY day) AS share, day = min(day) OVER (PARTITION BY query_norm) AS is_new
        FROM (SELECT day, query_norm, count(*) AS n FROM {DATED_SEARCHES} GROUP BY ALL)
    ), yesterday AS (SELECT day + 1 AS day, query_norm, n AS n_before, share AS share_before FROM texts)
    SELECT day, sum(n)::BIGINT AS queries, sum(if(is_new, n, 0)) / sum(n) AS new_query_share,
           if(count(n_before) > 0, sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2, NULL) AS distance,
           if(count(n_before) > 0,
              first(query_norm ORDER BY n - coalesce(n_before, 0) DESC NULLS LAST, query_norm), NULL)
               AS top_riser
    FROM texts FULL JOIN yesterday USING (day, query_norm) GROUP BY day HAVING count(n) > 0"""

HEAVY_USER_IMPACT = f"""
    WITH marked AS (
        SELECT *, user_id IS NOT NULL AND 100 * count(*) OVER (PARTITION BY user_id) > count(*) OVER () AS heavy
        FROM {DATED_SEARCHES}
    ), users AS (SELECT day, user_id, avg(clicked::INT) AS ctr FROM marked WHERE user_id IS NOT NULL GROUP BY ALL)
    SELECT day, count(*) AS queries, avg(heavy::INT) AS heavy_share, avg(clicked::INT) AS ctr,
           avg(clicked::INT) FILTER (NOT heavy) AS ctr_without_heavy,
           (SELECT avg(u.ctr) FROM users u WHERE u.day = m.day) AS ctr_per_user
    FROM marked m GROUP BY day"""


def classify_searches_sql(searches: str) -> str:
    """Return SQL that adds ``query_class`` to each search."""
    return rf"""(
        SELECT s.*, CASE WHEN regexp_full_match(trim(query_norm, ' '), '[^ ]*\.[A-Za-z]{{2}}[^ ]*') THEN 'url'
                         ELSE coalesce(l.query_class, 'other') END AS query_class
        FROM {searches} s LEFT JOIN (
            SELECT query_norm, query_class FROM query_labels GROUP BY query_norm, query_class
            QUALIFY row_number() OVER (PARTITION BY query_norm ORDER BY count(*) DESC, query_class) = 1
        ) l USING (query_norm))"""


_CLASSIFIED_SEARCHES = classify_searches_sql(DATED_SEARCHES)

KPIS_BY_QUERY_CLASS = f"""
    SELECT day, query_class, count(*) AS queries, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
           avg(clicked::INT) AS ctr, avg(rr) AS mrr
    FROM {_CLASSIFIED_SEARCHES} GROUP BY day, query_class"""

CTR_CHANGE_ATTRIBUTION = f"""
    WITH daily AS ({KPIS_BY_QUERY_CLASS}), usual AS (
        SELECT query_class, count(*) / sum(count(*)) OVER () AS usual_share, avg(clicked::INT) AS class_ctr,
               sum(sum(clicked::INT)) OVER () / sum(count(*)) OVER () AS overall_ctr
        FROM {_CLASSIFIED_SEARCHES} GROUP BY query_class
    ), grid AS (SELECT *, unnest((SELECT list(DISTINCT day) FROM daily)) AS day FROM usual)
    SELECT day, query_class, coalesce(d.share, 0) AS share, ctr,
           (coalesce(d.share, 0) - usual_share) * (class_ctr - overall_ctr) AS mix_effect,
           coalesce(d.share * (ctr - class_ctr), 0) AS rate_effect
    FROM grid LEFT JOIN daily d USING (day, query_class)"""

LOST_CLICK_IMPACT = f"""
    WITH searches AS (
        SELECT *, avg(clicked::INT) OVER () AS overall,
               bool_or(clicked) OVER (PARTITION BY query_norm, user_id) AS served
        FROM {SCORED_SEARCHES} WHERE counted
    ), weak AS (
        SELECT query_norm, count(*) AS q_count, count(*) FILTER (clicked) AS n_clicked,
               count(DISTINCT user_id) FILTER (NOT served) AS users_failed, q_count * overall - n_clicked AS lost_clicks
        FROM searches GROUP BY query_norm, overall HAVING q_count >= 20 AND n_clicked / q_count < overall
    )
    SELECT *, lost_clicks / sum(lost_clicks) OVER () AS share_of_loss FROM weak"""

QUERY_CTR_DROPS = f"""
    WITH weeks AS (
        SELECT query_norm, date_trunc('week', day)::DATE AS week, count(*) AS n, sum(clicked::INT) AS hits
        FROM {DATED_SEARCHES} GROUP BY ALL
    )
    SELECT w.query_norm, w.week, w.n AS q_count, w.hits / w.n AS ctr, sum(b.n)::BIGINT AS base_count,
           sum(b.hits) / sum(b.n) AS base_ctr
    FROM weeks w JOIN weeks b ON b.query_norm = w.query_norm AND w.week - b.week IN (7, 14, 21, 28)
    GROUP BY w.query_norm, w.week, w.n, w.hits
    HAVING w.n >= 5 AND sum(b.n) >= 20 AND 2 * w.hits * sum(b.n) < sum(b.hits) * w.n"""

BURIED_RESULTS = """
    WITH visits AS (
        SELECT event_id, query_norm, doc_id, min(rank) AS best
        FROM search_events JOIN click_events USING (event_id)
        WHERE trim(query_norm, ' ') <> '' AND doc_id <> '' AND rank >= 1 GROUP BY ALL
    )
    SELECT query_norm, doc_id, count(*) AS n_searches, avg(best) AS avg_rank, sum(1 - 1 / best) AS rr_gain
    FROM visits GROUP BY query_norm, doc_id
    QUALIFY row_number() OVER (PARTITION BY query_norm ORDER BY count(*) DESC, doc_id) = 1
        AND n_searches >= 10 AND avg_rank > 2"""


def reformulation_pairs_sql(searches: str) -> str:
    """Return SQL that finds query reformulations in scored searches with a non-null user ID and timestamp."""
    return f"""
    WITH steps AS (
        SELECT *, lead({{'ts': ts, 'text': query_norm, 'counted': counted, 'clicked': clicked}})
                  OVER (PARTITION BY user_id ORDER BY ts, event_id) AS retry
        FROM (SELECT DISTINCT * FROM {searches})
    )
    SELECT query_norm AS from_query, retry.text AS to_query, count(*) AS n_rewrites, count(DISTINCT user_id) AS n_users,
           avg(retry.clicked::INT) AS success_rate
    FROM steps
    WHERE NOT clicked AND counted AND retry.counted AND retry.text <> query_norm AND retry.ts <= ts + INTERVAL 30 MINUTE
    GROUP BY ALL HAVING count(*) >= 2"""


REFORMULATION_PAIRS = reformulation_pairs_sql(ATTRIBUTABLE_SEARCHES)

SESSION_LENGTH_DISTRIBUTION = f"""
    SELECT n_queries, count(*) AS n_sessions, count(*) / sum(count(*)) OVER () AS share,
           avg(no_click_session) AS no_click_rate, avg(possible_reformulation) AS possible_reformulation_rate,
           avg(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS avg_seconds
    FROM ({sessions(ATTRIBUTABLE_SEARCHES)}) GROUP BY n_queries"""

SESSION_GAP_SENSITIVITY = " UNION ALL ".join(f"""
    SELECT {gap} AS gap_minutes, count(*) AS n_sessions, avg((n_queries = 1)::INT) AS single_search_rate,
           avg(no_click_session) AS no_click_rate, avg(possible_reformulation) AS possible_reformulation_rate
    FROM ({sessions(ATTRIBUTABLE_SEARCHES, gap)})""" for gap in (5, 15, 30, 60, 120))

CTR_NO_CLICK_CORRELATION = f"""
    WITH all_sessions AS ({sessions(ATTRIBUTABLE_SEARCHES)}), days AS (
        SELECT session_start::DATE AS day, avg(no_click_session) AS rate FROM all_sessions GROUP BY ALL
    )
    SELECT count(*) AS n_days,
           if(count(DISTINCT ctr) > 1 AND count(DISTINCT rate) > 1, corr(ctr, rate), NULL) AS correlation,
           (SELECT avg((n_queries = 1)::INT) FROM all_sessions) AS single_search_share
    FROM days JOIN ({daily_query_kpis_sql(DATED_SEARCHES)}) USING (day)"""
