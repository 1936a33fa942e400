"""DuckDB SQL equivalents of the ``log_reports`` jobs, and query builders shared with other SQL modules."""


def score_searches_sql(
    searches: str = "search_events", clicks: str = "click_events"
) -> str:
    """Return SQL that adds ``best``, ``clicked``, ``rr`` and ``counted`` (non-blank query) to each search."""
    return f"""
        SELECT s.*, c.best, coalesce(c.named, false) AS clicked,
               coalesce(trim(s.query_norm, ' ') <> '', false) AS counted,
               if(c.named, 1 / if(c.best = 0, 1, c.best), NULL)::DOUBLE AS rr
        FROM {searches} s
        LEFT JOIN (SELECT event_id, min(rank) AS best, bool_or(doc_id IS NOT NULL) AS named
                   FROM {clicks} GROUP BY ALL) c
        USING (event_id)"""


def sessionize_sql(searches: str, gap_minutes: int = 30) -> str:
    """Return SQL that adds a per-user ``session_no`` to each search."""
    return f"""
        SELECT * EXCLUDE (turn, pause), count_if(pause) OVER (PARTITION BY user_id ORDER BY turn)::BIGINT AS session_no
        FROM (
            SELECT *, row_number() OVER w AS turn,
                   coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > {gap_minutes * 60_000_000},
                            lag(ts) OVER w IS NULL) AS pause
            FROM {searches} WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id)
        )"""


def sessions(scored_searches: str, gap_minutes: int = 30) -> str:
    """Return SQL that aggregates searches into one row per session, excluding null user IDs."""
    return f"""
        SELECT user_id, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_queries,
               count(DISTINCT query_norm) AS n_distinct_queries, (NOT bool_or(clicked))::INT AS no_click_session,
               (count(DISTINCT query_norm) > 1)::INT AS possible_reformulation
        FROM ({sessionize_sql(scored_searches, gap_minutes)}) WHERE user_id IS NOT NULL GROUP BY ALL"""


def daily_query_kpis_sql(scored_searches: str) -> str:
    return f"""
        SELECT ts::DATE AS day, count(*) AS queries, avg(clicked::INT) AS ctr, avg(rr) AS mrr
        FROM {scored_searches} WHERE counted GROUP BY ALL"""


def daily_session_kpis_sql(scored_searches: str) -> str:
    return f"""
        SELECT session_start::DATE AS day, avg(no_click_session) AS no_click_rate,
               avg(possible_reformulation) AS possible_reformulation_rate
        FROM ({sessions(scored_searches)}) WHERE session_start IS NOT NULL GROUP BY ALL"""


def daily_report(scored_searches: str) -> str:
    return f"SELECT * FROM ({daily_query_kpis_sql(scored_searches)}) NATURAL LEFT JOIN ({daily_session_kpis_sql(scored_searches)})"


def query_report_sql(scored_searches: str) -> str:
    return f"""
        SELECT query_norm, count(*) AS q_count, avg(clicked::INT) AS ctr, avg(rr) AS mrr
        FROM {scored_searches} WHERE counted GROUP BY ALL HAVING count(*) >= 20"""


SCORED_SEARCHES = f"({score_searches_sql()})"
DATED_SEARCHES = f"(SELECT *, ts::DATE AS day FROM {SCORED_SEARCHES} WHERE counted AND ts IS NOT NULL)"
ATTRIBUTABLE_SEARCHES = (
    f"(SELECT * FROM {SCORED_SEARCHES} WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
)

SESSIONIZE_SEARCHES = f"""
    SELECT * EXCLUDE (session_no), session_no::VARCHAR AS sess_num, user_id || ':' || session_no AS session_id
    FROM ({sessionize_sql("search_events")})"""

CLICK_FEATURES = f"SELECT DISTINCT event_id, best AS best_click_rank, clicked::INT AS has_click, rr FROM {SCORED_SEARCHES}"

SESSION_METRICS = f"""
    SELECT user_id || ':' || session_no AS session_id, * EXCLUDE (user_id, session_no, session_start, session_end)
    FROM ({sessions(SCORED_SEARCHES)})"""

NON_BLANK_QUERIES = (
    "SELECT * FROM search_events WHERE regexp_matches(query_norm, '[^ ]')"
)

DAILY_QUERY_KPIS = daily_query_kpis_sql(SCORED_SEARCHES)

DAILY_SESSION_KPIS = daily_session_kpis_sql(SCORED_SEARCHES)

DAILY_KPIS = daily_report(SCORED_SEARCHES)

PER_QUERY_METRICS = query_report_sql(SCORED_SEARCHES)

TOP_BAD_QUERIES = f"""
    SELECT row_number() OVER (ORDER BY ctr, q_count DESC, query_norm)::INT AS position, *
    FROM ({PER_QUERY_METRICS}) QUALIFY position <= 50"""
