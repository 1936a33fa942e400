"""DuckDB reference SQL for the ``dashboards`` jobs."""

from searchlens.plans.log_diagnostics_sql import classify_searches_sql
from searchlens.plans.log_reports_sql import SCORED_SEARCHES

_PERIOD_EXPRESSIONS = {
    "day": "ts::DATE",
    "week": "date_trunc('week', ts)::DATE",
    "all": "NULL::DATE",
}

DASHBOARD_KPI_ROLLUP = (
    f"WITH searches AS {classify_searches_sql(f'(FROM {SCORED_SEARCHES} WHERE counted)')}"
    + " UNION ALL ".join(
        f"""
    SELECT '{level}' AS level, {period_start} AS period_start, {query_class} AS query_class, count(*) AS queries,
           count(DISTINCT user_id) AS n_users, avg(clicked::INT) AS ctr, avg(rr) AS mrr
    FROM searches GROUP BY 1, 2, 3"""
        for level, period_start in _PERIOD_EXPRESSIONS.items()
        for query_class in ("query_class", "NULL::VARCHAR")
    )
)

EVAL_BASE = """
    SELECT source, query_id, count(*) AS n_rel, count(rank) AS n_rel_retrieved, min(rank) AS best_rank
    FROM (SELECT query_id, doc_id, unnest((SELECT list(DISTINCT source) FROM candidate_runs)) AS source
          FROM qrels WHERE relevance > 0)
    LEFT JOIN (FROM candidate_runs WHERE rank BETWEEN 1 AND 10) USING (source, query_id, doc_id) GROUP BY ALL"""

PUBLISH_EVALUATION_VIEWS = f"""
    SELECT source, split, n_rel, count(*) AS n_queries, count(*) - count(best_rank) AS n_missed,
           avg(n_rel_retrieved / n_rel) AS avg_recall_at_10, avg(coalesce(1 / best_rank, 0)) AS avg_mrr_at_10
    FROM ({EVAL_BASE}) LEFT JOIN eval_queries USING (query_id) GROUP BY ALL"""
