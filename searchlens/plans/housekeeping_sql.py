"""DuckDB reference SQL for the ``housekeeping`` jobs."""

_TABLES_WITH_QUERY_ID = (
    "search_events",
    "click_events",
    "eval_queries",
    "qrels",
    "candidate_runs",
    "judge_pools",
    "judge_picks",
)

TABLE_COUNTS = " UNION ALL ".join(
    [
        "SELECT 'corpus_docs' AS table_name, count(*) AS n_rows, NULL::BIGINT AS n_queries FROM corpus_docs",
        *[
            f"SELECT '{name}', count(*), count(DISTINCT query_id) FROM {name}"
            for name in _TABLES_WITH_QUERY_ID
        ],
    ]
)

COPY_TABLE = "SELECT * FROM search_events"

EXPORT_TABLE = "SELECT * FROM corpus_docs"
