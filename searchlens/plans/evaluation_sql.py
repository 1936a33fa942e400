"""DuckDB reference SQL for the ``evaluation`` jobs."""

from searchlens.plans.collection_sql import MISSING_LABELS, POSITIVES


def _query_scores_sql(positives: str = POSITIVES, cutoffs: str = "[10]") -> str:
    """Build a subquery with one row per source, cutoff and query with a positive label, even if it has no hits."""
    return f"""(
        SELECT p.source, k, p.query_id, count(*) AS n_rel, count(rank) AS n_rel_retrieved, min(rank) AS best_rank,
               count(rank) / count(*) AS recall, coalesce(1 / min(rank), 0) AS rr
        FROM (
            SELECT *, unnest({cutoffs}) AS k
            FROM (SELECT *, unnest((SELECT list(DISTINCT source) FROM candidate_runs)) AS source FROM {positives})
        ) p
        LEFT JOIN candidate_runs c
          ON (c.source, c.query_id, c.doc_id) = (p.source, p.query_id, p.doc_id) AND c.rank BETWEEN 1 AND p.k
        GROUP BY ALL)"""


def _source_means_sql(positives: str = POSITIVES, cutoffs: str = "[10]") -> str:
    return f"""
        SELECT source, k, count(query_id) AS n_queries, avg(recall) AS avg_recall, avg(rr) AS avg_mrr,
               avg((recall > 0)::INT) AS hit_rate
        FROM (SELECT source, unnest({cutoffs}) AS k FROM (SELECT DISTINCT source FROM candidate_runs))
        LEFT JOIN {_query_scores_sql(positives, cutoffs)} USING (source, k) GROUP BY ALL"""


EVALUATE_RETRIEVAL = f"""
    SELECT query_id, n_rel, n_rel_retrieved, best_rank, recall AS recall_at_10, rr AS mrr_at_10
    FROM {_query_scores_sql()} WHERE source = 'lexical'"""

RETRIEVAL_HITS = (
    f"SELECT * EXCLUDE (recall_at_10, mrr_at_10) FROM ({EVALUATE_RETRIEVAL})"
)

EVAL_PER_QUERY = f"SELECT * EXCLUDE (best_rank) FROM ({EVALUATE_RETRIEVAL})"

EVAL_SUMMARY = f"""
    SELECT avg(recall) AS avg_recall_at_10, avg(rr) AS avg_mrr_at_10, count(query_id) AS n_queries
    FROM {_query_scores_sql()} WHERE source = 'lexical'"""

RETRIEVAL_SUMMARY_AT_CUTOFFS = _source_means_sql(cutoffs="[1, 3, 5, 10, 20]")

COMPARE_RETRIEVAL_RUNS = f"""
    WITH scores AS {_query_scores_sql()}, sources AS (SELECT DISTINCT source FROM candidate_runs), diffs AS (
        SELECT x.source AS source_a, y.source AS source_b, a.rr - b.rr AS diff
        FROM sources x JOIN sources y ON x.source < y.source
        LEFT JOIN scores a ON a.source = x.source
        LEFT JOIN scores b ON b.source = y.source AND b.query_id = a.query_id
    )
    SELECT source_a, source_b, count(diff) AS n_queries, count(*) FILTER (diff > 0) AS wins,
           count(*) FILTER (diff < 0) AS losses, count(*) FILTER (diff = 0) AS ties, avg(diff) AS mean_diff,
           if(max(diff) - min(diff) > 1e-12, avg(diff) / stddev_samp(diff) * sqrt(count(diff)), NULL) AS t_statistic
    FROM diffs GROUP BY ALL"""

LABEL_COVERAGE = """
    SELECT source, rank, count(*) AS n_results, count(*) FILTER (grade > 0) AS n_relevant,
           count(*) FILTER (grade <= 0) AS n_rejected, count(*) FILTER (grade IS NULL) AS n_unjudged,
           sum(count(grade)) OVER so_far / sum(count(*)) OVER so_far AS judged_share_so_far
    FROM candidate_runs
    LEFT JOIN (SELECT query_id, doc_id, max(relevance) AS grade FROM qrels GROUP BY ALL) USING (query_id, doc_id)
    GROUP BY source, rank WINDOW so_far AS (PARTITION BY source ORDER BY rank)"""

_EXPANDED_POSITIVES = f"""(
    SELECT * FROM {POSITIVES}
    UNION ALL SELECT query_id, doc_id FROM {MISSING_LABELS} SEMI JOIN {POSITIVES} USING (query_id))"""

REEVALUATE_WITH_EXPANDED_LABELS = f"""
    SELECT source, b.n_queries, b.avg_recall AS recall_before, a.avg_recall AS recall_after,
           b.avg_mrr AS mrr_before, a.avg_mrr AS mrr_after
    FROM ({_source_means_sql()}) b JOIN ({_source_means_sql(_EXPANDED_POSITIVES)}) a USING (source)"""

GRADED_RETRIEVAL_METRICS = """
    WITH grades AS (SELECT query_id, doc_id, max(relevance) AS grade FROM qrels WHERE relevance > 0 GROUP BY ALL),
    best AS (SELECT query_id, list(grade ORDER BY grade DESC) AS ideal FROM grades GROUP BY ALL),
    turns AS (
        SELECT *, row_number() OVER (PARTITION BY source, query_id ORDER BY rank, doc_id) AS turn
        FROM candidate_runs WHERE rank >= 1
    ), places AS (
        SELECT source, query_id, doc_id, max(a.rank + b.turn - a.turn) AS place
        FROM turns b JOIN (SELECT * EXCLUDE (doc_id) FROM turns) a USING (source, query_id)
        WHERE a.turn <= b.turn GROUP BY ALL
    ), lists AS (
        SELECT source, query_id, [coalesce(graded[i], 0) FOR i IN range(1, 11)] AS found
        FROM (SELECT source, query_id, map(list(place), list(grade)) AS graded
              FROM places LEFT JOIN grades USING (query_id, doc_id) GROUP BY ALL)
    ), scores AS (
        SELECT source, (SELECT count(*) FROM best) AS n_queries, list_sum([g / log2(i + 1) FOR g, i IN found]) AS dcg,
               dcg / list_sum([g / log2(i + 1) FOR g, i IN ideal[:10]]) AS ndcg,
               list_sum([len([h FOR h IN found[:i] IF h > 0]) * sign(g) / i FOR g, i IN found]) / len(ideal) AS ap,
               len([g FOR g IN found IF g > 0]) / 10 AS precision
        FROM lists LEFT JOIN best USING (query_id)
    )
    SELECT source, n_queries, sum(coalesce(ndcg, 0)) / n_queries AS ndcg_at_10,
           sum(coalesce(ap, 0)) / n_queries AS map_at_10, sum(coalesce(precision, 0)) / n_queries AS precision_at_10
    FROM scores GROUP BY source, n_queries"""

RETRIEVERS_UNDER_JUDGES = f"""
    WITH claims AS (
        SELECT model, prompt_v, h.source, query_id, h.recall, h.rr,
               count(c.rank) / count(*) AS judge_recall, coalesce(1 / min(c.rank), 0) AS judge_rr
        FROM (SELECT DISTINCT model, prompt_v, query_id, doc_id FROM judge_picks)
        JOIN {_query_scores_sql()} h USING (query_id)
        LEFT JOIN (FROM candidate_runs WHERE rank BETWEEN 1 AND 10) c USING (source, query_id, doc_id) GROUP BY ALL
    )
    SELECT model, prompt_v, source, count(*) AS n_queries, avg(recall) AS recall_human,
           avg(judge_recall) AS recall_judge, avg(rr) AS mrr_human, avg(judge_rr) AS mrr_judge
    FROM claims GROUP BY ALL"""
