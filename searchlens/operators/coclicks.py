"""Query clustering and label propagation on the query-page co-click graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.graph import connected_components, find_nearest_seeds
from searchlens.operators.joins import lookup_join
from searchlens.operators.kpis import distinct_search_queries
from searchlens.operators.query_classes import most_frequent_classes
from searchlens.sources.scratch import materialize


@dataclass(frozen=True)
class LinkThresholds:
    """Minimum count and share of clicked searches to link a query to a page. The share filters out portal pages."""

    min_searches: int = 2
    min_share: float = 0.1


def build_query_page_links(
    searches: DataFrame,
    clicks: DataFrame,
    thresholds: LinkThresholds = LinkThresholds(),
) -> DataFrame:
    """Materialize one row per query-page link, with the query's total (``q_count``) and ``n_clicked`` searches."""
    queries = distinct_search_queries(searches)
    # Emit an extra null-page row per clicked search, so one join yields both per-page and per-query counts.
    valid_clicks = clicks.filter(F.col("doc_id") != "")
    visits = valid_clicks.select(
        "event_id", F.explode(F.array("doc_id", F.lit(None))).alias("doc_id")
    ).distinct()
    counts = (
        lookup_join(visits, queries, "event_id", "inner")
        .groupBy("query_norm", "doc_id")
        .count()
    )
    counts = materialize(counts.filter(F.col("count") >= thresholds.min_searches))

    clicked_counts = counts.filter(F.col("doc_id").isNull()).select(
        "query_norm", F.col("count").alias("n_clicked")
    )
    totals = (
        queries.groupBy("query_norm")
        .agg(F.count("*").alias("q_count"))
        .join(clicked_counts, "query_norm")
    )
    pairs = lookup_join(
        counts.filter(F.col("doc_id").isNotNull()), totals, "query_norm", "inner"
    )
    return materialize(
        pairs.filter(F.col("count") / F.col("n_clicked") >= thresholds.min_share).drop(
            "count"
        )
    )


def cluster_queries_by_coclick(links: DataFrame) -> DataFrame:
    """Cluster queries into connected components by shared pages. Each cluster is named by its minimum ``query_norm``."""
    nodes = links.select("query_norm", "q_count", "n_clicked").distinct()
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    edges = lookup_join(
        links, nodes.select("query_norm", "node"), "query_norm", "inner"
    ).select("node", "doc_id")
    members = materialize(connected_components(nodes, edges, via=["doc_id"]))
    clusters = members.groupBy("group_id").agg(
        F.min("query_norm").alias("cluster"),
        F.count("*").alias("cluster_size"),
        (F.sum("n_clicked") / F.sum("q_count")).alias("cluster_ctr"),
    )
    with_cluster_stats = lookup_join(members, clusters, "group_id", "inner")
    return with_cluster_stats.select(
        "query_norm", "cluster", "cluster_size", "q_count", "cluster_ctr"
    )


def propagate_query_classes(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each reachable query the class of the nearest labelled query. Queries sharing a page are one hop apart."""
    classes = most_frequent_classes(labels)
    seeds = classes.join(
        links.select("query_norm").distinct(), "query_norm", "left_semi"
    )
    nearest_seeds = find_nearest_seeds(
        seeds, links.select("query_norm", "doc_id"), node="query_norm", via="doc_id"
    )
    classified = lookup_join(
        nearest_seeds,
        classes.withColumnRenamed("query_norm", "nearest_seed"),
        "nearest_seed",
        "inner",
    )
    return classified.select("query_norm", "query_class", "nearest_seed", "hops")
