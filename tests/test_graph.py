import random
from collections import Counter, defaultdict

import pytest

from searchlens.operators import coclicks, graph
from searchlens.plans import log_diagnostics
from searchlens.sources.scratch import Workspace
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows


def test_connected_components_of_chain_star_random_graph_and_isolated_nodes(spark):
    rng = random.Random(0)
    keys_by_node = {n: {f"chain{n}", f"chain{n + 1}"} for n in range(120)}
    keys_by_node |= {n: {"hub"} for n in range(200, 300)}
    keys_by_node |= {
        n: {f"tangle{rng.randrange(150)}" for _ in range(2)} for n in range(300, 380)
    }
    keys_by_node |= {-1: set(), 2**63 - 1: {"own"}}
    links = make_df(
        spark,
        "node BIGINT, thing STRING",
        [(node, key) for node, keys in keys_by_node.items() for key in keys],
    )
    actual = defaultdict(set)
    for node, component_id in collect_rows(
        graph.connected_components(
            make_df(spark, "node BIGINT", [(n,) for n in keys_by_node]),
            links,
            ["thing"],
        )
    ):
        actual[component_id].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, brute_force.find_connected_components(keys_by_node))
    )


def test_nearest_seed_is_selected_with_ties_broken_by_smallest_seed(spark):
    path = [
        (node, f"{page}")
        for index, node in enumerate("zbcda")
        for page in (index, index + 1)
    ]
    links = make_df(spark, "text STRING, page STRING", [*path, ("far", "x")])
    nearest_seeds = graph.find_nearest_seeds(
        make_df(spark, "text STRING", [("z",), ("a",)]), links, "text", "page"
    )
    assert_same_rows(
        nearest_seeds,
        [("z", "z", 0), ("b", "z", 1), ("c", "a", 2), ("d", "a", 1), ("a", "a", 0)],
    )


def test_each_hop_materializes_fewer_links(spark, monkeypatch):
    link_counts = []
    original_materialize = Workspace.materialize

    def materialize_and_count(workspace, df):
        materialized = original_materialize(workspace, df)
        if "page" in materialized.columns:
            link_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(Workspace, "materialize", materialize_and_count)
    links = make_df(
        spark,
        "text INT, page INT",
        [(n, page) for n in range(4) for page in (n, n + 1)],
    )
    assert (
        graph.find_nearest_seeds(
            make_df(spark, "text INT", [(0,)]), links, "text", "page"
        ).count()
        == 4
    )
    assert link_counts == [8, 5, 3, 1]


def test_pointers_resolve_to_self_referencing_or_missing_root(spark):
    chains = make_df(
        spark,
        "node INT, parent INT",
        [(n, max(n - 1, 0)) for n in range(40)] + [(50, 51), (51, 52)],
    )
    expected = [(n, 0) for n in range(40)] + [(50, 52), (51, 52)]
    assert_same_rows(graph.resolve_root_pointers(chains, "node", "parent"), expected)


def test_link_requires_two_searches_and_at_least_ten_percent_of_clicked_searches(spark):
    visits = (
        [("tenth", "usual")] * 18
        + [("less", "usual")] * 19
        + [("tenth", "rare"), ("less", "rare")] * 2
    )
    visits += [("once", "usual"), ("tenth", None), ("tenth", "")]
    searches = make_df(
        spark,
        "event_id BIGINT, query_norm STRING",
        [(n, row[0]) for n, row in enumerate(visits)] * 2,
    )
    clicks = make_df(
        spark,
        "event_id BIGINT, doc_id STRING",
        [(n, row[1]) for n, row in enumerate(visits)] * 2,
    )
    links = coclicks.build_query_page_links(searches, clicks).select(
        "query_norm", "doc_id"
    )
    assert_same_rows(links, [("tenth", "usual"), ("tenth", "rare"), ("less", "usual")])


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def click_graph(request):
    """Return the input directory and each query's linked pages, search count and clicked search count."""
    folder = request.getfixturevalue(request.param)
    queries = {
        row[0]: row[3]
        for row in read_table_rows(folder, "search_events")
        if row[3] and row[3].strip(" ")
    }
    visits = {
        (row[0], row[3])
        for row in read_table_rows(folder, "click_events")
        if row[3] and row[0] in queries
    }
    n_clicked = Counter(
        queries[event_id] for event_id in {event_id for event_id, _ in visits}
    )
    pages = defaultdict(set)
    for (query, page), n in Counter(
        (queries[event_id], page) for event_id, page in visits
    ).items():
        if n >= 2 and 10 * n >= n_clicked[query]:
            pages[query].add(page)
    return folder, pages, Counter(queries.values()), n_clicked


def test_coclick_clusters_match_brute_force(spark, click_graph):
    folder, pages, n_searches, n_clicked = click_graph
    expected = [
        (
            query,
            min(cluster),
            len(cluster),
            n_searches[query],
            sum(map(n_clicked.get, cluster)) / sum(map(n_searches.get, cluster)),
        )
        for cluster in brute_force.find_connected_components(pages)
        for query in cluster
    ]
    assert_same_rows(log_diagnostics.coclick_query_clusters(spark, folder), expected)


def test_classes_propagate_from_nearest_labelled_query(spark, click_graph):
    folder, pages, _, _ = click_graph
    votes = defaultdict(Counter)
    for query, query_class, _ in read_table_rows(folder, "query_labels"):
        votes[query][query_class] += 1
    nearest = {query: (0, query) for query in pages if query in votes}
    frontier = dict(nearest)
    while frontier:
        candidates = {
            query: [
                path for other, path in frontier.items() if pages[query] & pages[other]
            ]
            for query in pages
        }
        frontier = {
            query: (min(paths)[0] + 1, min(paths)[1])
            for query, paths in candidates.items()
            if paths and query not in nearest
        }
        nearest |= frontier
    expected = [
        (query, max(sorted(votes[seed]), key=votes[seed].get), seed, hops)
        for query, (hops, seed) in nearest.items()
    ]
    assert_same_rows(log_diagnostics.spread_query_classes(spark, folder), expected)
