import numpy as np
import pytest

from searchlens.llm import nearest_neighbours, queries, queries_sql, vantage_tree
from searchlens.llm.corpus import SCHEMAS
from searchlens.llm.nearest_neighbours import (
    RELAXATION,
    build_index,
    get_indexed_vectors,
    search_index,
    update_index,
)
from searchlens.llm.vantage_tree import KnnSearch, VantageTree
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb_query,
)

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]


def generate_vector_datasets(n: int = 3_000) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    isotropic = rng.normal(size=(n, 24))
    low_rank = rng.normal(size=(n, 4)) @ rng.normal(size=(4, 24))
    clustered = rng.normal(size=(30, 24))[np.arange(n) % 30] + 0.15 * isotropic
    datasets = {
        "even": isotropic,
        "flat": low_rank / np.linalg.norm(low_rank, axis=1, keepdims=True),
        "clustered": clustered / np.linalg.norm(clustered, axis=1, keepdims=True),
        "all lengths": isotropic * 10.0 ** rng.integers(-30, 30, (n, 1)),
        "a third copies": np.where(
            np.arange(n)[:, None] % 3 == 0, isotropic[0], isotropic
        ),
        "mostly ties": np.eye(24)[np.arange(n) % 24]
        - np.eye(24)[rng.integers(0, 24, n)] / 2,
    }
    return {name: vectors.astype(np.float32) for name, vectors in datasets.items()}


VECTOR_DATASETS = generate_vector_datasets()


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = sum(
            (vectors.astype(float) * vectors[query_id].astype(float)).T
        ).tolist()
        top_ids = sorted(
            (n for n in range(len(vectors)) if n != query_id),
            key=lambda n: (-scores[n], n),
        )[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


def walk(
    vectors: np.ndarray, relaxation: float, k: int = 10
) -> tuple[list[tuple], float]:
    """Run a k-NN search for every 50th vector; return (query_id, vec_id, score) hits and the fraction of pairs compared."""
    ids = np.arange(len(vectors))
    query_ids = np.arange(0, len(vectors), 50)
    tree = VantageTree.from_bytes(
        VantageTree.build(ids[::-1], vectors[::-1], leaf_size=16).to_bytes()
    )
    search = KnnSearch(
        tree, query_ids, vectors[query_ids], np.full(len(query_ids), -np.inf), k
    )
    query_indices, neighbour_ids, scores = search.run(relaxation)
    hits = list(
        zip(query_ids[query_indices].tolist(), neighbour_ids.tolist(), scores.tolist())
    )
    return hits, search.n_compared / len(query_ids) / len(vectors)


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_search_is_exact_at_relaxation_one_and_has_90_percent_recall_by_default(
    shape, monkeypatch
):
    monkeypatch.setattr(vantage_tree, "_PAIRS_AT_ONCE", 500)
    exact = [
        (query_id, n, score)
        for query_id, _, n, score in brute_force_neighbours(
            VECTOR_DATASETS[shape], range(0, 3_000, 50), 10
        )
    ]
    assert walk(VECTOR_DATASETS[shape], 1)[0] == exact
    assert len(
        set(walk(VECTOR_DATASETS[shape], RELAXATION)[0]) & set(exact)
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize("shape", ["flat", "clustered"])
def test_pruning_increases_with_relaxation_on_structured_data(shape):
    hits, compared_fractions = zip(
        *(walk(VECTOR_DATASETS[shape], relaxation) for relaxation in (1, 2, 50))
    )
    assert 0.25 > compared_fractions[0] > compared_fractions[1] > compared_fractions[2]
    assert len(hits[0]) == len(hits[2]) and hits[0] != hits[2]


@pytest.mark.parametrize("shape", ["all lengths", "a third copies", "mostly ties"])
def test_search_is_exact_across_multiple_shards_blocks_and_passes(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(nearest_neighbours, "_FIRST_SHARDS", 2)
    monkeypatch.setattr(nearest_neighbours, "_PASS_GROWTH", 3)
    monkeypatch.setattr(nearest_neighbours, "_QUERIES_AT_ONCE", 7)
    vectors = VECTOR_DATASETS[shape][:600]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(embeddings, shard_bytes=15_000, leaf_size=8)
    shard_sizes = [row.n_vectors for row in index.collect()]
    assert len(shard_sizes) == 9 and sum(shard_sizes) == 600 and max(shard_sizes) < 100
    neighbours = search_index(
        index, embeddings.filter("vec_id % 10 = 0"), 5, relaxation=1, block_bytes=5_000
    )
    assert sorted(collect_rows(neighbours)) == brute_force_neighbours(
        vectors, range(0, 600, 10), 5
    )


def test_shuffles_only_cell_keys_and_skips_empty_blocks(spark, monkeypatch):
    cell_keys = []
    search_cells = nearest_neighbours._search_cells

    def search_cells_spy(cells, *args):
        cell_keys.extend(cells.collect())
        return search_cells(cells, *args)

    monkeypatch.setattr(nearest_neighbours, "_search_cells", search_cells_spy)
    vectors = VECTOR_DATASETS["even"][:600]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    neighbours = search_index(
        build_index(embeddings),
        embeddings.filter("vec_id < 5"),
        5,
        relaxation=1,
        block_bytes=1,
    )
    assert sorted(collect_rows(neighbours)) == brute_force_neighbours(
        vectors, range(5), 5
    )
    assert (
        list(cell_keys[0].asDict()) == ["dim", "shard", "block"]
        and len(cell_keys) == len(set(cell_keys)) == 2 * 5
    )


def test_handles_invalid_vectors_duplicates_mixed_dimensions_and_column_collisions(
    spark, either_path
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [-1.0, 3.0]),
        (3, [5.0, 5.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings = make_df(
        spark,
        f"{EMBEDDINGS_SCHEMA}, dim INT, score INT, shard INT",
        [(*row, 0, 0, 0) for row in rows],
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    assert_same_rows(
        search_index(
            build_index(embeddings, shard_bytes=20), embeddings, block_bytes=20
        ),
        expected,
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    index = build_index(single_row_df)
    assert (
        search_index(build_index(empty_df), single_row_df).collect()
        == search_index(index, empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        search_index(index, single_row_df, relaxation=0.5)


def test_job_is_exact_at_relaxation_one_and_has_90_percent_recall_by_default(
    spark, sample_dir
):
    sql = queries_sql.EXACT_NEAREST_EMBEDDINGS
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir, relaxation=1), sample_dir, sql
    )
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in run_duckdb_query(sample_dir, sql)[1]
    }
    approximate = set(
        collect_rows(
            queries.nearest_embeddings(spark, sample_dir).select("query_id", "vec_id")
        )
    )
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.9 * len(
        exact
    )
    recall_metrics = queries.neighbour_recall(
        spark, sample_dir, relaxations=[RELAXATION]
    )
    assert_same_rows(
        recall_metrics,
        [
            (
                RELAXATION,
                len(exact),
                len(approximate & exact),
                len(approximate & exact) / len(exact),
            )
        ],
    )


def test_incremental_update_matches_full_rebuild_and_skips_unchanged_trees(spark):
    vectors = dict(enumerate(VECTOR_DATASETS["a third copies"][:400].tolist()))
    index = build_index(
        make_df(spark, EMBEDDINGS_SCHEMA, vectors.items()),
        shard_bytes=4_000,
        leaf_size=4,
    )
    changes = [
        (3, None),
        (4, [0.0] * 24),
        (5, vectors[7]),
        (400, vectors[8]),
        (400, vectors[8]),
        (999, None),
    ]
    changes_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [*changes, (None, vectors[1])]
    ).selectExpr("*", "'x' AS shard", "'x' AS dim")
    vectors = {
        n: vector
        for n, vector in (vectors | dict(changes)).items()
        if vector and any(vector)
    }

    rebuilt_index = build_index(
        make_df(spark, EMBEDDINGS_SCHEMA, vectors.items()),
        shard_bytes=4_000,
        leaf_size=4,
    )
    assert_same_rows(
        update_index(index, changes_df, shard_bytes=4_000, leaf_size=4), rebuilt_index
    )
    small_leaf_index = update_index(index, changes_df, shard_bytes=4_000, leaf_size=2)
    assert 0 < small_leaf_index.exceptAll(index).count() <= 5 < index.count()


def test_growing_index_adds_shards_and_search_stays_exact(spark):
    vectors = VECTOR_DATASETS["even"][:500]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    initial_index = update_index(
        build_index(embeddings.limit(0)),
        embeddings.filter("vec_id < 30"),
        shard_bytes=10_000,
    )
    updated_index = update_index(
        initial_index, embeddings.filter("vec_id >= 20"), shard_bytes=10_000
    )
    assert (
        initial_index.count() == 1
        and max(row.n_vectors for row in updated_index.collect()) < 100
    )
    neighbours = search_index(
        updated_index, embeddings.filter("vec_id % 20 = 0"), k=5, relaxation=1
    )
    assert_same_rows(neighbours, brute_force_neighbours(vectors, range(0, 500, 20), 5))


def test_update_preserves_double_precision_and_handles_dimension_change(spark):
    index = build_index(
        make_df(
            spark,
            "vec_id BIGINT, embedding ARRAY<DOUBLE>",
            [(1, [0.1, 1e200]), (2, [1.0, 2.0])],
        )
    )
    updated_index = update_index(
        index, make_df(spark, EMBEDDINGS_SCHEMA, [(2, [1.0, 2.0, 3.0])])
    )
    unchanged_index = update_index(updated_index, make_df(spark, EMBEDDINGS_SCHEMA, []))
    assert sorted(collect_rows(get_indexed_vectors(unchanged_index))) == [
        (1, [0.1, 1e200], 2),
        (2, [1.0, 2.0, 3.0], 3),
    ]
