"""Top-k maximum inner product search using one vantage-point tree per shard.

The index is a table with one tree per row. Queries are partitioned into blocks, and each (block, shard) pair is a
*cell* of bounded size. Trees and blocks are written once to shared storage, and a task reads the tree and block for
each cell assigned to it. A join would replicate every tree for every block, making disk usage quadratic in table size.

Vectors are hash-partitioned by id, so each shard is a random sample and duplicate vectors are spread across all shards.
Shards are searched in passes of increasing size: a query's results from earlier shards are used to prune later trees
and to filter out worse candidates. The number of rows to merge therefore grows logarithmically with the index size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.batches import file_system
from searchlens.llm.vantage_tree import LEAF_SIZE, KnnSearch, VantageTree
from searchlens.operators.joins import broadcast_if_small, lookup_join, union_by_name
from searchlens.operators.skew import repartition_for_compute
from searchlens.operators.windows import top_per_group
from searchlens.sources.formats import empty_df
from searchlens.sources.scratch import Workspace, materialize

RELAXATION = 2.0
SHARD_BYTES = 32 * 2**20
BLOCK_BYTES = 16 * 2**20

# Small tables still get this many shards, provided they have enough vectors, so that the search runs in parallel.
_FIRST_SHARDS = 16
_MIN_SHARD_VECTORS = 512
_PASS_GROWTH = 16
# Updates may grow shards to this multiple of their target size before all vectors are resharded.
_OVERFILL_FACTOR = 2
_QUERIES_AT_ONCE = 4_096
_CELL_KEY = ["dim", "shard", "block"]
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

PartitionReader = Callable[[dict], pa.Table]


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return finite, non-zero vectors as (vec_id, embedding, dim), deduplicated by id by keeping the minimum."""
    vectors = rows.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda component: component != 0)
    )
    return (
        vectors.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dim", F.size("embedding"))
    )


def _num_partitions(n_vectors: Column, partition_bytes: int) -> Column:
    """Return the number of partitions needed for the vectors of one ``dim``, assuming double precision."""
    return F.ceil(n_vectors * 8 * (F.col("dim") + 2) / partition_bytes)


def _num_shards(n_vectors: Column, shard_bytes: int) -> Column:
    min_parallelism = F.least(
        F.ceil(n_vectors / _MIN_SHARD_VECTORS), F.lit(_FIRST_SHARDS)
    )
    return F.greatest(_num_partitions(n_vectors, shard_bytes), min_parallelism)


def _hash_partition_id(part: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), f"n_{part}s").alias(part)


def _assign_partitions(
    vectors: DataFrame, partition_counts: DataFrame, part: str
) -> DataFrame:
    return lookup_join(vectors, partition_counts, "dim", "inner").withColumn(
        part, _hash_partition_id(part)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_shard_trees(
    vectors: DataFrame, shard_counts: DataFrame, leaf_size: int
) -> DataFrame:
    """Partition each ``dim`` into ``n_shards`` and build one tree per shard, using float32 when it is lossless."""
    group_cols = ["dim", "shard", "n_shards"]

    def build_tree(shard: pa.Table) -> pa.Table:
        points = _to_matrix(shard["embedding"].combine_chunks())
        with np.errstate(over="ignore"):
            points_f32 = points.astype(np.float32, copy=False)
        tree = VantageTree.build(
            shard["vec_id"].to_numpy(),
            points_f32 if (points_f32 == points).all() else points,
            leaf_size,
        )
        group_key = {name: shard[name][:1] for name in group_cols}
        return pa.table(
            {**group_key, "n_vectors": [len(shard)], "tree": [tree.to_bytes()]}
        )

    shards = repartition_for_compute(
        _assign_partitions(vectors, shard_counts, "shard"), "dim", "shard"
    ).groupBy(*group_cols)
    return shards.applyInArrow(
        build_tree,
        "dim INT, shard BIGINT, n_shards BIGINT, n_vectors BIGINT, tree BINARY",
    )


def build_index(
    rows: DataFrame, shard_bytes: int = SHARD_BYTES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Build a materialized index from (vec_id, embedding) rows, with one row per non-empty shard.

    Input is filtered by ``select_valid_vectors``. The output columns are ``dim, shard, n_shards, n_vectors, tree``. No
    training or sampling is involved. Duplicate vectors within a shard are stored as one point with multiple ids.
    """
    with Workspace(rows.sparkSession) as workspace:
        vectors = workspace.materialize(select_valid_vectors(rows))
        shard_counts = vectors.groupBy("dim").agg(
            _num_shards(F.count("*"), shard_bytes).alias("n_shards")
        )
        return materialize(
            _build_shard_trees(vectors, workspace.materialize(shard_counts), leaf_size)
        )


def get_indexed_vectors(index: DataFrame) -> DataFrame:
    """Return the exact vectors stored in an index as (vec_id, embedding, dim) rows, in double precision."""

    def extract_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized in (
            serialized for batch in batches for serialized in batch["tree"]
        ):
            tree = VantageTree.from_bytes(serialized.as_py())
            vectors = np.repeat(tree.points, np.diff(tree.id_offsets), axis=0).astype(
                np.float64
            )
            embeddings = pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
            )
            yield pa.record_batch({"vec_id": tree.ids, "embedding": embeddings})

    vectors = index.select("tree").mapInArrow(
        extract_vectors, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return vectors.withColumn("dim", F.size("embedding"))


def update_index(
    index: DataFrame,
    changes: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Upsert (vec_id, embedding) rows and return the full index as a new materialized table.

    An id with no valid vector (see ``select_valid_vectors``), e.g. a null embedding, is deleted if present. Only shards
    that a changed id hashes to are rebuilt. Once a dimension needs more than twice its current number of shards, all
    its vectors are resharded to keep tree sizes bounded. Updates are idempotent with respect to the indexed vectors.
    Null ids and extra columns are ignored, duplicate rows count once, and either table may be empty.
    """
    with Workspace(index.sparkSession) as workspace:
        changed_ids = workspace.materialize(
            changes.select(F.col("vec_id").cast("long")).dropna().distinct()
        )
        upserts = workspace.materialize(select_valid_vectors(changes))
        sizes_by_dim = union_by_name(
            [index.drop("tree"), upserts.select("dim", F.lit(1).alias("n_vectors"))]
        ).groupBy("dim")
        current = F.max("n_shards")
        required = _num_shards(F.sum("n_vectors"), shard_bytes)
        shard_counts = sizes_by_dim.agg(
            F.when(required <= _OVERFILL_FACTOR * current, current)
            .otherwise(required)
            .alias("n_shards")
        )
        shard_counts = workspace.materialize(shard_counts)

        # Safe to collect: an index with N shards has fewer than sqrt(2N) distinct n_shards values.
        distinct_counts = F.lit(
            [row[0] for row in index.select("n_shards").distinct().collect()]
        ).cast("array<long>")
        affected = (
            changed_ids.withColumn("n_shards", F.explode(distinct_counts))
            .select("n_shards", _hash_partition_id("shard"))
            .distinct()
        )
        unchanged = index.join(shard_counts, shard_counts.columns, "left_semi").join(
            affected, affected.columns, "left_anti"
        )
        unchanged = broadcast_if_small(
            workspace.materialize(unchanged.select("dim", "shard"))
        )

        retained = get_indexed_vectors(
            index.join(unchanged, unchanged.columns, "left_anti")
        ).join(changed_ids, "vec_id", "left_anti")
        rebuilt = _build_shard_trees(
            union_by_name([retained, upserts]), shard_counts, leaf_size
        )
        return materialize(
            union_by_name(
                [rebuilt, index.join(unchanged, unchanged.columns, "left_semi")]
            )
        )


def _with_score_thresholds(
    queries: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Add the score and id of each query's current ``k``-th neighbour as ``floor`` and ``floor_id``."""
    kth_neighbours = (
        neighbours.filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("vec_id", "floor", "floor_id")
    )
    thresholds = {
        "floor": F.coalesce("floor", F.lit(-np.inf)),
        "floor_id": F.coalesce("floor_id", F.lit(2**63 - 1)),
    }
    return queries.join(kth_neighbours, "vec_id", "left").withColumns(thresholds)


def _write_partitions(
    rows: DataFrame, part: str, workspace: Workspace
) -> PartitionReader:
    """Write each shard or block once to shared storage and return a function that reads the partition for a cell."""
    location = workspace.new_place()
    rows.repartition("dim", part).write.partitionBy("dim", part).parquet(str(location))
    uri = location.qualified()

    def read_partition(cell: dict) -> pa.Table:
        fs, base_path = file_system(uri)
        path = f"{base_path}/dim={cell['dim']}/{part}={cell[part]}"
        return pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)

    return read_partition


def _plan_search_cells(shards: DataFrame, queries: DataFrame) -> DataFrame:
    """Pair each shard with every non-empty query block of the same ``dim`` and distribute the pairs across tasks."""
    cells = repartition_for_compute(shards, "dim", "shard").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    non_empty_blocks = queries.select("dim", "block").distinct()
    return repartition_for_compute(
        lookup_join(
            cells.select(*_CELL_KEY),
            non_empty_blocks,
            non_empty_blocks.columns,
            "left_semi",
        ),
        *_CELL_KEY,
    )


def _search_cells(
    cells: DataFrame,
    tree_of: PartitionReader,
    block_of: PartitionReader,
    k: int,
    relaxation: float,
) -> DataFrame:
    """Search each cell's tree with its query block, keeping the top hits that beat each query's current threshold."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in (cell for batch in batches for cell in batch.to_pylist()):
            tree = VantageTree.from_bytes(tree_of(cell)["tree"][0].as_py())
            for query_batch in block_of(cell).to_batches(_QUERIES_AT_ONCE):
                query_ids, thresholds, threshold_ids = (
                    query_batch[name].to_numpy()
                    for name in ("vec_id", "floor", "floor_id")
                )
                query_idx, ids, scores = KnnSearch(
                    tree, query_ids, _to_matrix(query_batch["embedding"]), thresholds, k
                ).run(relaxation)
                is_better = (scores > thresholds[query_idx]) | (
                    (scores == thresholds[query_idx])
                    & (ids <= threshold_ids[query_idx])
                )
                yield pa.record_batch(
                    {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
                ).filter(is_better)

    return cells.mapInArrow(search, _HITS_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = RELAXATION,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each (vec_id, embedding) query as ``query_id, rank, vec_id, score``.

    The score is the inner product of the original vectors in double precision. Ranks start at 1, and ties go to the
    smaller id. A query never matches its own id or vectors of another dimension. With ``relaxation`` 1 the search is
    exact. Larger values prune more of each tree and may miss neighbours; use ``recall`` to measure how many.

    Like the indexed rows, queries are filtered by ``select_valid_vectors``: null ids are dropped, as are vectors that
    are null, empty or zero or have a null or non-finite component, and duplicate rows count once. Extra columns are
    ignored. A query with fewer than ``k`` candidates returns all of them; an empty index or query set returns no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError(
            f"k and the relaxation must be at least 1, not {k} and {relaxation}"
        )
    spark = index.sparkSession
    with Workspace(spark) as workspace:
        queries = workspace.materialize(select_valid_vectors(queries))
        partition_counts = queries.groupBy("dim").agg(
            _num_partitions(F.count("*"), block_bytes).alias("n_blocks")
        )
        partition_counts = workspace.materialize(
            partition_counts.join(
                index.groupBy("dim").agg((F.max("shard") + 1).alias("n_shards")), "dim"
            )
        )
        shards = lookup_join(
            index.select("dim", "shard"), partition_counts, "dim", "inner"
        )
        read_tree = _write_partitions(
            index.select("dim", "shard", "tree"), "shard", workspace
        )
        queries, n_shards = (
            _assign_partitions(queries, partition_counts, "block"),
            partition_counts.agg(F.max("n_shards")).first()[0] or 0,
        )

        neighbours, start, end = (
            empty_df(spark, f"{_HITS_SCHEMA}, rank INT"),
            0,
            _FIRST_SHARDS,
        )
        while start < n_shards:
            read_block = _write_partitions(
                _with_score_thresholds(
                    queries.filter(F.col("n_shards") > start), neighbours, k
                ),
                "block",
                workspace,
            )
            cells = _plan_search_cells(
                shards.filter(F.col("shard").between(start, end - 1)), queries
            )
            hits = _search_cells(cells, read_tree, read_block, k, relaxation)
            top_k = top_per_group(
                union_by_name([neighbours.drop("rank"), hits]),
                ["query_id"],
                [F.desc("score"), "vec_id"],
                k,
            )
            neighbours = (
                workspace.materialize(top_k) if end < n_shards else materialize(top_k)
            )
            start, end = end, end * _PASS_GROWTH
    return neighbours.select("query_id", "rank", "vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> DataFrame:
    """Compute recall against an exact search, as one row of ``n_exact``, ``n_found`` and their ratio, ``recall``."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    counts = joined.agg(F.count("*").alias("n_exact"), F.count("rank").alias("n_found"))
    return counts.withColumn("recall", F.try_divide("n_found", "n_exact"))
