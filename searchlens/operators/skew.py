"""Data skew handling: detect hot keys that have too many rows for one task.

These estimates only select the execution path for a row. They never affect results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.sources.scratch import materialize

HOT_GROUP_SETTING = "spark.searchlens.hotGroupRows"

_MIN_HOT_GROUP_ROWS = 20_000
# Expected sampled rows for a group at the threshold, enough to reliably detect a group of twice that size.
_SAMPLED_ROWS_AT_LIMIT = 400
# A task can group and sort this many narrow rows in a few hundred megabytes.
_ROWS_PER_TASK = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data. Spark sizes partitions by bytes and would create too few tasks."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def estimate_num_partitions(rows: DataFrame, n_rows: float) -> int:
    """Return a partition count for about ``n_rows`` narrow rows that uses all cores and caps the rows per task."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_TASK),
    )


def hot_groups(
    rows: DataFrame, group_cols: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Detect hot keys by sampling the key columns. Return them as a materialized DataFrame, or None if there are none.

    By default a group is hot if it exceeds both a minimum size and the average shuffle partition size. There are thus
    fewer hot groups than partitions, and the sample size scales with the partition count rather than the table size.
    ``max_rows`` and ``spark.searchlens.hotGroupRows`` set a fixed threshold instead.
    """
    configured_threshold = rows.sparkSession.conf.get(HOT_GROUP_SETTING, None)
    fixed_thresholds = [
        max(int(threshold), 1)
        for threshold in (configured_threshold, max_rows)
        if threshold is not None
    ]
    if fixed_thresholds:
        threshold = min(fixed_thresholds)
    elif (n_rows := rows.count()) > _MIN_HOT_GROUP_ROWS:
        threshold = max(_MIN_HOT_GROUP_ROWS, n_rows / get_shuffle_partitions(rows))
    else:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
    sampled_counts = (
        rows.select(*group_cols)
        .sample(fraction, seed=0)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("_size"))
    )
    hot_keys = sampled_counts.filter(F.col("_size") > fraction * threshold).drop(
        "_size"
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def apply_by_group_size(
    rows: DataFrame,
    group_cols: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``hot`` to the rest, then union the results.

    Group sizes are estimated eagerly from the key columns only; materialize ``rows`` if it is expensive to recompute.
    """
    hot_keys = hot_groups(rows, group_cols, max_rows)
    if hot_keys is None:
        return ordinary(rows)
    hot_keys = hot_keys.toDF(*[f"_hot_{key}" for key in group_cols])
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in group_cols]
    regular_df = rows.join(hot_keys, join_condition, "left_anti")
    hot_df = rows.join(hot_keys, join_condition, "left_semi")
    return ordinary(regular_df).unionByName(hot(hot_df))
