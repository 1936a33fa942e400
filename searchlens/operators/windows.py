"""Skew-tolerant window operations that stay parallel when one group contains a large share of the rows.

Adaptive query execution can split a skewed join but not a window. Regular groups therefore use a plain window, while
hot groups are range-partitioned and each range receives an offset computed from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchlens.functions.stats import estimate_memory_bytes
from searchlens.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from searchlens.operators.skew import Transform, apply_by_group_size
from searchlens.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on aggregates whose size depends on the time range, not data volume."""
    return Window.partitionBy()


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    No skew handling is needed: for ``k`` up to 1,000, Spark keeps only ``k`` rows per group and task before shuffling.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= k)


def _range_partition(
    df: DataFrame, sort_keys: SortOrder, materialize_fn: Transform = materialize
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and ``_place``, which is consecutive within a range.

    Range boundaries are sampled, so they are only stable once the result is materialized.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize_fn(sorted_df.withColumns(position_cols))


def _range_partition_hot_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Apply ``_range_partition`` with a materialized tiebreaker so that even duplicate rows spread across ranges."""
    with_tiebreaker = materialize(
        df.withColumn("_copy", F.monotonically_increasing_id())
    )
    return _range_partition(with_tiebreaker, [*group_cols, *order_by, "_copy"]).drop(
        "_copy"
    )


def _preceding_ranges_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_offsets(
    partitioned: DataFrame, offsets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its ``_offset``, broadcasting to avoid a second shuffle unless there are too many hot groups.

    Without group columns there is only one offset per range, so the offsets are always broadcast.
    """
    if group_cols:
        offsets = materialize(offsets)
    if (
        not group_cols
        or offsets.agg(estimate_memory_bytes(*offsets.columns)).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        offsets = F.broadcast(offsets)
    return lookup_join(partitioned, offsets, [*group_cols, "_range"])


def _add_row_numbers_from_ranges(
    partitioned: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    range_sizes = partitioned.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = (
        F.zeroifnull(F.sum("_size").over(_preceding_ranges_window(group_cols)))
        - F.col("_first")
        + 1
    )
    joined = _with_offsets(
        partitioned,
        range_sizes.select(*group_cols, "_range", offset.alias("_offset")),
        group_cols,
    )
    return joined.withColumn(output_col, F.col("_offset") + F.col("_place")).drop(
        "_range", "_place", "_offset"
    )


def add_global_row_number(
    df: DataFrame,
    unique_order: SortOrder,
    output_col: str,
    materialize_fn: Transform = materialize,
) -> DataFrame:
    """Add a 1-based global row number with one range shuffle. Only the per-range counts go through a single task."""
    return _add_row_numbers_from_ranges(
        _range_partition(df, unique_order, materialize_fn), [], output_col
    )


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, handling skewed groups."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
    )
    return apply_by_group_size(
        df,
        group_cols,
        ordinary=lambda subset: subset.withColumn(output_col, row_number),
        hot=lambda subset: _add_row_numbers_from_ranges(
            _range_partition_hot_groups(subset, group_cols, order_by),
            group_cols,
            output_col,
        ),
    )


def add_running_sums(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, **sum_cols: str
) -> DataFrame:
    """Add a per-group running sum through the current row for each ``name=input_col``, handling skewed groups."""

    def build_running_sums(
        partition_cols: Sequence[str], sort_keys: SortOrder
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: F.sum(input_col).over(window) for name, input_col in sum_cols.items()
        }

    def sum_hot_groups(subset: DataFrame) -> DataFrame:
        partitioned = _range_partition_hot_groups(subset, group_cols, order_by)
        range_keys = [*group_cols, "_range"]
        totals = partitioned.groupBy(*range_keys).agg(
            *[F.sum(input_col).alias(name) for name, input_col in sum_cols.items()]
        )
        preceding_totals = [
            F.zeroifnull(F.sum(name).over(_preceding_ranges_window(group_cols))).alias(
                name
            )
            for name in sum_cols
        ]
        offsets = totals.select(
            *range_keys, F.struct(*preceding_totals).alias("_offset")
        )
        sums = {
            name: F.col("_offset")[name] + local_sum
            for name, local_sum in build_running_sums(range_keys, ["_place"]).items()
        }
        return (
            _with_offsets(partitioned, offsets, group_cols)
            .withColumns(sums)
            .drop("_range", "_place", "_offset")
        )

    return apply_by_group_size(
        df,
        group_cols,
        lambda subset: subset.withColumns(build_running_sums(group_cols, order_by)),
        sum_hot_groups,
    )


def forward_fill(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value in the group, handling skewed groups."""

    def last_non_null(partition_cols: Sequence[str], sort_keys: SortOrder) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last(column, ignorenulls=True).over(window)

    def fill_hot_groups(subset: DataFrame) -> DataFrame:
        partitioned = _range_partition_hot_groups(subset, group_cols, order_by)
        range_keys = [*group_cols, "_range"]
        last_in_range = F.max_by(
            column, F.when(F.col(column).isNotNull(), F.col("_place"))
        ).alias(column)
        preceding_value = (
            F.last(column, ignorenulls=True)
            .over(_preceding_ranges_window(group_cols))
            .alias("_offset")
        )
        joined = _with_offsets(
            partitioned,
            partitioned.groupBy(*range_keys)
            .agg(last_in_range)
            .select(*range_keys, preceding_value),
            group_cols,
        )
        filled = joined.withColumn(
            column, F.coalesce(last_non_null(range_keys, ["_place"]), "_offset")
        )
        return filled.drop("_range", "_place", "_offset")

    return apply_by_group_size(
        df,
        group_cols,
        lambda subset: subset.withColumn(column, last_non_null(group_cols, order_by)),
        fill_hot_groups,
    )


def lag_in_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute ``lag(value)`` with a self-join on row number, avoiding a window over the whole group."""
    numbered = _add_row_numbers_from_ranges(
        _range_partition_hot_groups(df, group_cols, order_by), group_cols, "_number"
    )
    lagged = numbered.select(
        *group_cols, (F.col("_number") + 1).alias("_number"), value.alias(output_col)
    )
    return lookup_join(numbered, lagged, [*group_cols, "_number"]).drop("_number")
