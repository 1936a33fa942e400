"""Temporal operators that Spark lacks: as-of join, interval overlap join and concurrency. None uses a nested loop join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import from_microseconds, to_microseconds, time_bucket
from searchlens.operators.joins import union_by_name
from searchlens.operators.windows import forward_fill, add_running_sums
from searchlens.sources.scratch import materialize

# Bins are one minute wide at level 0 and eight times wider at each level above.
_BITS_PER_LEVEL = 3


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    output_col: str,
    forward: bool = False,
    allow_equal: bool = True,
    tolerance: Column | None = None,
) -> DataFrame:
    """Join each ``left`` row to the nearest earlier ``right`` row with the same ``by`` keys, as the struct ``output_col``.

    With ``forward``, match the nearest later row instead. Rows are ordered by the ``on`` columns, such as a timestamp
    and an ID; the first of these may differ by at most ``tolerance``. Ties resolve to the greatest ``right`` row. Null
    ``by`` or ``on`` values never match, and unmatched rows get null.

    Both sides are unioned and sorted, and the last ``right`` row is forward-filled, which avoids generating row pairs.
    Hot keys are range-partitioned, and only the last ``right`` row of each range is propagated to later ranges.
    """
    keys = [*by, *on]
    is_valid = reduce(and_, [F.col(key).isNotNull() for key in keys])
    left_rows = left.select(*keys, F.struct("*").alias("_left"))
    right_rows = right.filter(is_valid).select(*keys, F.struct("*").alias("_right"))
    sort_order = [F.desc(column) if forward else F.asc(column) for column in on]
    side_tiebreaker = F.col("_right").isNull() == allow_equal
    filled = forward_fill(
        union_by_name([left_rows, right_rows]),
        by,
        [*sort_order, side_tiebreaker, "_right"],
        "_right",
    )
    if tolerance is not None:
        is_valid &= F.abs(F.col("_right")[on[0]] - F.col(on[0])) <= tolerance
    return filled.filter(F.col("_left").isNotNull()).select(
        "_left.*", F.when(is_valid, F.col("_right")).alias(output_col)
    )


class Period(NamedTuple):
    """The timestamp columns that bound a row's period. The start is inclusive; the end is inclusive if ``closed``."""

    start: str
    end: str
    closed: bool = False

    def lasts_until(self, ts_col: str) -> Column:
        return (
            F.col(ts_col) <= F.col(self.end)
            if self.closed
            else F.col(ts_col) < F.col(self.end)
        )

    def level(self) -> Column:
        """Return the finest bin level at which the period spans at most nine bins."""
        n_minutes = time_bucket(self.end, 1) - time_bucket(self.start, 1)
        return F.floor((F.length(F.bin(n_minutes)) - 1) / _BITS_PER_LEVEL).cast("int")


def _bin_index(ts: Column | str) -> Column:
    return F.call_function(
        "shiftright", time_bucket(ts, 1), F.col("_level") * _BITS_PER_LEVEL
    )


def _explode_to_bins(
    df: DataFrame, period: Period, other_levels: Sequence[int], is_left: bool
) -> DataFrame:
    """Explode each period into one row per join bin, at the coarser of its own level and each of ``other_levels``."""
    own_level, join_levels = F.col("_own_level"), []
    for other_level in other_levels:
        left_is_longer = (
            own_level >= other_level if is_left else own_level <= other_level
        )
        join_levels.append(
            F.struct(
                F.greatest(own_level, F.lit(other_level)).alias("_level"),
                left_is_longer.alias("_longer"),
            )
        )
    with_levels = df.withColumn("_own_level", period.level()).select(
        "*", F.inline(F.array_distinct(F.array(*join_levels)))
    )
    return with_levels.withColumn(
        "_bin", F.explode(F.sequence(_bin_index(period.start), _bin_index(period.end)))
    ).drop("_own_level")


def overlap_join(
    left: DataFrame,
    left_period: Period,
    right: DataFrame,
    right_period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each pair of rows with equal ``by`` keys and overlapping periods once. Other column names must differ.

    Uses hierarchical time bins, joining two periods at the bin level of the longer one. Each row is therefore replicated
    only a few times regardless of its duration, and there is no bin size to tune. Pairs are deduplicated by keeping only
    the bin where the overlap starts. Empty periods and those with a null bound never match. Both inputs are scanned an
    extra time to collect their bin levels, so materialize them if they are expensive to recompute.
    """
    sides = [(left, left_period), (right, right_period)]
    left, right = (df.filter(period.lasts_until(period.start)) for df, period in sides)
    left_levels, right_levels = (
        [row[0] for row in df.select(period.level()).distinct().collect()] or [0]
        for df, period in ((left, left_period), (right, right_period))
    )
    bin_keys = ["_level", "_longer", "_bin"]
    pairs = _explode_to_bins(left, left_period, right_levels, is_left=True)
    pairs = pairs.join(
        _explode_to_bins(right, right_period, left_levels, is_left=False),
        [*by, *bin_keys],
    )
    overlaps = left_period.lasts_until(right_period.start) & right_period.lasts_until(
        left_period.start
    )
    is_first_overlap_bin = F.col("_bin") == _bin_index(
        F.greatest(left_period.start, right_period.start)
    )
    return pairs.filter(overlaps & is_first_overlap_bin).drop(*bin_keys)


def compute_concurrency(
    df: DataFrame, period: Period, bin_minutes: int = 60, **measures: Column
) -> DataFrame:
    """Compute the total and concurrent number of periods for each time bin that at least one period overlaps.

    Returns ``bin_start``, ``n_periods``, the ``peak`` concurrency, its earliest timestamp ``peak_at``, the time-weighted
    ``mean`` concurrency, and each of ``measures`` summed over the bin's periods. Bins are aligned to the Unix epoch.
    Empty periods and those with a null bound are excluded; a closed, zero-length period counts at that instant.

    Uses a sweep line instead of a self-join: periods are clipped to bin boundaries, start and end events are counted
    per timestamp, and a running sum gives the concurrency. Hot bins are range-partitioned.
    """
    if bin_minutes < 1:
        raise ValueError(f"a bin must last at least one minute, not {bin_minutes}")
    width_us = bin_minutes * 60 * 10**6
    start = F.col("_start")
    end = F.col("_end")
    bin_start = F.col("bin_start")
    bounds = to_microseconds(period.start).alias("_start"), to_microseconds(
        period.end
    ).alias("_end")
    measure_cols = [measure.alias(name) for name, measure in measures.items()]
    periods = df.filter(period.lasts_until(period.start)).select(*bounds, *measure_cols)
    bins = F.sequence(
        start - F.pmod(start, width_us),
        end - int(not period.closed),
        F.lit(width_us).cast("long"),
    )

    def make_event(ts: Column, is_start: bool) -> Column:
        return F.struct(ts.alias("_moment"), F.lit(is_start).alias("_opens"))

    endpoints = F.array(
        make_event(F.greatest(start, bin_start), True),
        make_event(F.least(end, bin_start + width_us), False),
    )
    events = periods.withColumn("bin_start", F.explode(bins)).select(
        "*", F.inline(endpoints)
    )
    is_start = F.col("_opens")
    event_counts = events.groupBy("bin_start", "_moment").agg(
        F.count_if(is_start).alias("_opened"),
        F.sum(F.when(is_start, 1).otherwise(-1)).alias("_change"),
        *[F.sum(F.when(is_start, F.col(name))).alias(name) for name in measures],
    )
    running_counts = add_running_sums(
        materialize(event_counts), ["bin_start"], ["_moment"], _after="_change"
    )
    delta, ts = F.col("_change"), F.col("_moment")
    concurrency = F.col("_after") + (F.col("_opened") - delta) * int(period.closed)
    per_bin = running_counts.groupBy("bin_start").agg(
        F.sum("_opened").alias("n_periods"),
        F.max(concurrency).alias("peak"),
        F.min_by(ts, F.struct(-concurrency, ts)).alias("peak_at"),
        (
            F.sum(delta.cast("decimal(20, 0)") * (bin_start - ts)).cast("double")
            / width_us
        ).alias("mean"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return per_bin.withColumns(
        {name: from_microseconds(name) for name in ("bin_start", "peak_at")}
    )
