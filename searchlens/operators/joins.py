"""Join and union helpers that preserve parallelism when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import estimate_memory_bytes
from searchlens.operators.skew import Transform, hot_groups, get_shuffle_partitions
from searchlens.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
_HASHED_ROW_OVERHEAD = 48
# A dimension table up to this size is sent with every task. A larger one is split into buckets of about this size.
_DIMENSION_BYTES = 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows``, whose keys may be skewed, to a lookup table with one or a few rows per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case when the join
    can reuse an aggregated side's partitioning. Null-safe keys force a separate shuffle on each side. Spark still uses
    a broadcast join if it finds the table is small enough.
    """
    key_aliases = {
        key: f"_matched_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Measure a materialized table with a flat schema and return whether it is small enough to broadcast."""
    sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        sizes, F.lit(_HASHED_ROW_OVERHEAD + 8 * len(table.columns)).cast("long")
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it ``is_broadcastable``. Otherwise leave it for a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def _will_be_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def make_salted_joiner(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> Transform:
    """Detect hot keys in ``rows`` once, and return a function that runs ``salted_lookup_join`` on any subset of them."""
    hot_keys = None if _will_be_broadcast(table) else hot_groups(rows, keys)
    if hot_keys is None:
        return lambda subset: lookup_join(subset, table, keys, how)
    hot_keys = broadcast_if_small(hot_keys).withColumn(
        "_salts", F.lit(get_shuffle_partitions(rows))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    replicated = lookup_join(table, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )

    def join_with_salt(subset: DataFrame) -> DataFrame:
        salted = lookup_join(subset, hot_keys, keys).withColumn(
            "_salt", F.spark_partition_id() % n_salts
        )
        return lookup_join(
            salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
        ).drop("_salt")

    return join_with_salt


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` with key salting, for log data where a hot key may consist of many duplicate rows.

    Spark measures skew in compressed bytes, so it misses duplicates, which compress very well. Unless the table is small
    enough to broadcast, all hot keys are therefore detected up front. Their rows are salted by input partition id, which
    is stable across task retries, and the matching lookup rows are replicated for every salt value.
    """
    return make_salted_joiner(rows, table, keys, how)(rows)


def prefilter_by_keys(table: DataFrame, key_source: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys present in ``key_source``, if a broadcast semi join is possible.

    Pools reference a tiny fraction of a corpus, so this keeps the remaining text out of downstream joins.
    """
    keys = key_source.select(key)
    should_filter = _will_be_broadcast(keys) and not _will_be_broadcast(table)
    return table.join(keys.distinct(), key, "left_semi") if should_filter else table


def cross_join_dimension(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the distinct rows of ``names``, a dimension table such as judge runs or query classes.

    Intended for reports that need a row for every combination.
    """
    names = materialize(names.distinct())
    entries = F.collect_list(F.struct(*names.columns)).alias("_roster")
    n_buckets = math.ceil(
        names.agg(estimate_memory_bytes(*names.columns)).first()[0] / _DIMENSION_BYTES
    )
    if n_buckets <= 1:
        with_entries = rows.withColumn("_roster", names.agg(entries).scalar())
    else:
        buckets = names.groupBy(
            F.pmod(F.hash(*names.columns), F.lit(n_buckets)).alias("_piece")
        ).agg(entries)
        replicated = rows.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        with_entries = lookup_join(replicated, buckets, "_piece", "inner")
    return with_entries.select(*rows.columns, F.inline("_roster"))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
