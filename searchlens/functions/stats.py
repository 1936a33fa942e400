"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROW_OVERHEAD_BYTES = 64


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column``, optionally over only the rows matching ``where``. Return 0 instead of null if there are none."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def estimate_memory_bytes(*columns: str) -> Column:
    """Conservatively estimate the bytes needed to hold these columns of a group's rows in a hash table."""
    return total(
        F.octet_length(
            F.concat_ws("", *[F.col(name).cast("string") for name in columns])
        )
        + _ROW_OVERHEAD_BYTES
    )


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant series, where ``corr`` fails or returns rounding noise."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def ordered_pairs(values: Column | str) -> Column:
    """Return all pairs (a, b) with a < b from a small array of distinct values, such as the systems to compare."""
    return F.flatten(
        F.transform(
            values,
            lambda a: F.transform(
                F.filter(values, lambda b: a < b),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
