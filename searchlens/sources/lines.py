"""Assign global line numbers across text files, ordered by file path.

Spark reads file splits in parallel and in arbitrary order. Per-split row counts give the offsets needed to number the
lines without a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.joins import broadcast_if_small
from searchlens.operators.skew import Transform


def number_lines_in_file_order(
    lines: DataFrame,
    columns: Sequence[Column | str],
    materialize: Transform,
    metadata_col: str = "_metadata",
) -> DataFrame:
    """Materialize ``columns`` and the source ``file``, and add a 1-based ``line`` number.

    ``lines`` must come directly from a file scan. ``metadata_col`` names a struct with the ``file_path`` and
    ``file_block_start`` fields of Spark's file metadata.
    """
    file = F.url_decode(
        F.replace(f"{metadata_col}.file_path", F.lit("+"), F.lit("%2B"))
    )
    split_cols = [
        file.alias("file"),
        F.col(f"{metadata_col}.file_block_start").alias("_start"),
    ]
    df = materialize(
        lines.select(
            *columns, *split_cols, F.monotonically_increasing_id().alias("_place")
        )
    )
    splits = df.groupBy("file", "_start").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    split_key = F.xxhash64("file", "_start").alias("_piece")
    offset = F.sum("size").over(Window.orderBy("file", "_start")) - F.col("last")
    offsets = broadcast_if_small(
        materialize(splits.select(split_key, offset.alias("_offset")))
    )
    numbered = (
        df.select("*", split_key)
        .join(offsets, "_piece")
        .withColumn("line", F.col("_offset") + F.col("_place"))
    )
    return numbered.drop("_start", "_place", "_piece", "_offset")
