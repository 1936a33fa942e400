"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from searchlens.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder that is accessible to all executors and deleted on application exit."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    return TemporaryFolder(Location(spark, shared_dir), "searchlens")


def _materialize(rows: DataFrame, target: Location) -> DataFrame:
    rows.write.parquet(str(target))
    return target.spark.read.schema(rows.schema).parquet(str(target))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Use for results that are reused or that end an iteration.

    Unlike ``DataFrame.checkpoint``, writing Parquet allows downstream column pruning and gives the planner size stats.
    """
    return _materialize(rows, create_scratch_folder(rows.sparkSession) / "rows")


class Workspace:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits.

    Inside the block, Spark also cleans up each step's shuffle files once the step is materialized. Results needed
    after the block must use the module-level ``materialize`` or be written elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._table_numbers = count()

    def __enter__(self) -> Workspace:
        self._folder = create_scratch_folder(self._spark)
        self._usual_cleanup = self._spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, self._usual_cleanup)
        self._folder.discard()

    def new_place(self) -> Location:
        return self._folder / f"rows-{next(self._table_numbers)}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        return _materialize(rows, self.new_place())
