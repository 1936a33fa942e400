"""Append-only streaming tables, partitioned by micro-batch so that a replayed batch overwrites its earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.sources.files import Location
from searchlens.sources.formats import check_layout, empty_df, write_table


def _read_folders(
    table: Location, folder_names: Sequence[str], schema: str
) -> DataFrame:
    if not folder_names:
        return empty_df(table.spark, schema)
    reader = table.spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*[str(table / name) for name in folder_names])


def _checkpoint_mismatch_error(table: Location) -> RuntimeError:
    return RuntimeError(
        f"{table} is ahead of the stream's checkpoint; start again in a new folder"
    )


def collect_distinct_days(df: DataFrame, day: Column) -> list[str | None]:
    """Collect the distinct values of ``day`` to the driver as strings. The date range bounds the result size."""
    return [
        row[0]
        for row in df.select(day.alias("day"))
        .select(F.col("day").cast("string"))
        .distinct()
        .collect()
    ]


class AppendTable:
    """A table that each micro-batch appends to. Batch jobs can read it like any other table in the folder."""

    def __init__(self, folder: Location, name: str, schema: str):
        self.name = name
        self._location = folder / f"{name}.parquet"
        self._schema = schema
        check_layout(self._location, ["batch"])

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return it as read back from storage."""
        if (self._location / f"batch={batch_id + 1}").is_complete():
            raise _checkpoint_mismatch_error(self._location)
        write_table(df, str(self._location / f"batch={batch_id}"))
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return _read_folders(self._location, [f"batch={batch_id}"], self._schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        partitions = [
            f"batch={batch_id}"
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        return _read_folders(self._location, partitions, self._schema)

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return [
            int(folder.name.partition("=")[2])
            for folder in self._location.complete_children("batch=*")
        ]


class DailyTable:
    """Streaming state partitioned by ``day``, so that a batch lists and reads only the partitions it needs.

    Each row includes the ``batch_id`` that wrote it.
    """

    def __init__(self, folder: Location, name: str, schema: str):
        self.name = name
        self._location = folder / f"{name}.days"
        self._schema = f"{schema}, batch_id BIGINT"
        self._finished = self._location / "_finished"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. ``df`` must have the table's columns and a ``day`` column, which may be null."""
        if (self._finished / str(batch_id + 1)).exists():
            raise _checkpoint_mismatch_error(self._location)
        partition_cols = {
            "day": F.coalesce(F.col("day").cast("string"), F.lit("undated")),
            "batch": F.lit(batch_id),
        }
        batch_df = df.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), **partition_cols}
        ).hint("rebalance", "day")
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_cols).parquet(str(self._location))
        if not (commit_marker := self._finished / str(batch_id)).exists():
            commit_marker.create_json({})

    def read(self, days: Sequence[str | None], before: int) -> DataFrame:
        """Read the rows for ``days`` that were written by batches with an ID less than ``before``."""
        partitions = [
            name
            for day in days
            if (self._location / (name := f"day={day or 'undated'}")).exists()
        ]
        return _read_folders(self._location, partitions, self._schema).filter(
            F.col("batch_id") < before
        )
