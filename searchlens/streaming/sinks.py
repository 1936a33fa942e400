"""Streaming sink that upserts changed rows into a plain Parquet table readable by batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.joins import lookup_join
from searchlens.sources.tables import Folder, Partitioning
from searchlens.streaming.feeds import get_checkpoint_location


class TableSink:
    """A table sink where each micro-batch overwrites only the partitions that contain a changed key.

    Writes are idempotent: a batch replayed after a restart is applied only once. The table is owned by one ``stream``,
    which defaults to the table name, and persists the ``settings`` it was created with. As with any Parquet table that
    is overwritten in place, it should only be read between batches.
    """

    def __init__(
        self,
        out: Folder,
        name: str,
        keys: Sequence[str],
        schema: str | None = None,
        partitioning: Partitioning | None = None,
        stream: str | None = None,
        **settings: object,
    ):
        self.name = name
        self._keys = list(keys)
        self._table = out.table(name, schema, partitioning)
        location = self._table.location
        settings_file = self._table.location / "_stream.json"
        if not settings_file.exists():
            if location.exists() and not self._table.read().isEmpty():
                raise FileExistsError(
                    f"{location} holds rows that this stream did not write; use another output folder"
                )
            self._table.clear()
            settings_file.create_json(settings)
        elif settings_file.read_json() != settings:
            raise ValueError(
                f"{location} was begun with {settings_file.read_json()}; use another output folder"
            )
        elif self._has(0) and not get_checkpoint_location(out, stream or name).exists():
            raise RuntimeError(
                f"{location} is ahead of the stream's checkpoint; start again in a new folder"
            )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        if self._table.changes.unfinished():
            raise RuntimeError(
                f"a batch of {self._table.location} is half written; let its stream finish it first"
            )
        return (
            self._table.read()
            if partitions is None
            else self._table.read_partitions(partitions)
        )

    def replace(
        self, updates: DataFrame, batch_id: int, keys: DataFrame | None = None
    ) -> None:
        """Delete all rows matching ``keys`` and insert ``updates``. ``keys`` defaults to the keys in ``updates``."""
        keys = (updates if keys is None else keys).select(*self._keys)
        self._apply(
            batch_id,
            keys,
            lambda existing: lookup_join(existing, keys, self._keys, "left_anti").union(
                updates[existing.columns]
            ),
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas``, which may be negative, to the running totals for each key."""
        sums = [
            F.sum(name).alias(name)
            for name in self._table.schema.names
            if name not in self._keys
        ]
        self._apply(
            batch_id,
            deltas,
            lambda existing: existing.unionByName(deltas)
            .groupBy(*self._keys)
            .agg(*sums),
        )

    def _has(self, batch_id: int) -> bool:
        return self._table.changes.is_finished(f"batch-{batch_id}")

    def _apply(
        self, batch_id: int, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._table.recover()
        if batch_id > 0 and not self._has(batch_id - 1):
            raise RuntimeError(
                f"{self._table.location} lacks its stream's earlier batches; use another output folder"
            )
        if not self._has(batch_id):
            affected_partitions = self._table.partitions_of(keys)
            self._table.rewrite(
                affected_partitions,
                merge_fn(self._table.read_partitions(affected_partitions)),
                f"batch-{batch_id}",
            )
