"""Folders of named Parquet tables. One job's output folder can be the next job's source folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.functions.clock import week_start
from searchlens.sources.counts import Counts, write_with_counts, report_counts
from searchlens.sources.files import Location
from searchlens.sources.formats import (
    JSON_WRITE_OPTIONS,
    check_layout,
    export_csv,
    empty_df,
    write_table,
)
from searchlens.sources.journal import Journal
from searchlens.sources.schemas import BUILT_TABLE_ALIASES, SCHEMAS
from searchlens.sources.scratch import create_scratch_folder

_CHEAP_SHUFFLE_BYTES_PER_CORE = 32 * 2**20
# Shuffle by the partition column only if output files would otherwise average this many rows or fewer.
_SMALL_FILE_ROWS = 5_000


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and its expression, so that a correction rewrites only the affected partitions."""

    column: str
    rule: Callable[[], Column]

    def value(self) -> Column:
        return self.rule().cast("string").alias(self.column)


def partition_by_day(time_column: str) -> Partitioning:
    return Partitioning(
        "day",
        lambda: F.coalesce(F.to_date(time_column).cast("string"), F.lit("undated")),
    )


def partition_by_week(time_column: str) -> Partitioning:
    return Partitioning(
        "week",
        lambda: F.coalesce(week_start(time_column).cast("string"), F.lit("undated")),
    )


def partition_by_hash(*keys: str) -> Partitioning:
    """Hash-partition keys with no useful ordering, so that updating a few rewrites only part of the table."""
    return Partitioning("bucket", lambda: F.pmod(F.xxhash64(*keys), 16))


# Adjacent ids share a partition because corrections arrive in bursts. The modulo bounds the partition count.
ID_BLOCK_PARTITIONING = Partitioning(
    "id_block", lambda: F.pmod(F.shiftright("event_id", 26), 4096)
)

PARTITIONINGS = {
    "click_events": ID_BLOCK_PARTITIONING,
    "sessions": Partitioning("end_week", lambda: week_start("session_end")),
    "daily_query_kpis": Partitioning("month", lambda: F.trunc("day", "month")),
    # Run names are free text, so the partition value is a hash and the names stay in the data files.
    "judge_picks": Partitioning(
        "run", lambda: F.md5(F.concat(F.md5("model"), F.md5("prompt_v")))
    ),
}


class Table:
    """A plain Parquet table that supports one writer at a time.

    The journal is stored in the table directory, so overwriting the whole table also resets its change history.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str | None,
        partitioning: Partitioning | None = None,
    ):
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.changes = Journal(location / "_changes")
        self._partitioning = partitioning
        self._partition_columns = [partitioning.column] if partitioning else []
        # Partitioned tables are written repeatedly, so stronger compression pays off.
        self._options = {"compression": "zstd"} if partitioning else {}
        self._spark = location.spark
        self._staging_path = f"{location}.staged"

    def read(self, partitions: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by a predicate on the partition column."""
        if self.schema is None:
            return self._spark.read.parquet(str(self.location))
        read_schema = StructType(list(self.schema))
        for column in self._partition_columns:
            read_schema.add(column, "string")
        rows = self._spark.read.schema(read_schema).parquet(str(self.location))
        return (rows if partitions is None else rows.filter(partitions)).select(
            *self.schema.names
        )

    def write(
        self,
        rows: DataFrame,
        mode: str = "overwrite",
        gather: bool = True,
        **conditions: Column,
    ) -> Counts:
        """Overwrite or append to the table. Report and return the total ``rows`` count and a count per condition.

        With ``gather=False``, skip the shuffle by partition column; see ``would_scatter``.
        """
        counts = write_with_counts(
            self._arranged(rows, gather), lambda df: self._store(df, mode), **conditions
        )
        report_counts(
            self._spark,
            counts,
            f"{'added to' if mode == 'append' else 'in'} {self.location.name}",
        )
        return counts

    def copy_from(self, materialized_df: DataFrame) -> Counts:
        """Overwrite the table with rows stored elsewhere, shuffling only if needed to avoid small files."""
        if self._partitioning and not self.would_scatter(materialized_df):
            return self.write(materialized_df, gather=False)
        return self.write(materialized_df)

    def clear(self) -> None:
        """Overwrite the table with an empty one."""
        self._store(
            self._arranged(empty_df(self._spark, self.schema.toDDL())), "overwrite"
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            row[0]
            for row in rows.select(self._partitioning.value()).distinct().collect()
        )

    def would_scatter(
        self, materialized_df: DataFrame, n_tasks: int | None = None
    ) -> bool:
        """Return whether writing these rows as is, or after a shuffle to ``n_tasks``, would produce small files."""
        return bool(self._partitioning) and self._placement(materialized_df, n_tasks)[1]

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        return self.read(F.col(self._partitioning.column).isin(list(partitions)))

    def rewrite(
        self, partitions: Sequence[str], rows: DataFrame, key: str | None = None
    ) -> int:
        """Overwrite ``partitions`` with ``rows``, which may derive from this table, and return the row count."""
        return self._change(rows, key or uuid.uuid4().hex, partitions)

    def replace_rows(
        self,
        partitions: Sequence[str],
        keys: DataFrame,
        join_condition: Column,
        rows: DataFrame,
    ) -> None:
        """Replace rows matching ``keys`` in ``partitions`` with materialized ``rows``. Skip unchanged partitions."""
        old = self.read_partitions(partitions).join(keys, join_condition, "left_semi")
        new = rows.select(*self.schema.names)
        changed = sorted(
            {digest[0] for digest in self._digests(old) ^ self._digests(new)}
        )
        if changed:
            unmatched = self.read_partitions(changed).join(
                keys, join_condition, "left_anti"
            )
            self.rewrite(
                changed,
                unmatched.union(
                    new.filter(self._partitioning.rule().cast("string").isin(changed))
                ),
            )

    def append_whole(self, rows: DataFrame, key: str | None = None) -> None:
        """Append rows that are only valid together as one recoverable change. They must not be in the table yet."""
        self._change(rows, key or uuid.uuid4().hex, partitions=None)

    def check_layout(self) -> None:
        check_layout(self.location, self._partition_columns)

    def recover(self) -> None:
        """Finish a change that was staged but interrupted."""
        if key := self.changes.unfinished():
            self._publish(key, self.changes.details(key)["partitions"], resumed=True)

    def _digests(self, rows: DataFrame) -> set[tuple]:
        """Return each partition's value, row count and order-independent checksum (summed 96-bit row hashes)."""
        row_hash = F.sha2(
            F.to_json(F.struct(*self.schema.names), JSON_WRITE_OPTIONS), 256
        )
        hash_parts = [
            F.conv(F.substring("digest", start, 12), 16, 10).cast("decimal(28, 0)")
            for start in (1, 13)
        ]
        grouped = rows.select(
            self._partitioning.value(), row_hash.alias("digest")
        ).groupBy(self._partitioning.column)
        return set(
            map(tuple, grouped.agg(F.count("*"), *map(F.sum, hash_parts)).collect())
        )

    def _placement(
        self, materialized_df: DataFrame, n_tasks: int | None = None
    ) -> tuple[list[str], bool]:
        """Compute ``partitions_of`` and ``would_scatter`` in one scan.

        Each task writes one file per table partition that it has rows for.
        """
        column = self._partitioning.column
        by_file = materialized_df.select(
            self._partitioning.value(), F.spark_partition_id().alias("task")
        ).groupBy(column, "task")
        stats = (
            by_file.count()
            .groupBy(column)
            .agg(F.count("*").alias("n_files"), F.sum("count").alias("n"))
            .collect()
        )
        n_files = sum(n_tasks or row.n_files for row in stats)
        return [row[0] for row in stats], sum(
            row.n for row in stats
        ) <= n_files * _SMALL_FILE_ROWS

    def _store(self, prepared_df: DataFrame, mode: str) -> None:
        write_table(
            prepared_df,
            str(self.location),
            mode,
            self._partition_columns,
            **self._options,
        )

    def _change(
        self, rows: DataFrame, key: str, partitions: Sequence[str] | None
    ) -> int:
        """Stage all rows before modifying the table, so that a failure at any point loses no data."""
        self.check_layout()
        if self.changes.unfinished():
            raise RuntimeError(
                f"{self.location} has an interrupted change; recover it first"
            )
        rows = rows.select(*self.schema.names)
        staged_counts = write_with_counts(
            rows, lambda rows: write_table(rows, self._staging_path, **self._options)
        )
        self.changes.begin(key, partitions=partitions)
        self._publish(key, partitions, resumed=False)
        return staged_counts["rows"]

    def _publish(
        self, key: str, partitions: Sequence[str] | None, resumed: bool
    ) -> None:
        rows = self._spark.read.schema(self.schema).parquet(self._staging_path)
        if partitions is None:
            self.write(rows.exceptAll(self.read()) if resumed else rows, mode="append")
        else:
            self._swap(partitions, rows)
        self.changes.finish(key)

    def _swap(self, partitions: Sequence[str], rows: DataFrame) -> None:
        column = self._partitioning.column
        nonempty_partitions, needs_shuffle = self._placement(rows)
        if nonempty_partitions:
            writer = self._arranged(rows, needs_shuffle).write.options(
                partitionOverwriteMode="dynamic", **self._options
            )
            writer.mode("overwrite").partitionBy(column).parquet(str(self.location))
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear them explicitly.
        for empty_partition in sorted(set(partitions) - set(nonempty_partitions)):
            write_table(
                rows.limit(0), str(self.location / f"{column}={empty_partition}")
            )

    def _arranged(self, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Add the partition column and optionally rebalance for well-sized files; large partitions span many tasks."""
        if not self._partitioning:
            return rows
        with_partition = rows.select("*", self._partitioning.value())
        return (
            with_partition.hint("rebalance", self._partitioning.column)
            if gather
            else with_partition
        )


class Folder:
    """Tables stored as ``NAME.parquet`` and reports stored as ``NAME.csv`` under one path.

    Without a path, a scratch folder is used, which lasts until the application ends. A folder linked to a base folder
    with ``built_on`` falls back to that base for missing tables.
    """

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark = spark
        self.location = (
            create_scratch_folder(spark) if path is None else Location(spark, path)
        )

    @property
    def path(self) -> str:
        return str(self.location)

    def subfolder(self, name: str) -> Folder:
        return Folder(self.spark, str(self.location / name))

    def is_same_as(self, other: Folder) -> bool:
        return self.location.qualified() == other.location.qualified()

    def built_on(self, source: Folder) -> Folder:
        """Record ``source`` as this folder's base, so that downstream jobs need only this folder."""
        if not self.is_same_as(source) and not (
            (base := self._base()) and base.is_same_as(source)
        ):
            lineage_dir = self.location / "_built_on"
            (
                lineage_dir / f"{len(list(lineage_dir.child_names())):06}.json"
            ).create_json(unquote(source.location.qualified()))
        return self

    def _base(self) -> Folder | None:
        lineage_dir = self.location / "_built_on"
        latest = max(
            (name for name in lineage_dir.child_names() if name.endswith(".json")),
            default=None,
        )
        return (
            Folder(self.spark, (lineage_dir / latest).read_json()) if latest else None
        )

    def _with_bases(self) -> Iterator[Folder]:
        folder, seen = self, set()
        while folder and folder.path not in seen:
            yield folder
            seen.add(folder.path)
            folder = folder._base()

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        location = self.location / f"{name}.parquet"
        return Table(
            location,
            schema or SCHEMAS.get(name),
            partitioning or PARTITIONINGS.get(name),
        )

    def find(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Read the first table matching ``name`` or its built-table alias, searching this folder and then its bases."""
        for folder in self._with_bases():
            for stored_name in filter(None, (name, BUILT_TABLE_ALIASES.get(name))):
                if (
                    table := folder.table(stored_name, schema or SCHEMAS.get(name))
                ).location.exists():
                    return table.read()
        return None

    def inherited(self, name: str) -> DataFrame | None:
        """Like ``find``, but search only the base folders."""
        base = self._base()
        return base and base.find(name)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        if name == "candidate_runs":
            return self.read_candidates()
        rows = self.find(name, schema)
        return self.table(name, schema).read() if rows is None else rows

    def read_candidates(self, without_stored: Sequence[str] = ()) -> DataFrame:
        """Union ``candidate_runs`` with the ranked lists written by jobs, which take precedence for the same source."""
        by_source = {}
        for folder in self._with_bases():
            for list_dir in (folder.location / "candidates.parquet").complete_children(
                "list=*"
            ):
                by_source.setdefault(
                    unquote(list_dir.name.removeprefix("list=")),
                    Table(list_dir, SCHEMAS["candidates"]),
                )
        by_source = {
            source: table.read()
            for source, table in by_source.items()
            if source not in without_stored
        }
        external_runs = self.find("candidate_runs")
        if not by_source:
            return (
                self.table("candidate_runs").read()
                if external_runs is None
                else external_runs
            )
        remaining_runs = (
            []
            if external_runs is None
            else [external_runs.filter(~F.col("source").isin(list(by_source)))]
        )
        return reduce(DataFrame.union, [*remaining_runs, *by_source.values()])

    def write_candidates(self, source: str, ranked_lists: DataFrame) -> DataFrame:
        """Overwrite only this source's ranked lists in ``candidates`` and read them back."""
        table_dir = self.location / "candidates.parquet"
        check_layout(table_dir, ["list"])
        table = Table(
            table_dir / f"list={quote(source, safe='')}", SCHEMAS["candidates"]
        )
        table.write(
            ranked_lists.withColumn("source", F.lit(source)).select(
                *table.schema.names
            ),
            claims=F.col("rank") == 1,
        )
        return table.read()

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning across all cores if it is small and has few files."""
        rows = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        files = rows.inputFiles()
        sizes = (Location(self.spark, unquote(file)).size() for file in files)
        if len(files) < cores and sum(sizes) < cores * _CHEAP_SHUFFLE_BYTES_PER_CORE:
            return rows.repartition(cores)
        return rows

    def write(self, name: str, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Overwrite a table, report the total row count and a count per named condition, and read it back."""
        table = self.table(name, rows.schema)
        table.write(rows, **conditions)
        return table.read()

    def maintained(
        self, name: str, initial: Callable[[], DataFrame], schema: str | None = None
    ) -> Table:
        """Open a table for updates: initialize it on first use, otherwise recover any interrupted change."""
        table = self.table(name, schema)
        if table.location.is_complete():
            table.recover()
        else:
            table.write(initial())
        return table

    def working_copy(
        self, name: str, source: Folder, schema: str | None = None
    ) -> Table:
        """Open this folder's copy of a source table for updates. If this folder is the source, update it in place."""
        table = self.table(name, schema)
        if self.is_same_as(source) and table.location.exists():
            table.check_layout()
        elif not table.location.is_complete():
            table.copy_from(source.read(name, schema))
        table.recover()
        return table

    def export(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[Column | str] = (),
        single_file: bool = False,
    ) -> None:
        export_csv(rows, str(self.location / f"{name}.csv"), order_by, single_file)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[Column | str] = (),
        single_file: bool = False,
    ) -> DataFrame:
        """Write a report as both a table and CSV, computing it once, and return the stored table."""
        materialized_df = self.write(name, rows)
        self.export(name, materialized_df, order_by, single_file)
        return materialized_df
