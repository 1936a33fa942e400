"""Materializes the session changelog from keyed state into a table of current sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import time_bucket
from searchlens.operators.joins import lookup_join, union_by_name
from searchlens.operators.sessions import filter_attributable
from searchlens.sources.batch_tables import DailyTable, collect_distinct_days
from searchlens.sources.tables import Folder, partition_by_day
from searchlens.streaming.session_state import USER_KEYS, session_changes
from searchlens.streaming.sinks import TableSink

_KEY_COLUMNS = ["user_id", "session_start"]
_SCHEMA = (
    "user_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_queries BIGINT, "
    "n_distinct_queries BIGINT, no_click_session INT, possible_reformulation INT"
)


def union_searches_and_changes(scored: DataFrame, gap_minutes: int) -> DataFrame:
    """Union timestamped searches with their session changes. Each row holds a ``search`` or a ``change`` struct."""
    searches = scored.filter(F.col("ts").isNotNull()).select(
        "user_id", "ts", "query_norm", "has_click", "rr"
    )
    streams = {"search": searches, "change": session_changes(searches, gap_minutes)}
    return union_by_name(
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )


def split_searches_and_changes(batch: DataFrame) -> list[DataFrame]:
    """Split a materialized batch from ``union_searches_and_changes`` into searches and session changes."""
    return [
        batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
        for name in ("search", "change")
    ]


class SessionStore:
    """Maintains the ``user_sessions`` table for one stream, partitioned by session start date.

    Distinct query counts are not additive, and a gateway's queries would not fit in a single state value. The queries
    in each time bucket are therefore stored by day and recounted for changed sessions, reading only the days they span.
    """

    def __init__(self, out: Folder, stream: str, gap_minutes: int):
        self._gap_minutes = gap_minutes
        partitioning = partition_by_day("session_start")
        settings = {"gap_minutes": gap_minutes, "state_keys": USER_KEYS}
        self.table = TableSink(
            out,
            "user_sessions",
            _KEY_COLUMNS,
            _SCHEMA,
            partitioning,
            stream,
            **settings,
        )
        self._texts = DailyTable(
            out.location,
            "session_texts",
            "user_id STRING, cell BIGINT, query_norm STRING",
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a materialized batch from ``union_searches_and_changes``, deleting any retracted sessions."""
        searches, changes = split_searches_and_changes(batch)
        queries = filter_attributable(searches).select(
            "user_id", self._cell("ts"), "query_norm", F.to_date("ts").alias("day")
        )
        self._texts.append(queries.distinct(), batch_id)
        self.table.replace(
            self._described(changes.filter(~F.col("withdrawn")), batch_id),
            batch_id,
            keys=changes,
        )

    def _cell(self, ts_column: str) -> Column:
        return time_bucket(ts_column, self._gap_minutes).alias("cell")

    def _described(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        days = collect_distinct_days(
            sessions,
            F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))),
        )
        buckets = F.explode(
            F.sequence(self._cell("session_start"), self._cell("session_end"))
        )
        queries = self._texts.read(days, before=batch_id + 1)
        queries = lookup_join(
            queries, sessions.withColumn("cell", buckets), ["user_id", "cell"], "inner"
        )
        n_distinct = F.count_distinct("query_norm")
        return queries.groupBy(*sessions.columns).agg(
            n_distinct.alias("n_distinct_queries"),
            (1 - F.col("has_click")).cast("int").alias("no_click_session"),
            (n_distinct > 1).cast("int").alias("possible_reformulation"),
        )
