"""Incrementally maintained table of query rewrites: the query a user issues after a search without a click.

A late-arriving search can fall between two stored searches, invalidating their rewrite and creating up to two new
ones, so the order of all neighboring searches matters. A gateway's searches would not fit in a single keyed state
value. Searches are stored by day instead, and each micro-batch reprocesses only the time buckets within the session
gap of its own searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import minutes_interval, time_bucket
from searchlens.functions.text import has_text
from searchlens.operators.joins import lookup_join
from searchlens.operators.sessions import filter_attributable, validate_gap
from searchlens.operators.temporal import asof_join
from searchlens.sources.batch_tables import DailyTable, collect_distinct_days
from searchlens.sources.scratch import Workspace
from searchlens.sources.tables import Folder, partition_by_day
from searchlens.streaming.sinks import TableSink

_SORT_COLUMNS = ["ts", "event_id"]
_SEARCH_SCHEMA = "user_id STRING, ts TIMESTAMP_NTZ, event_id BIGINT"


class RewriteStore:
    """Maintains the ``query_rewrites`` table: one row per rewritten search, partitioned by day."""

    def __init__(self, out: Folder, gap_minutes: int):
        validate_gap(gap_minutes)
        self._gap_minutes = gap_minutes
        schema = (
            f"{_SEARCH_SCHEMA}, from_query STRING, to_query STRING, succeeded BOOLEAN"
        )
        self.table = TableSink(
            out,
            "query_rewrites",
            _SORT_COLUMNS,
            schema,
            partition_by_day("ts"),
            gap_minutes=gap_minutes,
        )
        self._searches = DailyTable(
            out.location,
            "rewrite_searches",
            f"{_SEARCH_SCHEMA}, query_norm STRING, has_click INT",
        )

    def add(self, scored: DataFrame, batch_id: int) -> None:
        """Process a batch of scored searches. Rows without a user or timestamp are dropped; duplicates count once."""
        with Workspace(scored.sparkSession) as workspace:
            incoming = workspace.materialize(
                filter_attributable(scored).select(
                    "user_id", *_SORT_COLUMNS, "query_norm", "has_click"
                )
            )
            self._searches.append(incoming.withColumn("day", F.to_date("ts")), batch_id)
            transitions = workspace.materialize(
                self._new_steps(
                    workspace.materialize(self._around(incoming, batch_id)), batch_id
                )
            )
            rewrites = transitions.filter(
                has_text("to_query") & (F.col("to_query") != F.col("from_query"))
            )
            self.table.replace(rewrites, batch_id, keys=transitions)

    def pairs(self, min_rewrites: int) -> DataFrame:
        """Return query pairs with at least ``min_rewrites`` rewrites, with their user count and click-through rate."""
        pairs = self.table.read().groupBy("from_query", "to_query")
        return pairs.agg(
            F.count("*").alias("n_rewrites"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(F.col("succeeded").cast("int")).alias("success_rate"),
        ).filter(F.col("n_rewrites") >= min_rewrites)

    def _around(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Read stored searches in the time buckets within the session gap of the same user's incoming searches.

        The result includes the incoming searches themselves.
        """
        bounds = F.col("ts") - minutes_interval(self._gap_minutes), F.col(
            "ts"
        ) + minutes_interval(self._gap_minutes)
        days = collect_distinct_days(
            incoming, F.explode(F.sequence(*map(F.to_date, bounds)))
        )
        buckets = F.explode(
            F.sequence(*[time_bucket(bound, self._gap_minutes) for bound in bounds])
        )
        affected_buckets = incoming.select("user_id", buckets.alias("cell")).distinct()
        stored = self._searches.read(days, before=batch_id + 1).withColumn(
            "cell", time_bucket("ts", self._gap_minutes)
        )
        return lookup_join(
            stored, affected_buckets, affected_buckets.columns, "left_semi"
        ).drop("cell")

    def _new_steps(self, searches: DataFrame, batch_id: int) -> DataFrame:
        """Pair each no-click search with the next search in its session, where either belongs to this batch.

        ``searches`` covers the full time range of each such pair, so no intervening search is missed.
        """
        no_click_searches = searches.filter(
            (F.col("has_click") == 0) & has_text("query_norm")
        )
        next_search = F.col("retry")
        asof_options = {
            "forward": True,
            "allow_equal": False,
            "tolerance": minutes_interval(self._gap_minutes),
        }
        transitions = asof_join(
            no_click_searches,
            searches,
            ["user_id"],
            _SORT_COLUMNS,
            "retry",
            **asof_options,
        )
        transitions = transitions.filter(
            next_search.isNotNull()
            & (F.greatest("batch_id", next_search.batch_id) == batch_id)
        )
        query_columns = F.col("query_norm").alias(
            "from_query"
        ), next_search.query_norm.alias("to_query")
        return transitions.select(
            "user_id",
            *_SORT_COLUMNS,
            *query_columns,
            (next_search.has_click == 1).alias("succeeded"),
        ).distinct()
