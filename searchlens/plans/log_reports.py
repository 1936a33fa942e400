"""Jobs that build sessions and the standard search quality reports from ``search_events`` and ``click_events``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import clicks, kpis, sessions
from searchlens.operators.kpis import MIN_QUERY_COUNT
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.operators.skew import get_shuffle_partitions
from searchlens.sources.schemas import SCORED_SESSIONS_SCHEMA
from searchlens.sources.tables import (
    ID_BLOCK_PARTITIONING,
    Folder,
    Table,
    partition_by_week,
)


class SessionTables(NamedTuple):
    """Persisted source tables for the reports: scored and sessionized searches, click features and session metrics."""

    searches: Table
    features: Table
    sessions: Table

    @classmethod
    def of(cls, folder: Folder, partitioned: bool = False) -> SessionTables:
        """Return the tables in ``folder``. Set ``partitioned`` if they will be updated later; reads are unaffected."""
        table_specs = [
            ("search_events_sess", SCORED_SESSIONS_SCHEMA, partition_by_week("ts")),
            ("query_click_features", None, ID_BLOCK_PARTITIONING),
            ("session_metrics", None, partition_by_week("session_start")),
        ]
        return cls(
            *[
                folder.table(name, schema, partitioning if partitioned else None)
                for name, schema, partitioning in table_specs
            ]
        )

    def rebuild(
        self, searches: DataFrame, clicked: DataFrame, gap_minutes: int
    ) -> None:
        """Overwrite all three tables, sessionizing the searches and joining the clicks only once."""
        should_repartition = self.searches.would_scatter(
            searches, get_shuffle_partitions(searches)
        )
        scored = clicks.make_click_scorer(searches, clicked)(
            sessions.sessionize(searches, gap_minutes)
        )
        self.searches.write(scored, gather=should_repartition)
        self.features.write(
            self.searches.read().select(*self.features.schema.names).distinct()
        )
        self.sessions.write(
            sessions.aggregate_sessions(self.searches.read()), gather=should_repartition
        )


def read_log(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Read the ``search_events`` and ``click_events`` tables."""
    return Folder(spark, source_dir).read_all("search_events", "click_events")


def read_scored_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the stored searches and add their click features."""
    return clicks.with_clicks(*read_log(spark, source_dir))


def sessionize_searches(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Assign a per-user session number and a session ID to each search."""
    return sessions.sessionize(
        Folder(spark, source_dir).read("search_events"), gap_minutes
    )


def click_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the best clicked rank, click flag and reciprocal rank for each distinct search."""
    return clicks.click_features(*read_log(spark, source_dir))


def session_metrics(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compute query counts and the no-click and possible-reformulation flags for each session."""
    return sessions.session_metrics(*read_log(spark, source_dir), gap_minutes).drop(
        "session_start"
    )


def non_blank_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return searches whose query contains a non-space character. Only these count towards CTR and MRR."""
    return kpis.filter_non_blank_queries(
        Folder(spark, source_dir).read("search_events")
    )


def daily_query_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute search volume, click-through rate and mean reciprocal rank per day."""
    return kpis.daily_query_kpis(read_scored_searches(spark, source_dir))


def daily_session_kpis(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compute no-click and reformulation rates by session start date."""
    return kpis.daily_session_kpis(
        sessions.session_metrics(*read_log(spark, source_dir), gap_minutes)
    )


def daily_kpis(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return the combined daily query and session KPIs, ordered by day."""
    return kpis.daily_kpis(
        read_scored_searches(spark, source_dir), gap_minutes
    ).orderBy(F.asc_nulls_last("day"))


def per_query_metrics(
    spark: SparkSession, source_dir: str, min_count: int = MIN_QUERY_COUNT
) -> DataFrame:
    """Compute search volume, CTR and MRR for each query with at least ``min_count`` searches."""
    return kpis.per_query_metrics(read_scored_searches(spark, source_dir), min_count)


def top_bad_queries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    n: int = 50,
    min_count: int = MIN_QUERY_COUNT,
) -> DataFrame:
    """Report the ``n`` high-volume queries with the lowest click-through rate."""
    worst_queries = kpis.top_bad_queries(
        per_query_metrics(spark, source_dir, min_count), n
    )
    return Folder(spark, output_dir).publish(
        "top_bad_queries", worst_queries, ["position"], single_file=True
    )


def store_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Overwrite ``search_events_sess``, ``query_click_features`` and ``session_metrics``.

    Returns the sessionized searches.
    """
    tables = SessionTables.of(Folder(spark, output_dir))
    tables.rebuild(*read_log(spark, source_dir), gap_minutes)
    tables.features.read().createOrReplaceTempView("query_click_features")
    tables.sessions.read().createOrReplaceTempView("session_metrics")
    return tables.searches.read()


def publish_log_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_count: int = MIN_QUERY_COUNT,
    single_file: bool = False,
) -> DataFrame:
    """Write ``per_query_all`` and ``daily_kpis`` from the output of ``store_sessions``, and return the daily report.

    The daily CSV is always a single file. Set ``single_file`` to also write the per-query CSV as a single file.
    """
    tables = SessionTables.of(Folder(spark, source_dir))
    out = Folder(spark, output_dir)
    out.publish(
        "per_query_all",
        kpis.per_query_metrics(tables.searches.read(), min_count),
        single_file=single_file,
    )
    daily_report = kpis.daily_report(tables.searches.read(), tables.sessions.read())
    return out.publish(
        "daily_kpis", daily_report, [F.asc_nulls_last("day")], single_file=True
    )


def build_search_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    min_count: int = MIN_QUERY_COUNT,
    single_file: bool = False,
) -> DataFrame:
    """Build sessions and the daily and per-query reports from stored searches and clicks; return the daily report."""
    output_dir = Folder(spark, output_dir).path
    store_sessions(spark, source_dir, output_dir, gap_minutes)
    return publish_log_reports(spark, output_dir, output_dir, min_count, single_file)
