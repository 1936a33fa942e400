"""A report store that incrementally maintains the log, sessions, click features and both reports as corrections arrive.

Sessionized searches and sessions are partitioned by week, and the reports are aggregated from weekly summaries. An
update therefore reads and rewrites only the affected partitions, regardless of the size of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import clicks, kpis, sessions
from searchlens.operators.joins import broadcast_if_small, lookup_join
from searchlens.operators.kpis import CLICK_TOTAL_COLUMNS, MIN_QUERY_COUNT
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.plans.log_loading import append_delivery, merge_backfill, read_delivery
from searchlens.plans.log_reports import SessionTables
from searchlens.sources.files import Location
from searchlens.sources.journal import Journal, delivery_key
from searchlens.sources.schemas import CORRECTED_CLICKS_SCHEMA
from searchlens.sources.scratch import Workspace
from searchlens.sources.tables import Folder, Table, partition_by_week

_DAILY_SUMMARY_SCHEMA = (
    "day DATE, queries BIGINT, ctr DOUBLE, mrr DOUBLE, no_click_rate DOUBLE, possible_reformulation_rate DOUBLE, "
    "n_sessions BIGINT"
)
_QUERY_SUMMARY_SCHEMA = "query_norm STRING, monday DATE, n_counted BIGINT, n_clicked BIGINT, n_ranked BIGINT, rr_sum DOUBLE"
_USER_SUMMARY_SCHEMA = "user_id STRING, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, first_session BIGINT, last_session BIGINT"


class _WeeklySummaries(NamedTuple):
    """Summary tables by day, query text and user, partitioned by week, that avoid rescanning the searches."""

    days: Table
    texts: Table
    users: Table

    @classmethod
    def of(cls, store: Folder) -> _WeeklySummaries:
        return cls(
            store.table("week_days", _DAILY_SUMMARY_SCHEMA, partition_by_week("day")),
            store.table(
                "week_texts", _QUERY_SUMMARY_SCHEMA, partition_by_week("monday")
            ),
            store.table(
                "week_users", _USER_SUMMARY_SCHEMA, partition_by_week("first_ts")
            ),
        )

    def refresh(
        self, tables: SessionTables, weeks: Sequence[str] | None = None
    ) -> None:
        """Recompute the summaries for ``weeks``, or for all weeks if it is None.

        ``users`` is written last because a retried update reads it to find the affected weeks.
        """
        searches_df, sessions_df = (
            table.read() if weeks is None else table.read_partitions(weeks)
            for table in (tables.searches, tables.sessions)
        )
        session_counts = sessions_df.groupBy(
            F.to_date("session_start").alias("day")
        ).agg(F.count("*").alias("n_sessions"))
        daily_summary = (
            kpis.daily_report(searches_df, sessions_df)
            .join(session_counts, "day", "left")
            .fillna(0, ["n_sessions"])
        )
        for table, df in zip(
            self,
            (
                daily_summary,
                kpis.weekly_query_totals(searches_df),
                sessions.weekly_activity(searches_df),
            ),
        ):
            if weeks is None:
                table.write(df)
            else:
                table.rewrite(weeks, df)

    def publish(self, store: Folder, min_count: int, single_file: bool) -> DataFrame:
        """Publish the per-query and daily reports, and return the daily report."""
        totals = (
            self.texts.read()
            .groupBy("query_norm")
            .agg(*[F.sum(name).alias(name) for name in CLICK_TOTAL_COLUMNS])
        )
        store.publish(
            "per_query_all",
            kpis.per_query_from_totals(totals, min_count),
            single_file=single_file,
        )
        daily_kpis = self.days.read().drop("n_sessions")
        return store.publish(
            "daily_kpis", daily_kpis, [F.asc_nulls_last("day")], single_file=True
        )


def _get_settings_file(store: Folder) -> Location:
    """Return the location of the settings that all updates must use. The file also marks the store as complete."""
    return store.location / "_report_settings.json"


def _open_event_tables(store: Folder, source: Folder) -> tuple[Table, Table]:
    return store.working_copy("search_events", source), store.working_copy(
        "click_events", source, CORRECTED_CLICKS_SCHEMA
    )


def create_report_store(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    min_count: int = MIN_QUERY_COUNT,
    single_file: bool = False,
) -> DataFrame:
    """Build the same metrics as ``build_search_metrics``, in a store that ``update_report_store`` can maintain.

    Returns the initial daily report. An existing store is left unchanged.
    """
    store = Folder(spark, output_dir)
    if not _get_settings_file(store).exists():
        search_events, click_events = _open_event_tables(
            store, Folder(spark, source_dir)
        )
        tables = SessionTables.of(store, partitioned=True)
        summaries = _WeeklySummaries.of(store)
        tables.rebuild(search_events.read(), click_events.read(), gap_minutes)
        summaries.refresh(tables)
        store.write(
            "first_daily_kpis", summaries.publish(store, min_count, single_file)
        )
        _get_settings_file(store).create_json(
            {"gap_minutes": gap_minutes, "min_count": min_count}
        )
    return store.read("first_daily_kpis")


def _find_affected_searches(
    search_events: Table, backfill: DataFrame, after_id: int
) -> DataFrame:
    """Return the searches referenced by the backfill, plus those after ``after_id``, which are flagged ``is_new``.

    Searches are stored in load order, so both ID range filters allow file skipping.
    """
    is_new = F.col("event_id") > after_id
    backfill_ids = backfill.select("event_id").distinct()
    in_range = F.col("event_id").between(
        *backfill.agg(F.min("event_id"), F.max("event_id")).first()
    )
    backfilled_searches = lookup_join(
        search_events.read().filter(in_range & ~is_new),
        backfill_ids,
        "event_id",
        "left_semi",
    )
    return (
        search_events.read()
        .filter(is_new)
        .union(backfilled_searches)
        .withColumn("is_new", is_new)
    )


def _apply_incremental_update(
    tables: SessionTables,
    summaries: _WeeklySummaries,
    changed_searches: DataFrame,
    clicked: Table,
    gap_minutes: int,
) -> None:
    """Update the tables for searches that are new or whose clicks changed. The update is idempotent.

    Only the changed searches are joined to clicks, only the sessions they can affect are recomputed, and only the
    weekly partitions containing those sessions are read.
    """
    with Workspace(changed_searches.sparkSession) as workspace:
        changed_searches = workspace.materialize(changed_searches)
        changed_ids = broadcast_if_small(
            workspace.materialize(
                changed_searches.select(
                    F.col("event_id").alias("touched_id")
                ).distinct()
            )
        )
        same_search = F.col("event_id") == F.col("touched_id")
        id_partitions = clicked.partitions_of(changed_searches)
        matching_clicks = clicked.read_partitions(id_partitions).join(
            changed_ids, same_search, "left_semi"
        )
        scored_searches = workspace.materialize(
            clicks.with_clicks(changed_searches.drop("is_new"), matching_clicks)
        )
        features = workspace.materialize(
            scored_searches.select(*tables.features.schema.names).distinct()
        )
        tables.features.replace_rows(id_partitions, changed_ids, same_search, features)

        affected_sessions = sessions.find_affected_sessions(
            summaries.users.read(), changed_searches, gap_minutes
        )
        affected_users = broadcast_if_small(
            workspace.materialize(
                affected_sessions.withColumnRenamed("user_id", "touched_user")
            )
        )
        same_user = F.col("user_id").eqNullSafe(F.col("touched_user"))
        n_settled = F.col("n_settled")
        last_affected = F.col("last_affected")
        has_affected_session = (
            same_user
            & (F.col("last_session") > n_settled)
            & (F.col("first_session") <= last_affected)
        )
        affected_timestamps = (
            summaries.users.read()
            .join(affected_users, has_affected_session, "left_semi")
            .select("first_ts")
        )
        weeks = summaries.users.partitions_of(
            affected_timestamps.union(changed_searches.select("ts"))
        )

        in_affected_session = same_user & F.col("sess_num").cast("long").between(
            n_settled + 1, last_affected
        )
        existing_searches = tables.searches.read_partitions(weeks).join(
            affected_users, in_affected_session, "left_semi"
        )
        existing_searches = existing_searches.join(
            changed_ids, same_search, "left_anti"
        ).select(*scored_searches.columns)
        searches_to_sessionize = workspace.materialize(
            existing_searches.union(scored_searches).join(affected_users, same_user)
        )
        sessionized = workspace.materialize(
            sessions.sessionize(searches_to_sessionize, gap_minutes, F.col("n_settled"))
        )
        tables.searches.replace_rows(
            weeks, affected_users, in_affected_session, sessionized
        )

        user_id, session_number = sessions.parse_session_id()
        is_affected_session = (
            user_id == F.col("touched_user")
        ) & session_number.between(n_settled + 1, last_affected)
        tables.sessions.replace_rows(
            weeks,
            affected_users,
            is_affected_session,
            workspace.materialize(sessions.aggregate_sessions(sessionized)),
        )
        summaries.refresh(tables, weeks)


def update_report_store(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    delivery_id: str | None = None,
    single_file: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Merge the source's ``click_backfill`` into a store, append its ``query_log``, and update all tables and reports.

    The result matches a full rebuild from the corrected log. An update is idempotent and must be rerun if interrupted.
    Returns the daily report with each day's session count, plus its volume and CTR from the store's initial report.
    """
    store = Folder(spark, output_dir)
    if not _get_settings_file(store).exists():
        raise ValueError(
            f"{store.path} is no report store; run create_report_store first"
        )
    settings = _get_settings_file(store).read_json()
    tables = SessionTables.of(store, partitioned=True)
    summaries = _WeeklySummaries.of(store)
    backfill = Folder(spark, source_dir).read("click_backfill")
    delivery = read_delivery(spark, source_dir, file_format)
    journal = Journal(store.location / "_updates")
    update_key = f"{delivery_key(backfill)}-{delivery_key(delivery, delivery_id)}"
    if not journal.is_finished(update_key):
        if (pending_key := journal.unfinished()) is None:
            journal.begin(update_key)
        elif pending_key != update_key:
            raise RuntimeError(
                f"an earlier update of {store.path} was stopped; submit it again first"
            )
        search_events, click_events = _open_event_tables(store, store)
        for table in (*tables, *summaries):
            table.recover()
        merge_backfill(click_events, backfill)
        changed_searches = _find_affected_searches(
            search_events,
            backfill,
            append_delivery(search_events, click_events, delivery, delivery_id),
        )
        _apply_incremental_update(
            tables, summaries, changed_searches, click_events, settings["gap_minutes"]
        )
        journal.finish(update_key)

    summaries.publish(store, settings["min_count"], single_file)
    initial_kpis = (
        store.read("first_daily_kpis")
        .select("day", "queries", "ctr")
        .toDF("day", "queries_before", "ctr_before")
    )
    return lookup_join(summaries.days.read(), initial_kpis, "day")


def refresh_search_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
    single_file: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Run ``create_report_store`` on the source's log if the store does not exist, then ``update_report_store``."""
    output_dir = Folder(spark, output_dir).path
    create_report_store(spark, source_dir, output_dir, single_file=single_file)
    return update_report_store(
        spark, source_dir, output_dir, delivery_id, single_file, file_format
    )
