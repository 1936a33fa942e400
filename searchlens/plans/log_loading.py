"""Jobs that ingest raw logs into the search and click tables and apply incremental updates and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.clock import minutes_interval, week_start
from searchlens.operators import clicks, ingest, kpis, sessions
from searchlens.operators.joins import union_by_name
from searchlens.operators.skew import Transform
from searchlens.sources.counts import report_counts
from searchlens.sources.journal import Journal, delivery_key
from searchlens.sources.schemas import CORRECTED_CLICKS_SCHEMA
from searchlens.sources.scratch import Workspace, materialize
from searchlens.sources.tables import Folder, Table
from searchlens.sources.text_logs import (
    READABLE_FORMATS,
    read_text_log,
    to_text_lines,
    write_text_log,
)


def _get_log_paths(spark: SparkSession, source_dir: str, file_format: str) -> list[str]:
    if file_format not in READABLE_FORMATS:
        raise ValueError(
            f"file format must be one of parquet, {', '.join(READABLE_FORMATS)}, not {file_format!r}"
        )
    return [str(Folder(spark, source_dir).location / f"query_log.{file_format}")]


def read_delivery(
    spark: SparkSession, source_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """The raw records in the file or folder ``query_log`` that ends in its format, such as ``query_log.jsonl``."""
    if file_format == "parquet":
        return Folder(spark, source_dir).read("query_log")
    return read_text_log(
        spark, _get_log_paths(spark, source_dir, file_format), file_format
    )


def _first(text_records: DataFrame, limit: int | None) -> DataFrame:
    """Use the 1-based ``seq`` of text log records as ``event_id`` and apply the optional ``limit``."""
    records = text_records.withColumnRenamed("seq", "event_id")
    return records if limit is None else records.filter(F.col("event_id") <= limit)


def _read_numbered_records(
    spark: SparkSession,
    source_dir: str,
    file_format: str,
    limit: int | None,
    *unused: str,
    store: Transform = materialize,
) -> DataFrame:
    if file_format == "parquet":
        return ingest.assign_event_ids(
            read_delivery(spark, source_dir).drop(*unused), limit=limit, store=store
        )
    return _first(
        read_text_log(
            spark, _get_log_paths(spark, source_dir, file_format), file_format, store
        ),
        limit,
    )


def _write_event_tables(records: DataFrame, out: Folder) -> DataFrame:
    searches = out.write("search_events", ingest.extract_searches(records))
    click_events = out.write("click_events", ingest.extract_clicks(records))
    click_events = click_events.select(
        "event_id", F.lit(True).alias("is_click"), "doc_id", "rank"
    )
    return searches.join(click_events, "event_id", "left").fillna(False, ["is_click"])


def ingest_search_events(
    spark: SparkSession,
    source_dir: str,
    limit: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Extract search events from the raw log, assigning 1-based event IDs in source order."""
    return ingest.extract_searches(
        _read_numbered_records(spark, source_dir, file_format, limit, "items")
    )


def ingest_click_events(
    spark: SparkSession,
    source_dir: str,
    limit: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Extract click events from the raw log, each with the ``event_id`` of its search."""
    return ingest.extract_clicks(
        _read_numbered_records(
            spark, source_dir, file_format, limit, "query", "query_orig", "time"
        )
    )


def ingest_query_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load ``query_log``, or its first ``limit`` records, overwriting ``search_events`` and ``click_events``.

    The log's file extension matches its format: "parquet", "jsonl", "tsv" or "clicks". Reports row counts for both
    tables and returns their left join: one row per click, and one per search without a click.
    """
    with Workspace(spark) as workspace:
        records = _read_numbered_records(
            spark, source_dir, file_format, limit, store=workspace.materialize
        )
        return _write_event_tables(records, Folder(spark, output_dir))


def load_text_logs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = "jsonl",
    files: Sequence[str] = (),
    limit: int | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Load a directory of "jsonl", "tsv" or "clicks" files, producing the same output as ``ingest_query_log``.

    ``files`` optionally restricts the input to matching glob patterns. Files may be compressed. Event IDs are assigned
    in file name order, then line order. Both tables are overwritten, so an interrupted job is safe to rerun.

    A malformed line fails the job before anything is written. With ``quarantine``, the line is instead written to
    ``rejected_lines`` with its source file and rejection reason.
    """
    source_path = Folder(spark, source_dir).location
    out = Folder(spark, output_dir)
    paths = [str(source_path / pattern) for pattern in files] or [str(source_path)]
    write_rejected = partial(out.write, "rejected_lines") if quarantine else None
    with Workspace(spark) as workspace:
        return _write_event_tables(
            _first(
                read_text_log(
                    spark, paths, file_format, workspace.materialize, write_rejected
                ),
                limit,
            ),
            out,
        )


def export_text_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = "jsonl",
    compression: str | None = None,
) -> DataFrame:
    """Write ``query_log`` in order as ``query_log.jsonl`` or ``query_log.tsv``, for other tools; return the lines."""
    path = str(Folder(spark, output_dir).location / f"query_log.{file_format}")
    write_text_log(
        to_text_lines(read_delivery(spark, source_dir), file_format), path, compression
    )
    return spark.read.text(path)


def validate_log_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sort the lines of ``query_log.jsonl`` into a ``query_log`` table and a ``quarantine``, and count the verdicts.

    No line can stop the job. The quarantine keeps each rejected line as it came, with the reason.
    """
    out = Folder(spark, output_dir)
    lines = spark.read.text(
        str(Folder(spark, source_dir).location / "query_log.jsonl")
    ).toDF("line")
    validated = materialize(ingest.validate_lines(lines))
    is_valid = F.col("verdict") == "ok"
    out.write("query_log", validated.filter(is_valid).drop("line", "verdict"))
    out.write("quarantine", validated.filter(~is_valid).select("verdict", "line"))
    return ingest.verdict_counts(validated)


def _reserve_ids(journal: Journal, key: str, tables: Sequence[Table]) -> int:
    """Reserve and return a delivery's event ID offset. Retrying an interrupted load reuses the same offset."""
    pending_key = journal.unfinished()
    if pending_key is None:
        event_ids = union_by_name(table.read().select("event_id") for table in tables)
        journal.begin(
            key, after_id=event_ids.agg(F.zeroifnull(F.max("event_id"))).first()[0]
        )
    elif pending_key != key:
        raise RuntimeError(
            f"delivery {pending_key} is only partly loaded; submit it again first"
        )
    return journal.details(key)["after_id"]


def append_delivery(
    searches: Table, clicked: Table, delivery: DataFrame, delivery_id: str | None = None
) -> int:
    """Idempotently append a delivery to the search and click tables, and return its event ID offset."""
    key = delivery_key(delivery, delivery_id)
    journal = Journal(searches.location / "_deliveries")
    if not journal.is_finished(key):
        id_offset = _reserve_ids(journal, key, [searches, clicked])
        with Workspace(delivery.sparkSession) as workspace:
            records = ingest.assign_event_ids(
                delivery, after_id=id_offset, store=workspace.materialize
            )
            for table, events in (
                (searches, ingest.extract_searches(records)),
                (clicked, ingest.extract_clicks(records)),
            ):
                already_loaded = (
                    table.read()
                    .filter(F.col("event_id") > id_offset)
                    .select(*events.columns)
                )
                table.write(
                    (
                        events
                        if already_loaded.isEmpty()
                        else events.exceptAll(already_loaded)
                    ),
                    mode="append",
                )
        journal.finish(key)
    return journal.details(key)["after_id"]


def append_log_delivery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Append the delivery in ``query_log`` to the search and click tables, continuing their event ID sequence.

    Each delivery is loaded once, identified by ``delivery_id`` or, if omitted, by its content. Event IDs are reserved
    before any rows are written, so a retry appends only the missing rows. Returns all searches with their click counts.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    search_table = out.working_copy("search_events", source)
    click_table = out.working_copy("click_events", source, CORRECTED_CLICKS_SCHEMA)
    append_delivery(
        search_table,
        click_table,
        read_delivery(spark, source_dir, file_format),
        delivery_id,
    )
    return clicks.with_click_counts(search_table.read(), click_table.read())


def extend_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
    gap_minutes: int = sessions.GAP_MINUTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Incrementally update the ``sessions`` table with the delivery in ``query_log``.

    Late-arriving records can be merged into existing sessions. The first run builds the table from ``search_events``.
    Later runs do not read stored searches and rewrite only the weekly partitions with a changed session. Each delivery
    is applied once. Returns the sessions that contain a record from the delivery.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    table = out.maintained(
        "sessions",
        lambda: sessions.session_spans(source.read("search_events"), gap_minutes),
    )
    delivery = read_delivery(spark, source_dir, file_format)
    key = delivery_key(delivery, delivery_id)
    change_log = out.subfolder("session_changes")

    if not table.changes.is_finished(key):
        new_searches = sessions.filter_attributable(
            delivery.select("user_id", F.col("time").alias("ts"))
        )
        first_week = new_searches.agg(
            week_start(F.min("ts") - minutes_interval(gap_minutes)).cast("string")
        ).first()[0]
        candidate_sessions = table.read(F.col("end_week") >= first_week)
        changed = change_log.write(
            key,
            sessions.update_session_spans(
                candidate_sessions, new_searches, gap_minutes
            ),
        )
        superseded = sessions.superseded_sessions(changed)
        affected_weeks = table.partitions_of(
            changed.select("session_end").union(superseded.select("session_end"))
        )
        unchanged = table.read_partitions(affected_weeks).join(
            superseded, superseded.columns, "left_anti"
        )
        table.rewrite(
            affected_weeks,
            unchanged.unionByName(changed.select(*unchanged.columns)),
            key,
        )
    n_stored_sessions = F.size("absorbed").cast("long")
    return (
        change_log.read(key)
        .withColumn("n_stored_sessions", n_stored_sessions)
        .drop("absorbed")
    )


def merge_backfill(table: Table, backfill: DataFrame) -> None:
    """Replace the clicks of each search that has a newer delivery in ``backfill`` than in ``table``."""
    affected_partitions = table.partitions_of(backfill)
    existing_clicks = table.read_partitions(affected_partitions)
    added_metrics = Observation()
    removed_metrics = Observation()
    newer_deliveries = materialize(
        clicks.get_newer_deliveries(existing_clicks, backfill).observe(
            added_metrics, F.count("*").alias("rows")
        )
    )
    if n_added := added_metrics.get["rows"]:
        table.rewrite(
            affected_partitions,
            clicks.replace_clicks(existing_clicks, newer_deliveries, removed_metrics),
        )
    counts = {
        "click rows removed": n_added and removed_metrics.get["rows"],
        "click rows added": n_added,
    }
    report_counts(backfill.sparkSession, counts)


def merge_click_backfill(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ``click_backfill`` into ``click_events`` and return the updated table.

    The latest delivery for a search replaces all of its clicks. Backfilled rows keep their ``sent_at``, so merges are
    idempotent and order-independent. Only ID block partitions with a corrected search are rewritten, each in full.
    """
    source = Folder(spark, source_dir)
    table = Folder(spark, output_dir).working_copy(
        "click_events", source, CORRECTED_CLICKS_SCHEMA
    )
    merge_backfill(table, source.read("click_backfill"))
    return table.read()


def restate_daily_kpis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the days affected by ``click_backfill`` into ``daily_query_kpis``; return their KPIs before and after."""
    searches, click_events, backfill = Folder(spark, source_dir).read_all(
        "search_events", "click_events", "click_backfill"
    )
    out = Folder(spark, output_dir)
    dated_searches = searches.filter(F.col("ts").isNotNull())
    table = out.maintained(
        "daily_query_kpis",
        lambda: kpis.daily_query_kpis(clicks.with_clicks(dated_searches, click_events)),
    )
    restated = out.write(
        "restated_days", kpis.restated_days(searches, click_events, backfill)
    )
    corrected = restated.select(
        "day",
        "queries",
        F.col("ctr_after").alias("ctr"),
        F.col("mrr_after").alias("mrr"),
    )
    affected_months = table.partitions_of(corrected)
    table.rewrite(
        affected_months,
        table.read_partitions(affected_months)
        .join(corrected, "day", "left_anti")
        .unionByName(corrected),
    )
    return restated
