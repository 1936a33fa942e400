"""Streaming jobs that update searches, sessions and click metrics as log files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import anomalies, clicks, ingest, kpis
from searchlens.operators.kpis import CLICK_TOTAL_COLUMNS, MIN_QUERY_COUNT
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.plans.log_reports import read_scored_searches
from searchlens.sources.batch_tables import (
    AppendTable,
    DailyTable,
    collect_distinct_days,
)
from searchlens.sources.formats import JSON_WRITE_OPTIONS
from searchlens.sources.schemas import SCHEMAS
from searchlens.sources.tables import (
    ID_BLOCK_PARTITIONING,
    Folder,
    partition_by_hash,
    partition_by_week,
)
from searchlens.streaming.corrections import SEARCH_KEYS, track_feature_changes
from searchlens.streaming.feeds import (
    Feed,
    read_table_stream,
    read_query_log_stream,
    foreach_stateful_batch,
    foreach_numbered_batch,
)
from searchlens.streaming.rewrites import RewriteStore
from searchlens.streaming.session_store import (
    SessionStore,
    union_searches_and_changes,
    split_searches_and_changes,
)
from searchlens.streaming.sinks import TableSink

_DAILY_COUNT_KEYS = ["day", "has_click", "rr"]
_DAILY_REPORT_SCHEMA = "day DATE, queries BIGINT, ctr DOUBLE, mrr DOUBLE, no_click_rate DOUBLE, possible_reformulation_rate DOUBLE"


def _create_daily_counts_sink(
    out: Folder, name: str, primary_sink: TableSink
) -> TableSink:
    """Create a sink for search counts by day, click flag and reciprocal rank, sharing ``primary_sink``'s stream."""
    schema = "day DATE, has_click INT, rr DOUBLE, n BIGINT"
    return TableSink(
        out,
        name,
        _DAILY_COUNT_KEYS,
        schema,
        partition_by_week("day"),
        primary_sink.name,
    )


def _hash_record() -> Column:
    """Return a content hash of every record field except ``seq``, for use as a deduplication key."""
    content = F.struct("user_id", "query_id", "query", "query_orig", "time", "items")
    return F.unhex(F.sha2(F.to_json(content, JSON_WRITE_OPTIONS), 256))


def build_log_ingest_stream(records: DataFrame, out: Folder) -> Feed:
    """Deduplicate raw records and append them to ``search_events`` and ``click_events``."""
    searches_table = AppendTable(
        out.location, "search_events", SCHEMAS["search_events"]
    )
    clicks_table = AppendTable(out.location, "click_events", SCHEMAS["click_events"])
    digests_table = DailyTable(out.location, "record_digests", "digest BINARY")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped = batch.groupBy(*batch.drop("seq").columns).agg(
            F.min("seq").alias("event_id")
        )
        deduped = out.subfolder("work").write(
            "distinct_records", deduped.withColumn("digest", _hash_record())
        )
        # Duplicates share a timestamp, so only this batch's days need to be read.
        # Filter the history to the batch's digests to avoid shuffling it.
        day = F.to_date("time")
        seen = digests_table.read(
            collect_distinct_days(deduped, day), before=batch_id
        ).join(deduped, "digest", "left_semi")
        new_searches = searches_table.append(
            ingest.extract_searches(deduped.join(seen, "digest", "left_anti")), batch_id
        )
        new_records = deduped.join(new_searches, "event_id", "left_semi")
        digests_table.append(new_records.select("digest", day.alias("day")), batch_id)
        clicks_table.append(ingest.extract_clicks(new_records), batch_id)

    writer = foreach_numbered_batch(records, out, "log_ingest", process_batch)
    return Feed(
        writer,
        lambda: clicks.with_click_counts(searches_table.read(), clicks_table.read()),
    )


def stream_log_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest incoming ``query_log`` files, drop redelivered records, and return the searches with click counts.

    A search's ID is its record's ``seq`` or, for JSON Lines, its line number across all input received so far.
    """
    out = Folder(spark, output_dir)
    return build_log_ingest_stream(
        read_query_log_stream(Folder(spark, source_dir), out, file_format), out
    ).catch_up()


def build_daily_query_kpis_stream(records: DataFrame, out: Folder) -> Feed:
    """Maintain daily search volume, CTR and MRR. Late records update the row for their event date."""
    sink = TableSink(out, "daily_query_kpis", ["day"])
    updates = kpis.daily_query_kpis(
        clicks.score_log_records(records.filter(F.col("time").isNotNull()))
    )
    return Feed(
        foreach_stateful_batch(updates, out, sink.name, sink.replace), sink.read
    )


def stream_daily_query_kpis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Update daily search volume, click-through rate and mean reciprocal rank as ``query_log`` files arrive."""
    out = Folder(spark, output_dir)
    records = read_query_log_stream(Folder(spark, source_dir), out, file_format)
    return build_daily_query_kpis_stream(records, out).catch_up()


def build_sessions_stream(
    records: DataFrame, out: Folder, gap_minutes: int = GAP_MINUTES
) -> Feed:
    """Maintain the ``user_sessions`` table. Late records can extend or merge existing sessions."""
    stream = union_searches_and_changes(clicks.score_log_records(records), gap_minutes)
    name = "user_sessions"
    session_store = SessionStore(out, name, gap_minutes)
    return Feed(
        foreach_stateful_batch(stream, out, name, session_store.add),
        session_store.table.read,
    )


def stream_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Maintain sessions and their click and reformulation flags as ``query_log`` files arrive."""
    out = Folder(spark, output_dir)
    records = read_query_log_stream(Folder(spark, source_dir), out, file_format)
    return build_sessions_stream(records, out, gap_minutes).catch_up()


def build_daily_report_stream(
    records: DataFrame, out: Folder, gap_minutes: int = GAP_MINUTES
) -> Feed:
    """Maintain sessions like ``build_sessions_stream``, plus ``daily_report``: volume, CTR, MRR and session rates.

    A late record can move a session's start across midnight or merge it with a session from the previous day. Each
    micro-batch therefore recomputes the dates of its searches and the start dates of new or retracted sessions, reading
    only those session partitions.
    """
    stream = union_searches_and_changes(clicks.score_log_records(records), gap_minutes)
    report_sink = TableSink(
        out, "daily_report", ["day"], _DAILY_REPORT_SCHEMA, partition_by_week("day")
    )
    session_store = SessionStore(out, report_sink.name, gap_minutes)
    counts_sink = _create_daily_counts_sink(out, "daily_search_counts", report_sink)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        searches, changes = split_searches_and_changes(batch)
        session_store.add(batch, batch_id)
        counts_sink.add(
            kpis.filter_dated_searches(searches)
            .groupBy(*_DAILY_COUNT_KEYS)
            .agg(F.count("*").alias("n")),
            batch_id,
        )
        days = collect_distinct_days(
            searches.select("ts").union(changes.select("session_start")),
            F.to_date("ts"),
        )
        query_kpis = kpis.daily_kpis_from_counts(
            counts_sink.read().filter(F.col("day").cast("string").isin(days))
        )
        report_sink.replace(
            query_kpis.join(
                kpis.daily_session_kpis(session_store.table.read(days)), "day", "left"
            ),
            batch_id,
        )

    return Feed(
        foreach_stateful_batch(stream, out, report_sink.name, process_batch),
        report_sink.read,
    )


def stream_daily_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Update the full daily report, including no-click and reformulation rates, as ``query_log`` files arrive.

    The result matches ``daily_kpis`` over records with a timestamp. This job also maintains ``user_sessions``, so it
    replaces ``stream_sessions`` for the same output folder.
    """
    out = Folder(spark, output_dir)
    records = read_query_log_stream(Folder(spark, source_dir), out, file_format)
    return build_daily_report_stream(records, out, gap_minutes).catch_up()


def build_rewrites_stream(
    records: DataFrame,
    out: Folder,
    gap_minutes: int = GAP_MINUTES,
    min_rewrites: int = 2,
) -> Feed:
    """Maintain the ``query_rewrites`` table. A late record between two searches invalidates their rewrite."""
    rewrite_store = RewriteStore(out, gap_minutes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rewrite_store.add(clicks.score_log_records(batch), batch_id)

    return Feed(
        foreach_numbered_batch(records, out, rewrite_store.table.name, process_batch),
        lambda: rewrite_store.pairs(min_rewrites),
    )


def stream_reformulation_pairs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    min_rewrites: int = 2,
    file_format: str = "parquet",
) -> DataFrame:
    """Track reformulations of no-click searches and their success rates as ``query_log`` files arrive.

    The result matches ``reformulation_pairs`` over all records received so far, regardless of arrival order.
    """
    out = Folder(spark, output_dir)
    records = read_query_log_stream(Folder(spark, source_dir), out, file_format)
    return build_rewrites_stream(records, out, gap_minutes, min_rewrites).catch_up()


def build_click_features_stream(
    searches: DataFrame, clicked: DataFrame, out: Folder
) -> Feed:
    """Maintain ``query_click_features`` regardless of whether a search or its clicks arrive first.

    All three aggregates are a min or max, so both streams update one state row per event ID with no stream-stream join
    to buffer rows. Clicks are held in state and not written to the table until their search arrives.
    """
    sink = TableSink(
        out, "query_click_features", ["event_id"], partitioning=ID_BLOCK_PARTITIONING
    )
    events = searches.select("event_id", F.lit(True).alias("searched"))
    events = events.unionByName(
        clicked.select("event_id", "doc_id", "rank"), allowMissingColumns=True
    )
    updates = clicks.summarize_clicks(
        events, F.max("searched").alias("searched")
    ).filter("searched")
    return Feed(
        foreach_stateful_batch(
            clicks.with_reciprocal_rank(updates), out, sink.name, sink.replace
        ),
        sink.read,
    )


def stream_click_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update per-search click features from the independent ``search_events`` and ``click_events`` streams."""
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    searches = read_table_stream(source, "search_events", out)
    click_events = read_table_stream(source, "click_events", out)
    return build_click_features_stream(searches, click_events, out).catch_up()


def build_corrected_kpis_stream(
    searches: DataFrame, clicked: DataFrame, backfill: DataFrame, out: Folder
) -> Feed:
    """Maintain ``corrected_click_features`` and daily volume, CTR and MRR as clicks are backfilled.

    A correction moves a search from one daily count to another. Counts are integers, so no rounding error accumulates.
    """
    schema = SCHEMAS["query_click_features"]
    features_sink = TableSink(
        out,
        "corrected_click_features",
        ["event_id"],
        schema,
        ID_BLOCK_PARTITIONING,
        state_keys=SEARCH_KEYS,
    )
    counts_sink = _create_daily_counts_sink(out, "daily_click_counts", features_sink)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        features_sink.replace(changes.filter(F.col("sign") > 0), batch_id)
        counts_sink.add(
            changes.select(
                *_DAILY_COUNT_KEYS, (F.col("sign") * F.col("n_counted")).alias("n")
            ),
            batch_id,
        )

    writer = foreach_stateful_batch(
        track_feature_changes(searches, clicked, backfill),
        out,
        features_sink.name,
        process_batch,
    )
    return Feed(writer, lambda: kpis.daily_kpis_from_counts(counts_sink.read()))


def stream_corrected_kpis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily click metrics as ``search_events``, ``click_events`` and ``click_backfill`` files arrive.

    The result matches ``daily_query_kpis`` after ``merge_click_backfill``, regardless of arrival order.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    input_streams = [
        read_table_stream(source, name, out)
        for name in ("search_events", "click_events", "click_backfill")
    ]
    return build_corrected_kpis_stream(*input_streams, out).catch_up()


def build_outage_alerts_stream(
    records: DataFrame, history: DataFrame, out: Folder
) -> Feed:
    """Track hourly CTR against a baseline from the scored ``history``. Late clicks can clear an alert."""
    baseline = out.maintained(
        "usual_hourly_ctr", lambda: anomalies.baseline_hourly_ctr(history)
    )
    schema = "hour_start TIMESTAMP_NTZ, n_searches BIGINT, ctr DOUBLE, usual_ctr DOUBLE, alert BOOLEAN"
    sink = TableSink(
        out, "hourly_alerts", ["hour_start"], schema, partition_by_week("hour_start")
    )
    updates = anomalies.flag_outage_hours(
        anomalies.hourly_ctr(clicks.score_log_records(records)), baseline.read()
    )
    return Feed(
        foreach_stateful_batch(updates, out, sink.name, sink.replace), sink.read
    )


def stream_click_outage_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Monitor incoming ``query_log`` files for hours whose click-through rate is far below the historical baseline."""
    out = Folder(spark, output_dir)
    records = read_query_log_stream(Folder(spark, source_dir), out, file_format)
    return build_outage_alerts_stream(
        records, read_scored_searches(spark, source_dir), out
    ).catch_up()


def build_query_metrics_stream(
    records: DataFrame,
    history: DataFrame,
    out: Folder,
    min_count: int = MIN_QUERY_COUNT,
) -> Feed:
    """Maintain the ``per_query_all`` report, initialized from the scored ``history``.

    Any query may eventually reach ``min_count``, so the state holds totals for all of them. It is seeded exactly once
    by reading ``starting_query_totals`` as a second streaming source. Long-tail queries are never written to the table.
    """
    schema = "query_norm STRING, q_count BIGINT, ctr DOUBLE, mrr DOUBLE"
    sink = TableSink(
        out,
        "per_query_all",
        ["query_norm"],
        schema,
        partition_by_hash("query_norm"),
        min_count=min_count,
    )
    historical_totals = (
        kpis.filter_non_blank_queries(history)
        .groupBy("query_norm")
        .agg(*kpis.click_total_aggs())
    )
    seed_table = out.maintained("starting_query_totals", lambda: historical_totals)
    seed_stream = out.spark.readStream.schema(historical_totals.schema).parquet(
        str(seed_table.location)
    )

    increments = [
        F.lit(1),
        F.col("has_click"),
        F.col("rr").isNotNull().cast("int"),
        F.col("rr"),
    ]
    searches = kpis.filter_non_blank_queries(clicks.score_log_records(records)).select(
        "query_norm", *increments
    )
    totals = (
        seed_stream.union(searches)
        .groupBy("query_norm")
        .agg(*[F.sum(name).alias(name) for name in CLICK_TOTAL_COLUMNS])
    )
    updates = kpis.per_query_from_totals(totals, min_count)
    return Feed(
        foreach_stateful_batch(updates, out, sink.name, sink.replace), sink.read
    )


def stream_query_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_count: int = MIN_QUERY_COUNT,
    file_format: str = "parquet",
) -> DataFrame:
    """Update the per-query report by merging incoming ``query_log`` files into the historical totals."""
    out = Folder(spark, output_dir)
    records = read_query_log_stream(Folder(spark, source_dir), out, file_format)
    return build_query_metrics_stream(
        records, read_scored_searches(spark, source_dir), out, min_count
    ).catch_up()
