"""Repair chat transcripts so that user and assistant turns alternate and no turn is blank or duplicated.

Spark flags faulty turns and groups each conversation into *segments* of bounded size; most conversations fit in one
segment and are shuffled once. Only one character per turn is sent to Python, where ``turn_edits`` finds the
minimum-cost edits. Min-plus products are associative, so the segments of a long conversation are solved independently:
their transition matrices are combined by a tree reduction, and the optimal path's entry and exit states for each
segment are propagated back down the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm import turn_edits
from searchlens.llm.batches import make_batched_udf, clean_text
from searchlens.llm.turn_edits import (
    END,
    OTHER_ROLE,
    ROLE_INITIALS,
    START,
    UNUSABLE,
    EditCosts,
    TurnEditor,
)
from searchlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
    union_by_name,
)
from searchlens.operators.windows import add_running_sums
from searchlens.sources.scratch import Workspace, materialize

SEGMENT_BYTES = 2**20
FAULT_TYPES = ("blank", "duplicate", "truncated")

_ROW_BYTES = 64
_SEGMENTS_PER_NODE = 1_024
_SEGMENT_KEY = ["conv_id", "segment"]
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_TRANSITION_TYPE = "ARRAY<ARRAY<ARRAY<BIGINT>>>"
_EDITS_TYPE = "STRUCT<cost: BIGINT, audit: STRING, steps: ARRAY<STRUCT<edit: STRING, place: INT, role: STRING>>>"


def _classify_fault(text: Column, is_repeat: Column) -> Column:
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(is_repeat, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )


def _aggregate_segments(rows: DataFrame) -> DataFrame:
    """Aggregate turns into one row per segment. Requires the ``segment``, ``is_repeat`` and ``is_last`` columns."""
    fault_expr = _classify_fault(F.col("text"), F.col("is_repeat"))
    fault = F.col("fault")
    first_char = F.substring("role", 1, 1)
    initial = F.when(first_char.isin(*ROLE_INITIALS), first_char).otherwise(OTHER_ROLE)
    symbol = (
        F.when(fault.isNull(), initial)
        .when(fault == "truncated", F.upper(initial))
        .otherwise(UNUSABLE)
    )
    turn_struct = F.struct(
        *_TURN_SORT_COLUMNS,
        "is_repeat",
        initial.alias("initial"),
        symbol.alias("symbol"),
    )
    segments = rows.withColumn("fault", fault_expr).groupBy(*_SEGMENT_KEY)
    segments = segments.agg(
        F.sort_array(F.collect_list(turn_struct)).alias("rows"),
        F.when(F.bool_or("is_last"), END).alias("end"),
        *[F.count_if(fault == name).alias(name) for name in FAULT_TYPES],
    )
    return segments.withColumn("symbols", F.concat_ws("", "rows.symbol", "end")).drop(
        "end"
    )


def _with_edits(
    segments: DataFrame, editor: TurnEditor, first_state: Column, last_state: Column
) -> DataFrame:
    def compute_edits(symbols: str, first: int, last: int) -> tuple:
        cost, audit = editor.edit(symbols, first, last)
        return cost, audit, list(turn_edits.replay_edits(symbols, audit, first))

    return segments.withColumn(
        "edits",
        make_batched_udf(compute_edits, _EDITS_TYPE)(
            "symbols", first_state, last_state
        ),
    )


def _repair_short_conversations(rows: DataFrame, editor: TurnEditor) -> DataFrame:
    """Repair conversations that fit in one segment. The window and the aggregation share a single shuffle."""
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flags = {"is_repeat": occurrence > 1, "segment": F.lit(0), "is_last": F.lit(True)}
    segments = _aggregate_segments(
        rows.repartition("conv_id").withColumns(flags)
    ).withColumn("n_before", F.lit(0))
    return _with_edits(segments, editor, F.lit(START), F.lit(START))


def _compute_boundary_states(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the optimal path's ``first`` and ``last`` state for each materialized (conv_id, segment, transition)."""
    if nodes.filter(F.col("segment") > 0).isEmpty():
        return nodes.select(
            *_SEGMENT_KEY, F.lit(START).alias("first"), F.lit(START).alias("last")
        )
    parents = nodes.groupBy(
        "conv_id", F.floor(F.col("segment") / _SEGMENTS_PER_NODE).alias("segment")
    )
    parents = parents.agg(
        F.sort_array(F.collect_list(F.struct("segment", "transition"))).alias(
            "children"
        )
    )
    product = make_batched_udf(turn_edits.chain, _TRANSITION_TYPE)(
        "children.transition"
    )
    parents = workspace.materialize(parents.withColumn("transition", product))

    path_udf = make_batched_udf(
        lambda *args: turn_edits.find_min_cost_path(*args)[1], "ARRAY<INT>"
    )
    with_boundaries = lookup_join(
        parents, _compute_boundary_states(parents, workspace), _SEGMENT_KEY
    )
    with_paths = with_boundaries.withColumn(
        "states", path_udf("children.transition", "first", "last")
    )
    children = with_paths.select(
        "conv_id", "states", F.posexplode("children.segment").alias("place", "segment")
    )
    states, position = F.col("states"), F.col("place")
    return children.select(
        *_SEGMENT_KEY,
        states[position].alias("first"),
        states[position + 1].alias("last"),
    )


def _repair_long_conversations(
    rows: DataFrame, editor: TurnEditor, segment_bytes: int
) -> DataFrame:
    """Repair multi-segment conversations and materialize the result. No task has to hold a whole conversation."""
    with Workspace(rows.sparkSession) as workspace:
        rows = add_running_sums(
            workspace.materialize(rows), ["conv_id"], _TURN_SORT_COLUMNS, end="n_bytes"
        )
        rows = workspace.materialize(
            rows.withColumn(
                "saying", F.sha2(F.concat(F.sha2("role", 256), "text"), 256)
            )
        )
        first_seen = rows.groupBy("conv_id", "saying").agg(
            F.min("end").alias("first_end"), F.count("*").alias("n")
        )
        duplicates = workspace.materialize(first_seen.filter(F.col("n") > 1).drop("n"))
        flags = {
            "is_repeat": F.col("end") > F.coalesce("first_end", "end"),
            "segment": F.floor((F.col("end") - F.col("n_bytes")) / segment_bytes),
            "is_last": F.col("end") == F.col("total_bytes"),
        }
        segments = workspace.materialize(
            _aggregate_segments(
                salted_lookup_join(rows, duplicates, ["conv_id", "saying"]).withColumns(
                    flags
                )
            )
        )

        transition = make_batched_udf(editor.transition, _TRANSITION_TYPE)(
            "symbols"
        ).alias("transition")
        states = _compute_boundary_states(
            workspace.materialize(segments.select(*_SEGMENT_KEY, transition)), workspace
        )
        with_boundaries = lookup_join(
            segments.select(*_SEGMENT_KEY, "symbols"), states, _SEGMENT_KEY
        )
        edited = _with_edits(with_boundaries, editor, F.col("first"), F.col("last"))
        edited = workspace.materialize(
            edited.select(
                *_SEGMENT_KEY, "edits", F.size("edits.steps").alias("n_turns")
            )
        )
        edited = add_running_sums(edited, ["conv_id"], ["segment"], n_through="n_turns")
        edited = edited.select(
            *_SEGMENT_KEY,
            "edits",
            (F.col("n_through") - F.col("n_turns")).alias("n_before"),
        )
        return materialize(lookup_join(segments, edited, _SEGMENT_KEY))


def _repaired_turns() -> Column:
    def build_turn(step: Column) -> Column:
        row = F.get("rows", step.place)
        role = F.coalesce(step.role, row.role)
        text = F.coalesce(row.text, F.lit(""))
        return F.struct(
            role.alias("role"),
            text.alias("text"),
            step.edit.alias("edit"),
            row.turn.alias("old_turn"),
        )

    return F.transform("edits.steps", build_turn)


def _format_transcript() -> Column:
    return F.array_join(
        F.transform(
            _repaired_turns(), lambda turn: F.concat_ws(":", turn.role, turn.text)
        ),
        "\n",
    )


def _count_missing_turns(
    min_turn: Column, max_turn: Column, n_distinct: Column
) -> Column:
    n_missing = max_turn.cast("decimal(20, 0)") - min_turn + 1 - n_distinct
    return F.zeroifnull(n_missing).try_cast("long").alias("gaps")


def _count_invalid_transitions(initials: Column) -> Column:
    n_valid = F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    return (F.length(initials) - 1 - n_valid).cast("long").alias("illegal")


def _compute_streaming_digests(segments: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its segments in order through one task, since SHA-256 is sequential."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["conv_id"], batch["transcript"])
        )
        for conv_id, group in groupby(chunks, key=itemgetter(0)):
            digest = hashlib.sha256()
            for i, transcript in enumerate(
                transcript for _, transcript in group if transcript.is_valid
            ):
                digest.update(b"\n" if i else b"")
                digest.update(transcript.as_buffer())
            yield pa.record_batch(
                {
                    "conv_id": pa.repeat(conv_id, 1),
                    "repaired_sha256": [digest.hexdigest()],
                }
            )

    transcripts = segments.select(
        *_SEGMENT_KEY,
        F.when(F.size("edits.steps") > 0, _format_transcript()).alias("transcript"),
    )
    output_schema = transcripts.select(
        "conv_id", F.col("transcript").alias("repaired_sha256")
    ).schema
    return (
        transcripts.repartition("conv_id")
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInArrow(hash_partition, output_schema)
    )


def _build_short_conversation_report(
    segments: DataFrame, with_digest: bool
) -> DataFrame:
    turns = F.array_distinct(F.array_compact("rows.turn"))
    return segments.select(
        "conv_id",
        _count_missing_turns(F.array_min(turns), F.array_max(turns), F.size(turns)),
        *FAULT_TYPES,
        _count_invalid_transitions(F.array_join("rows.initial", "")),
        "edits.cost",
        "edits.audit",
        *(
            [F.sha2(_format_transcript(), 256).alias("repaired_sha256")]
            if with_digest
            else []
        ),
    )


def _build_long_conversation_report(
    segments: DataFrame, with_digest: bool
) -> DataFrame:
    def concat_in_segment_order(column: Column) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_list(F.struct("segment", column.alias("part")))
            ).part,
            "",
        )

    turns = segments.select("conv_id", F.explode("rows.turn").alias("turn"))
    gaps = turns.groupBy("conv_id").agg(
        _count_missing_turns(F.min("turn"), F.max("turn"), F.count_distinct("turn"))
    )
    totals = segments.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in FAULT_TYPES],
        _count_invalid_transitions(
            concat_in_segment_order(F.array_join("rows.initial", ""))
        ),
        F.sum("edits.cost").alias("cost"),
        concat_in_segment_order(F.col("edits.audit")).alias("audit"),
    )
    report = lookup_join(gaps, totals, "conv_id")
    return (
        lookup_join(report, _compute_streaming_digests(segments), "conv_id")
        if with_digest
        else report
    )


class RepairResult(NamedTuple):
    """Edited segments of the ``short`` (single-segment) and ``long`` conversations. ``long`` is None if none exist."""

    short: DataFrame
    long: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``conv_id, turn, role, text, edit, old_turn``, with ``turn`` numbered from 0."""
        exploded = union_by_name(
            segments.select(
                "conv_id",
                "n_before",
                F.posexplode(_repaired_turns()).alias("place", "row"),
            )
            for segments in self
            if segments is not None
        )
        return exploded.select(
            "conv_id",
            (F.col("n_before") + F.col("place")).cast("long").alias("turn"),
            "row.*",
        )

    def changes(self) -> DataFrame:
        """Return the input rows that were deleted or assigned a new role: ``conv_id, turn, role, text, edit, fault``.

        ``edit`` is D or R. ``fault`` is one of ``FAULT_TYPES``, or null for a valid turn that was only out of sequence.
        """
        edits = F.regexp_extract_all("edits.audit", F.lit("[^I]"), 0).alias("edit")
        row_edits = union_by_name(
            segments.select("conv_id", F.inline(F.arrays_zip("rows", edits)))
            for segments in self
            if segments is not None
        )
        fault = _classify_fault(F.col("text"), F.col("is_repeat")).alias("fault")
        changed = row_edits.filter(F.col("edit") != "K").select(
            "conv_id", "rows.*", "edit"
        )
        return changed.select("conv_id", *_TURN_SORT_COLUMNS, "edit", fault)

    def report(self, with_digest: bool = False) -> DataFrame:
        """Return one row per conversation with its fault counts and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts the missing turn numbers between the minimum and maximum turn (null on 64-bit overflow), the
        ``FAULT_TYPES`` columns count rows, and ``illegal`` counts role transitions other than system-user,
        user-assistant and assistant-user. ``with_digest`` adds ``repaired_sha256``, computed over the repaired
        ``role:text`` lines. Each audit is a single string with one character per turn, and each digest is computed by
        a single task; ``turns`` has neither scaling limit.
        """
        short_report = _build_short_conversation_report(self.short, with_digest)
        return (
            short_report
            if self.long is None
            else short_report.unionByName(
                _build_long_conversation_report(self.long, with_digest)
            )
        )


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SEGMENT_BYTES
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation in (conv_id, turn, role, text) rows well-formed.

    A turn is *blank* if it contains only ASCII whitespace, otherwise a *duplicate* if an earlier turn has the same role
    and text, otherwise *truncated* unless it ends in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted.
    Other turns are kept, reassigned to the expected role, or deleted, and empty turns may be inserted. Roles are
    identified by their first letter. Cost ties are broken by the lexicographically smallest audit string.
    ``segment_bytes`` does not affect the result.

    Rows are ordered by turn (nulls first), role and text, and duplicate rows count as separate turns. A null role or
    text is treated as empty, and rows with a null id form a single conversation. Texts and conversations may have any
    length. Other columns are ignored, and empty input produces no rows.
    """
    editor = TurnEditor(costs)
    rows = rows.select(
        "conv_id",
        "turn",
        clean_text("role").alias("role"),
        clean_text("text").alias("text"),
    )
    rows = rows.withColumn(
        "n_bytes",
        F.octet_length("text").cast("long") + F.octet_length("role") + _ROW_BYTES,
    )
    sizes = rows.groupBy("conv_id").agg(F.sum("n_bytes").alias("total_bytes"))
    long_conversations = materialize(sizes.filter(F.col("total_bytes") > segment_bytes))
    if long_conversations.isEmpty():
        return RepairResult(_repair_short_conversations(rows, editor), None)
    long_conversations = broadcast_if_small(long_conversations)
    return RepairResult(
        _repair_short_conversations(
            lookup_join(rows, long_conversations, "conv_id", "left_anti"), editor
        ),
        _repair_long_conversations(
            lookup_join(rows, long_conversations, "conv_id", "inner"),
            editor,
            segment_bytes,
        ),
    )
