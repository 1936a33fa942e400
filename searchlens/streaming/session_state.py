"""Per-user sessionization in Spark's keyed state, with support for arbitrarily late searches.

Spark's built-in session windows require a watermark, which drops late records, and do not report which sessions a late
record merged. This module stores four integers per session. Sessions are separated by more than the session gap, so a
user's state size is bounded by the time range, regardless of search volume. Users are hashed to a fixed number of state
keys, which bounds the number of Python calls per micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from searchlens.functions.clock import from_microseconds, to_microseconds
from searchlens.operators.sessions import GAP_MINUTES, filter_attributable, validate_gap

USER_KEYS = 2**13

_BOUND_COLUMNS = ["session_start", "session_end"]
_SESSION_COLUMNS = [*_BOUND_COLUMNS, "n_queries", "has_click"]
_CHANGE_SCHEMA = f"user_id STRING, {', '.join(f'{name} BIGINT' for name in _SESSION_COLUMNS)}, withdrawn BOOLEAN"
_STATE_SCHEMA = "users STRING, sessions BINARY"


def session_changes(scored: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return a changelog stream of new, extended and merged sessions, with retractions for those they replace.

    Rows contain ``user_id, session_start, session_end, n_queries, has_click``. A retraction (``withdrawn``) repeats an
    earlier row exactly, so it can be subtracted from totals. Searches without a user or timestamp are dropped, and
    duplicates are counted each time.
    """
    validate_gap(gap_minutes)
    gap_micros = gap_minutes * 60 * 10**6

    def merge_spans(spans: np.ndarray, is_session_start: np.ndarray) -> np.ndarray:
        reducers = (np.minimum, np.maximum, np.add, np.maximum)
        start_indices = np.flatnonzero(is_session_start)
        return np.column_stack(
            [
                reducer.reduceat(column, start_indices)
                for reducer, column in zip(reducers, spans.T)
            ]
        )

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Combine each user's searches into spans before the shuffle, since keyed state has no partial aggregation."""
        for batch in filter(len, batches):
            batch = batch.sort_values(["user_id", "session_start"])
            users = batch["user_id"].to_numpy()
            spans = batch[_SESSION_COLUMNS].to_numpy("<i8")
            is_session_start = np.r_[
                True, (users[1:] != users[:-1]) | (np.diff(spans[:, 0]) > gap_micros)
            ]
            yield pd.DataFrame(
                merge_spans(spans, is_session_start), columns=_SESSION_COLUMNS
            ).assign(user_id=users[is_session_start])

    def sessionize(spans: np.ndarray) -> np.ndarray:
        """Merge spans into sessions. The first column is the user index.

        Inactivity gaps are still detected when starts and ends are sorted independently.
        """
        ends = spans[np.lexsort((spans[:, 2], spans[:, 0])), 2]
        spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
        is_session_start = np.r_[
            True,
            (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] > ends[:-1] + gap_micros),
        ]
        return np.column_stack(
            [spans[is_session_start, 0], merge_spans(spans[:, 1:], is_session_start)]
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        users_json, session_bytes = state.get if state.exists else ("[]", b"")
        user_to_index = {
            user: index for index, user in enumerate(json.loads(users_json))
        }
        current = previous = np.frombuffer(session_bytes, "<i8").reshape(
            -1, 1 + len(_SESSION_COLUMNS)
        )
        for batch in batches:
            user_indices = [
                user_to_index.setdefault(user, len(user_to_index))
                for user in batch["user_id"].tolist()
            ]
            spans = np.column_stack(
                [
                    user_indices,
                    *[batch[name].to_numpy("<i8") for name in _SESSION_COLUMNS],
                ]
            )
            current = sessionize(np.vstack([current, spans]))
        users = list(user_to_index)
        state.update((json.dumps(users), current.tobytes()))
        old_sessions, new_sessions = (
            set(map(tuple, spans.tolist())) for spans in (previous, current)
        )
        changes = [
            (users[span[0]], *span[1:], span in old_sessions)
            for span in old_sessions ^ new_sessions
        ]
        yield pd.DataFrame(changes, columns=["user_id", *_SESSION_COLUMNS, "withdrawn"])

    ts_micros = to_microseconds("ts")
    spans = filter_attributable(scored).select(
        "user_id", ts_micros, ts_micros, F.lit(1).cast("long"), "has_click"
    )
    spans = spans.toDF("user_id", *_SESSION_COLUMNS)
    state_key = F.pmod(F.xxhash64("user_id"), USER_KEYS)
    grouped = (
        spans.mapInPandas(pre_aggregate, spans.schema)
        .withColumn("key", state_key)
        .groupBy("key")
    )
    changes = grouped.applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.withColumns(
        {name: from_microseconds(name) for name in _BOUND_COLUMNS}
    )
