"""Track each search's clicks in Spark's keyed state, allowing corrections to replace them.

The best rank is a minimum and the click flag a maximum, and built-in aggregates cannot retract either. A re-sent click
list must retract both, and the search's previous contribution must then be subtracted from the daily totals.

A search's state is a row of integers, and merging such rows is order-independent. Adjacent ids share a block, and
blocks are hashed to a fixed number of state keys. This bounds the number of Python calls per batch, however sparse the
ids are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from searchlens.functions.clock import to_microseconds
from searchlens.functions.text import has_text
from searchlens.operators.clicks import with_reciprocal_rank
from searchlens.operators.joins import union_by_name

_ID_BITS_PER_BLOCK = 16
SEARCH_KEYS = 2**14

# Null sentinels: one sorts below every day and delivery time, the other above every rank.
_NONE_YET, _NO_RANK = -(2**63), 2**31
# The merge function and identity value for each state field.
_STATE_FIELDS = {
    "searched": ("max", 0),
    "n_counted": ("sum", 0),
    "day": ("max", _NONE_YET),
    "delivery": ("max", _NONE_YET),
    "best_click_rank": ("min", _NO_RANK),
    "has_click": ("max", 0),
}


def _to_state_fields(rows: DataFrame, **exprs: Column) -> DataFrame:
    fields = [
        F.coalesce(exprs.get(name, F.lit(None)), F.lit(identity))
        for name, (_, identity) in _STATE_FIELDS.items()
    ]
    return rows.select("event_id", *[field.cast("long") for field in fields]).toDF(
        "event_id", *_STATE_FIELDS
    )


def track_feature_changes(
    searches: DataFrame, clicks: DataFrame, backfill: DataFrame
) -> DataFrame:
    """Return a change stream of each search's click features: new values (``sign`` 1) and retractions (-1).

    Rows also include the search's ``day`` and ``n_counted``, its occurrence count so far, or 0 for a blank query. The
    delivery with the latest ``sent_at`` defines a search's full click list, even if it arrives in parts or out of
    order. Clicks are buffered in state until their search arrives, and state never expires.
    """
    columns = ["event_id", *_STATE_FIELDS]
    reducers = [
        {"max": np.maximum, "min": np.minimum, "sum": np.add}[op]
        for op, _ in _STATE_FIELDS.values()
    ]
    delivery_idx = columns.index("delivery")

    def to_matrix(batch: pd.DataFrame) -> np.ndarray:
        return np.column_stack([batch[name].to_numpy("<i8") for name in columns])

    def merge_events(events: np.ndarray) -> np.ndarray:
        """Merge events into one row per search, sorted by ``event_id``."""
        events = events[events[:, 0].argsort()]
        is_start = np.r_[True, events[1:, 0] != events[:-1, 0]]
        group_starts = np.flatnonzero(is_start)
        is_stale = (
            events[:, delivery_idx]
            < np.maximum.reduceat(events[:, delivery_idx], group_starts)[
                is_start.cumsum() - 1
            ]
        )
        for name in ("best_click_rank", "has_click"):
            events[is_stale, columns.index(name)] = _STATE_FIELDS[name][1]
        fields = [
            op.reduceat(values, group_starts)
            for op, values in zip(reducers, events.T[1:])
        ]
        return np.column_stack([events[group_starts, 0], *fields])

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(merge_events(to_matrix(batch)), columns=columns)
            for batch in filter(len, batches)
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        flat_state = np.frombuffer(
            zlib.decompress(state.get[0]) if state.exists else b"", "<i8"
        )
        after = before = flat_state.reshape(len(columns), -1).T
        for batch in batches:
            after = merge_events(np.vstack([after, to_matrix(batch)]))
        state.update((zlib.compress(after.T.tobytes(), 1),))
        existing_idx = after[:, 0].searchsorted(before[:, 0])
        is_upserted = np.ones(len(after), bool)
        is_upserted[existing_idx] = is_replaced = (after[existing_idx] != before).any(
            axis=1
        )
        signs = np.repeat([-1, 1], [is_replaced.sum(), is_upserted.sum()])
        changed_rows = np.vstack([before[is_replaced], after[is_upserted]])
        yield pd.DataFrame(
            np.column_stack([changed_rows, signs]), columns=[*columns, "sign"]
        )

    search_fields = {
        "searched": F.lit(1),
        "n_counted": has_text("query_norm").cast("int"),
    }
    click_fields = {
        "best_click_rank": F.col("rank"),
        "has_click": F.col("doc_id").isNotNull().cast("int"),
    }
    events = [
        _to_state_fields(searches, day=F.unix_date(F.to_date("ts")), **search_fields),
        _to_state_fields(clicks, **click_fields),
    ]
    events = union_by_name(
        [
            *events,
            _to_state_fields(
                backfill, delivery=to_microseconds("sent_at"), **click_fields
            ),
        ]
    )

    # Keyed state has no partial aggregation, so pre-aggregate before the shuffle to limit skew from hot ids.
    state_key = F.pmod(
        F.xxhash64(F.shiftright("event_id", _ID_BITS_PER_BLOCK)), SEARCH_KEYS
    )
    grouped = (
        events.mapInPandas(pre_aggregate, events.schema)
        .withColumn("key", state_key)
        .groupBy("key")
    )
    change_schema = ", ".join(f"{name} BIGINT" for name in [*columns, "sign"])
    changes = grouped.applyInPandasWithState(
        update_state,
        change_schema,
        "searches BINARY",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    decoded_columns = {
        "day": F.date_from_unix_date(F.nullif("day", F.lit(_NONE_YET)).cast("int")),
        "best_click_rank": F.nullif("best_click_rank", F.lit(_NO_RANK)).cast("int"),
        "has_click": F.col("has_click").cast("int"),
    }
    return with_reciprocal_rank(
        changes.where(F.col("searched") == 1)
        .withColumns(decoded_columns)
        .drop("searched", "delivery")
    )
