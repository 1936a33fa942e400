"""Track the latest answer per run and claim in Spark's keyed state.

A built-in aggregate could keep the latest answer, but would not emit the one it replaces. Downstream totals need the
previous answer in order to retract its contribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from searchlens.operators.judging import STATUS_OK, RUN_CLAIM_KEYS

_STATE_SCHEMA = "reply_id BIGINT, response STRING"
_CHANGE_SCHEMA = f"model STRING, prompt_v STRING, query_id STRING, {_STATE_SCHEMA}, withdrawn BOOLEAN"


def track_answer_changes(replies: DataFrame) -> DataFrame:
    """Return a change stream of each claim's latest answer, with a retraction (``withdrawn``) of the one it replaces.

    The latest answer is the one with the highest ``reply_id``, regardless of arrival order. Failed calls, duplicates
    and stale answers emit no rows. State never expires, so replies can be arbitrarily late.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Deduplicate before the shuffle to limit skew from hot claims, as keyed state has no partial aggregation."""
        for batch in batches:
            yield batch.sort_values("reply_id").drop_duplicates(
                RUN_CLAIM_KEYS, keep="last"
            )

    def update_state(
        claim_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming = (
            answer
            for batch in batches
            for answer in zip(batch["reply_id"].tolist(), batch["response"])
        )
        latest = max(incoming, key=lambda answer: answer[0])
        previous = state.getOption
        if previous is None or latest[0] > previous[0]:
            state.update(latest)
            changes = [
                (*claim_key, *latest, False),
                *([(*claim_key, *previous, True)] if previous else []),
            ]
            yield pd.DataFrame(
                changes, columns=[*RUN_CLAIM_KEYS, "reply_id", "response", "withdrawn"]
            )

    answers = replies.where(F.col("status") == STATUS_OK).select(
        *RUN_CLAIM_KEYS, "reply_id", "response"
    )
    by_claim = answers.mapInPandas(deduplicate_batches, answers.schema).groupBy(
        *RUN_CLAIM_KEYS
    )
    return by_claim.applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
