"""Track pending and completed changes so that a restart neither loses nor reapplies one."""

from __future__ import annotations

import hashlib
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.sources.files import Location


class Journal:
    """A write-ahead log with one small JSON entry per change, moved from ``open`` to ``finished`` once applied.

    Finished entries are never listed, so a long history adds no overhead.
    """

    def __init__(self, folder: Location):
        self._open = folder / "open"
        self._finished = folder / "finished"

    def begin(self, key: str, **details: Any) -> None:
        (self._open / f"{key}.json").create_json(details)

    def details(self, key: str) -> dict[str, Any]:
        return (
            (self._finished if self.is_finished(key) else self._open) / f"{key}.json"
        ).read_json()

    def finish(self, key: str) -> None:
        (self._open / f"{key}.json").move_to(self._finished / f"{key}.json")

    def is_finished(self, key: str) -> bool:
        return (self._finished / f"{key}.json").exists()

    def unfinished(self) -> str | None:
        """Return the key of the pending change, if any. Callers resolve it first, so there is at most one."""
        open_keys = (
            name.removesuffix(".json")
            for name in self._open.child_names()
            if name.endswith(".json")
        )
        return next((key for key in open_keys if not self.is_finished(key)), None)


def delivery_key(df: DataFrame, delivery_id: str | None = None) -> str:
    """Return a delivery's journal key: its URL-encoded ID if given, otherwise an order-independent hash of its rows."""
    if delivery_id:
        return f"id-{quote(delivery_id, safe='')}"
    serialized_row = F.struct(*df.columns).cast("string")
    fingerprint = df.agg(
        F.count("*"), F.sum(F.xxhash64(serialized_row).cast("decimal(28, 0)"))
    ).first()
    return hashlib.sha256(" ".join(map(str, fingerprint)).encode()).hexdigest()[:32]
