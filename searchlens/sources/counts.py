"""Collect and report row counts for writes.

The counts are Spark observed metrics on the write itself, so they need no second scan and retried tasks are not
double-counted.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REPORT_COUNTS_SETTING = "spark.searchlens.reportCounts"

Counts = dict[str, int]


def write_with_counts(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], **conditions: Column
) -> Counts:
    """Write the rows with ``write_fn``. Return the total under the key ``rows`` and a count per named condition."""
    observation = Observation()
    metrics = [
        F.count_if(condition).alias(name)
        for name, condition in {"rows": F.lit(True), **conditions}.items()
    ]
    write_fn(rows.observe(observation, *metrics))
    return observation.get


def report_counts(
    spark: SparkSession, counts: Mapping[str, int], subject: str = ""
) -> None:
    """Log one line per count at INFO level, falling back to stderr if INFO logging is not configured.

    Set ``spark.searchlens.reportCounts`` to false to disable both outputs.
    """
    if spark.conf.get(REPORT_COUNTS_SETTING, "true").lower() == "false":
        return
    for name, count in counts.items():
        line = f"{name} {subject}".rstrip() + f": {count}"
        if log.isEnabledFor(logging.INFO) and log.hasHandlers():
            log.info(line)
        else:
            print(line, file=sys.stderr)
