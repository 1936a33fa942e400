"""Test concurrency metrics for overlapping periods against a brute-force per-minute count."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from searchlens.operators.temporal import Period, compute_concurrency
from tests.support import assert_same_rows, at, get_executed_plan, make_df

PERIODS_SCHEMA = "began TIMESTAMP_NTZ, ended TIMESTAMP_NTZ, peak BIGINT"


def timestamp_at_minute(minute: int):
    """Return the timestamp `minute` minutes into a day that has a DST gap in the test session's time zone."""
    return at("03-10 00:00") + timedelta(minutes=minute)


@pytest.mark.parametrize("closed", [False, True])
def test_peaks_means_and_sums_match_brute_force(spark, either_path, closed):
    rng = random.Random(0)
    spans = [
        (start, start + rng.choice([-5, 0, 5, 30, 95]))
        for start in rng.choices(range(0, 300, 5), k=80)
    ]
    spans += [(600, 630), (630, 660), (630, 660)]
    rows = [
        (timestamp_at_minute(start), timestamp_at_minute(end), start)
        for start, end in spans
    ] + [(None, timestamp_at_minute(5), 1), (timestamp_at_minute(5), None, 1)]

    expected = []
    for bin_start in range(0, 720, 30):
        minutes = range(bin_start, bin_start + 30)
        active = [
            {
                n
                for n, (start, end) in enumerate(spans)
                if start <= minute < end + closed
            }
            for minute in minutes
        ]
        if active_in_bin := set().union(*active):
            peak = max(map(len, active))
            peak_at = timestamp_at_minute(
                bin_start + list(map(len, active)).index(peak)
            )
            mean = (
                sum(start <= minute < end for start, end in spans for minute in minutes)
                / 30
            )
            expected.append(
                (
                    timestamp_at_minute(bin_start),
                    len(active_in_bin),
                    peak,
                    peak_at,
                    mean,
                    sum(spans[n][0] for n in active_in_bin),
                )
            )

    actual = compute_concurrency(
        make_df(spark, PERIODS_SCHEMA, rows),
        Period("began", "ended", closed),
        30,
        total=F.col("peak"),
    )
    assert_same_rows(actual, expected)
    assert "NestedLoop" not in get_executed_plan(actual)


def test_zero_length_bin_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one minute"):
        compute_concurrency(
            make_df(spark, PERIODS_SCHEMA, []), Period("began", "ended"), 0
        )
