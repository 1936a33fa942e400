from datetime import datetime, timedelta

import pytest

from searchlens.functions.clock import from_microseconds, to_microseconds
from tests.support import assert_same_rows, at, make_df, setting


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_microseconds_are_time_zone_independent_and_round_trip(spark, zone):
    dst_edge_cases = [
        "03-10 01:59:59.999999",
        "03-10 02:30",
        "03-10 03:00",
        "03-10 03:30",
        "11-03 01:30",
    ]
    timestamps = [
        *map(at, dst_edge_cases),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1, 0, 0, 0, 1),
    ]
    with setting(spark, {"spark.sql.session.timeZone": zone}):
        micros = make_df(spark, "ts TIMESTAMP_NTZ", zip([*timestamps, None])).select(
            to_microseconds("ts").alias("n")
        )
        expected = [
            ((ts - datetime(1970, 1, 1)) // timedelta(microseconds=1), ts)
            for ts in timestamps
        ]
        assert_same_rows(
            micros.select("n", from_microseconds("n")), [*expected, (None, None)]
        )
