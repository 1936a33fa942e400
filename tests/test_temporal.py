"""Tests for as-of and overlap joins (against brute-force references) and the user journey jobs."""

import random
from datetime import datetime, timedelta

import pytest

from searchlens.functions.clock import minutes_interval
from searchlens.operators.journeys import resolve_rewrite_destinations
from searchlens.operators.temporal import (
    Period,
    _explode_to_bins,
    asof_join,
    overlap_join,
)
from searchlens.plans import journeys, journeys_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_executed_plan,
    make_df,
    read_report_rows,
    setting,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)

START = at("03-10 00:00")
EVENTS_SCHEMA = "id INT, key STRING, ts TIMESTAMP_NTZ"


@pytest.mark.parametrize(
    ("forward", "allow_equal", "tolerance"),
    [(False, True, None), (True, False, None), (True, True, 3)],
)
def test_asof_join_matches_brute_force(
    spark, either_path, forward, allow_equal, tolerance
):
    rng = random.Random(0)
    times = [None, *(START + timedelta(minutes=n) for n in range(200))]
    left, right = (
        [
            (
                n,
                rng.choice(["hot", "hot", "hot", None, f"k{n % 30}"]),
                rng.choice(times),
            )
            for n in range(count)
        ]
        for count in (400, 60)
    )
    left, right = left + left[:5], right + [(999, *row[1:]) for row in right[:9]]

    def find_nearest_id(key, ts):
        candidates = [row for row in right if key and ts and row[1] == key and row[2]]
        gaps = [
            ((row[2] - ts) / timedelta(minutes=1 if forward else -1), -row[0])
            for row in candidates
        ]
        gaps = [
            gap
            for gap in gaps
            if (0 if allow_equal else 1) <= gap[0] <= (tolerance or 999)
        ]
        return -min(gaps)[1] if gaps else None

    input_dfs = make_df(spark, EVENTS_SCHEMA, left), make_df(
        spark, EVENTS_SCHEMA, right
    )
    joined_df = asof_join(
        *input_dfs,
        ["key"],
        ["ts"],
        "near",
        forward,
        allow_equal,
        tolerance and minutes_interval(tolerance),
    )
    assert_same_rows(
        joined_df.select("id", "key", "ts", "near.id"),
        [(*row, find_nearest_id(*row[1:])) for row in left],
    )


def generate_periods(rng: random.Random, count: int) -> list[tuple]:
    """Generate periods from zero length to ten thousand years, including shared, reversed and null bounds."""
    durations = [
        timedelta(minutes=n)
        for n in (-5, 0, 0, 1e-6, 1, 7, 8, 30, 60, 64, 600, 5_000, 400_000)
    ]
    starts = [
        START + timedelta(minutes=30 * rng.randrange(-200, 200)) for _ in range(count)
    ]
    bounds = [(start, start + rng.choice(durations)) for start in starts]
    bounds += [
        (datetime(1, 1, 2), datetime(9999, 12, 30)),
        (datetime(1969, 12, 31), START),
    ]
    bounds += [(None, START), (START, None)]
    return [(n, rng.choice("ab"), *pair) for n, pair in enumerate(bounds)]


@pytest.mark.parametrize(
    ("left_closed", "right_closed", "by"), [(True, False, []), (False, True, ["key"])]
)
def test_overlap_join_matches_brute_force_without_nested_loop_join(
    spark, either_path, left_closed, right_closed, by
):
    rng = random.Random(1)
    left = generate_periods(rng, 150)
    right = generate_periods(rng, 120)

    def is_within_end_bound(row, closed, ts):
        return ts <= row[3] if closed else ts < row[3]

    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if None not in a + b and (a[1] == b[1] or not by)
        if is_within_end_bound(a, left_closed, max(a[2], b[2]))
        and is_within_end_bound(b, right_closed, max(a[2], b[2]))
    ]
    left_df = make_df(
        spark, "a INT, key STRING, since TIMESTAMP_NTZ, till TIMESTAMP_NTZ", left
    )
    right_df = make_df(
        spark,
        f"b INT, {'key' if by else 'other'} STRING, opens TIMESTAMP_NTZ, shuts TIMESTAMP_NTZ",
        right,
    )
    joined_df = overlap_join(
        left_df,
        Period("since", "till", left_closed),
        right_df,
        Period("opens", "shuts", right_closed),
        by,
    )
    assert_same_rows(joined_df.select("a", "b"), expected)
    plan = get_executed_plan(joined_df.select("a", "b"))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_very_long_period_explodes_to_few_bins(spark):
    df = make_df(
        spark,
        "since TIMESTAMP_NTZ, till TIMESTAMP_NTZ",
        [(datetime(1, 1, 2), datetime(9999, 12, 30))],
    )
    assert (
        _explode_to_bins(df, Period("since", "till"), [0, 1, 2], is_left=True).count()
        <= 9
    )


def write_search_tables(folder, searches) -> str:
    """Write search and click tables from (user, minutes after START, query, clicked) tuples, with sequential event IDs."""
    rows = [
        (n, user, None, q, q, START + timedelta(minutes=t))
        for n, (user, t, q, _) in enumerate(searches)
    ]
    clicks = [
        (n, None, None, "page", 1) for n, search in enumerate(searches) if search[3]
    ]
    return write_tables(folder, search_events=rows + rows[:3], click_events=clicks)


def test_detects_multi_hour_outages_and_overlapping_sessions(spark, tmp_path, out):
    def is_healthy(minute):
        return minute // 60 not in (2, 3, 4, 6, 23, 24, 30)

    searches = [
        ("gateway", minute, "q", is_healthy(minute)) for minute in range(0, 28 * 60, 10)
    ]
    searches += [(None, minute, None, False) for minute in range(30 * 60, 30 * 60 + 5)]
    searches += [
        ("before", 119.99, "", False),
        ("edge", 100, "q", True),
        ("edge", 120, "q", False),
    ]
    searches += [
        ("after", 300, "q", False),
        ("inside", 370, "q", False),
        ("alone", 24 * 60 + 5, "q", False),
    ]
    source = write_search_tables(tmp_path, searches)
    impact_df = journeys.outage_session_impact(spark, source, out)
    assert_matches_sql(impact_df, source, journeys_sql.OUTAGE_SESSION_IMPACT)
    expected_counts = [
        ("gateway", 18),
        ("gateway", 6),
        ("gateway", 12),
        ("edge", 1),
        ("inside", 1),
        ("alone", 1),
    ]
    assert_same_rows(impact_df.select("user_id", "n_inside"), expected_counts)
    hours = [
        (row["outage_start"][11:13], row["outage_end"][11:13])
        for row in read_report_rows(out, "outage_periods")
    ]
    assert hours == [("02", "05"), ("06", "07"), ("23", "01"), ("06", "07")]
    assert_same_rows(
        read_table_rows(out, "no_click_rates"),
        run_duckdb_query(source, journeys_sql.NO_CLICK_RATES)[1],
    )


def test_sample_log_outages_match_reference_sql(spark, sample_dir, out):
    impact_df = journeys.outage_session_impact(spark, sample_dir, out)
    assert_matches_sql(impact_df, sample_dir, journeys_sql.OUTAGE_SESSION_IMPACT)
    periods = run_duckdb_query(sample_dir, journeys_sql.OUTAGE_PERIODS)[1]
    assert periods and sorted(
        row[:2] for row in read_table_rows(out, "outage_periods")
    ) == sorted(periods)


def test_long_reformulation_chain_is_not_truncated(spark, tmp_path, either_path):
    queries = [f"try {n % 1_500}" for n in range(3_000)]
    searches = [("u", n // 2, query, n == 2_999) for n, query in enumerate(queries)]
    searches += [
        ("u", 1_500, "a", False),
        ("u", 1_530, " ", False),
        ("u", 1_530.5, "b", False),
    ]
    source = write_search_tables(tmp_path, [*searches, ("u", 9_000, "a", True)])
    long_chain = (0, 2_999, 3_000, 1_500, 89_940.0, " > ".join(queries))
    abandoned_chain = (3_000, 3_002, 3, 2, 1_830.0, "a > b")
    assert_same_rows(
        journeys.reformulation_chains(spark, source),
        [("u", *long_chain, True), ("u", *abandoned_chain, False)],
    )
    next_click_df = (
        journeys.time_to_next_click(spark, source)
        .filter("event_id IN (0, 2998, 3000)")
        .drop("user_id", "ts")
    )
    expected = [
        (0, 2_999, 89_940.0, True, False),
        (2_998, 2_999, 0.0, True, False),
        (3_000, 3_003, 45e4, False, True),
    ]
    assert_same_rows(next_click_df, expected)


def test_rewrite_resolution_ignores_session_recursion_limits_and_stops_at_cycles(spark):
    pairs = [(str(n), str(n + 1), 9 - n, 0.1) for n in range(5)] + [
        ("5", "good", 8, 0.5),
        ("good", "on", 2, 0.0),
    ]
    pairs += [
        ("0", "rarer", 2, 1.0),
        ("x", "y", 3, 0.0),
        ("x", "z", 3, 1.0),
        ("y", "x", 2, 0.0),
    ]
    pairs = make_df(
        spark,
        "from_query STRING, to_query STRING, n_rewrites BIGINT, success_rate DOUBLE",
        pairs,
    )
    with setting(
        spark,
        {
            "spark.sql.cteRecursionLevelLimit": "2",
            "spark.sql.cteRecursionRowLimit": "3",
        },
    ):
        destinations = {
            row.query_norm: tuple(row)[1:]
            for row in resolve_rewrite_destinations(pairs).collect()
        }
    assert len(destinations) == 9
    assert destinations["0"] == (
        "good",
        6,
        "0 > 1 > 2 > 3 > 4 > 5 > good",
        5,
        0.5,
        True,
    )
    assert destinations["x"] == ("y", 1, "x > y", 3, 0.0, False)


def test_repeat_search_is_attributed_to_page_last_clicked_by_same_user(spark, tmp_path):
    user_queries = [("u", "bank")] * 6 + [("v", "bank"), ("u", "other"), (None, "bank")]
    searches = [
        (n, user, None, query, query, at(f"03-0{n}"))
        for n, (user, query) in enumerate(user_queries, 1)
    ]
    clicked_pages = [
        (2, "a", None),
        (2, "old", 1),
        (2, "z", 1),
        (3, None, 1),
        (5, "new", 4),
    ]
    clicks = [(n, "u", None, page, rank) for n, page, rank in clicked_pages]
    source = write_tables(tmp_path, search_events=searches * 2, click_events=clicks)
    expected = [
        ("bank", "old", 3, 2, 1, 2 / 3, at("03-04")),
        ("bank", "new", 1, 1, 1, 1.0, at("03-06")),
    ]
    assert_same_rows(journeys.lost_results(spark, source), expected)
