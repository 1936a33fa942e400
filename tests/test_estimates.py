"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from searchlens.operators import estimates
from searchlens.plans import log_estimates
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def read_clicked_ids(folder):
    return {
        row[0] for row in read_table_rows(folder, "click_events") if row[3] is not None
    }


def assert_reach_estimate(estimate, rows):
    users = {row[1] for row in rows if row[1] is not None}
    queries = {row[3] for row in rows if row[3] and row[3].strip(" ")}
    assert tuple(estimate) == (
        len(rows),
        pytest.approx(len(users), rel=0.03),
        pytest.approx(len(queries), rel=0.03),
    )


def test_reach_estimates_per_period_and_date_range(spark, folder, out):
    dated_searches = [row for row in read_table_rows(folder, "search_events") if row[5]]
    searches_by_period = defaultdict(list)
    for row in dated_searches:
        for period in [
            ("day", row[5].date()),
            ("week", get_week_start(row[5])),
            ("all", None),
        ]:
            searches_by_period[period].append(row)
    reach = collect_rows(log_estimates.approx_reach(spark, folder, out))
    assert Counter(row[:2] for row in reach) == Counter(searches_by_period.keys())
    for row in reach:
        assert_reach_estimate(row[2:], searches_by_period[row[:2]])

    start_date = date(2024, 3, 13)
    end_date = date(2024, 3, 29)
    in_range = [
        row for row in dated_searches if start_date <= row[5].date() <= end_date
    ]
    assert_reach_estimate(
        log_estimates.reach_between(spark, out, start_date, end_date).first(), in_range
    )


def assert_frequency_estimates(actual, exact_counts: Counter):
    n = exact_counts.total()
    assert {query for query, count in exact_counts.items() if count >= 0.002 * n} <= {
        row[0] for row in actual
    }
    for query, estimate, n_failures in actual:
        assert (
            n_failures == n
            and exact_counts[query] >= 0.001 * n
            and abs(estimate - exact_counts[query]) <= 0.001 * n
        )


def test_frequent_failures_are_within_error_bounds(spark, folder, either_path):
    clicked_ids = read_clicked_ids(folder)
    failed_queries = [
        row[3]
        for row in read_table_rows(folder, "search_events")
        if row[0] not in clicked_ids
    ]
    assert_frequency_estimates(
        collect_rows(log_estimates.approx_frequent_failures(spark, folder)),
        Counter(q for q in failed_queries if q and q.strip(" ")),
    )


def test_frequent_failures_when_cardinality_exceeds_sketch_capacity(spark):
    query_expr = "if(id % 3 = 0, 'frequent ' || int(sqrt(id % 40000)), 'rare ' || id) AS query_norm"
    searches = spark.range(0, 400_000, 1, 8).selectExpr(query_expr, "0 AS has_click")
    exact_counts = Counter(
        f"rare {n}" if n % 3 else f"frequent {math.isqrt(n % 40_000)}"
        for n in range(400_000)
    )
    assert_frequency_estimates(
        collect_rows(estimates.frequent_no_click_queries(searches)), exact_counts
    )


def test_empty_log_has_no_failures_and_zero_reach(spark, empty_dir):
    assert log_estimates.approx_frequent_failures(spark, empty_dir).isEmpty()
    assert_same_rows(
        log_estimates.approx_reach(spark, empty_dir), [("all", None, 0, 0, 0)]
    )


def test_session_quantiles_are_observed_durations_within_rank_error(spark, folder):
    clicked_ids = read_clicked_ids(folder)
    durations = defaultdict(list)
    for session in brute_force.sessionize_searches(
        set(read_table_rows(folder, "search_events"))
    ):
        if len(session) > 1:
            group = get_week_start(session[0][5]), any(
                row[0] in clicked_ids for row in session
            )
            durations[group].append((session[-1][5] - session[0][5]).total_seconds())
    actual = collect_rows(log_estimates.approx_session_quantiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(values)) for group, values in durations.items()],
    )
    for week, has_click, n, *quantiles in actual:
        values = durations[week, has_click]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            n_below = sum(value < quantile for value in values)
            n_at_most = sum(value <= quantile for value in values)
            assert n_below / n - 0.005 <= probability <= n_at_most / n + 0.005


def test_sample_contains_exactly_the_rows_of_sampled_users(spark, folder, out):
    user_counts = collect_rows(
        log_estimates.sample_whole_users(spark, folder, out, fraction=0.5)
    )
    sampled_users = {row[0] for row in user_counts}
    searches = [
        row
        for row in read_table_rows(folder, "search_events")
        if row[1] in sampled_users
    ]
    user_by_event = {row[0]: row[1] for row in searches}
    clicks = [
        row
        for row in read_table_rows(folder, "click_events")
        if row[0] in user_by_event
    ]
    assert sampled_users and None not in sampled_users
    assert_same_rows(read_table_rows(out, "search_events"), searches)
    assert_same_rows(read_table_rows(out, "click_events"), clicks)
    n_searches = Counter(row[1] for row in searches)
    n_clicks = Counter(user_by_event[row[0]] for row in clicks)
    assert_same_rows(
        user_counts,
        [(user, n_searches[user], n_clicks[user]) for user in sampled_users],
    )


def test_user_sampling_depends_only_on_id_and_seed(spark):
    def sample_user_ids(n_users, seed=0):
        users = make_df(spark, "user_id STRING", [(str(n),) for n in range(n_users)])
        return {
            int(row[0])
            for row in collect_rows(estimates.sample_users(users, seed=seed))
        }

    large_sample = sample_user_ids(10_000)
    assert len(large_sample) == pytest.approx(1_000, abs=120)
    assert (
        sample_user_ids(500)
        == {user for user in large_sample if user < 500}
        != sample_user_ids(500, seed=1)
    )
