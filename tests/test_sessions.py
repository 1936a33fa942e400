"""Test sessionization and session-based metrics on a log small enough to verify by hand."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlens.operators import clicks, kpis, sessions
from searchlens.operators.skew import HOT_GROUP_SETTING
from searchlens.plans import log_diagnostics
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    setting,
    write_tables,
)


def search(event_id, user, text, ts):
    return event_id, user, None, text, text, at(ts) if isinstance(ts, str) else ts


@pytest.fixture
def log(spark):
    searches = [
        search(1, "u1", "cats", "03-01 10:00"),
        search(2, "u1", "cat food", "03-01 10:30"),
        search(3, "u1", "cats", "03-01 11:00:00.000001"),
        search(4, "u2", "dogs", "03-01 23:50"),
        search(5, "u2", "dogs", "03-02 00:10"),
        search(6, "u3", "", "03-01 09:00"),
        search(7, "u3", "cats", "03-01 09:00"),
        search(8, "u3", None, "03-03 09:00"),
        search(9, None, "cats", "03-01 12:00"),
    ]
    click_data = [
        (2, "d1", 4),
        (2, "d2", 2),
        (5, "d3", 0),
        (7, None, 3),
        (9, "d1", 4),
        (99, "d1", 1),
    ]
    click_rows = [
        (event_id, None, None, doc_id, rank) for event_id, doc_id, rank in click_data
    ]
    return make_df(spark, "search_events", searches), make_df(
        spark, "click_events", click_rows
    )


def test_session_spans_midnight_and_splits_only_when_gap_is_exceeded(log):
    session_ids = sessions.sessionize(log[0]).orderBy("event_id").select("session_id")
    assert [row[0] for row in collect_rows(session_ids)] == [
        "u1:1",
        "u1:1",
        "u1:2",
        "u2:1",
        "u2:1",
        "u3:1",
        "u3:1",
        "u3:2",
        None,
    ]


def test_rank_zero_counts_as_one_and_click_requires_doc_id(log):
    features = clicks.click_features(*log).filter("best_click_rank IS NOT NULL")
    assert_same_rows(
        features, [(2, 2, 1, 0.5), (5, 0, 1, 1.0), (7, 3, 0, None), (9, 4, 1, 0.25)]
    )


def test_distinct_query_count_includes_empty_strings_and_excludes_nulls(log):
    expected = [
        ("u1:1", 2, 2, 0, 1),
        ("u1:2", 1, 1, 1, 0),
        ("u2:1", 2, 1, 0, 0),
        ("u3:1", 2, 2, 1, 1),
        ("u3:2", 1, 0, 1, 0),
    ]
    assert_same_rows(sessions.session_metrics(*log).drop("session_start"), expected)


def test_daily_kpis_have_null_rates_without_session_starts_and_omit_days_with_only_blank_queries(
    log,
):
    expected = [
        (date(2024, 3, 1), 6, 1 / 3, 0.375, 0.5, 0.5),
        (date(2024, 3, 2), 1, 1.0, 1.0, None, None),
    ]
    assert_same_rows(kpis.daily_kpis(clicks.with_clicks(*log)), expected)


def test_only_first_null_timestamp_search_stays_in_last_timestamped_session(spark):
    rows = [search(1, "kept", "cats", "03-01 10:00"), search(2, "kept", "dogs", None)]
    rows += [
        search(3, "cut", "cats", "03-02 10:00"),
        search(4, "cut", "cats", None),
        search(5, "cut", "dogs", None),
    ]
    click_events = make_df(
        spark, "click_events", [(event_id, None, None, "d", 1) for event_id in (2, 5)]
    )
    report = kpis.daily_kpis(
        clicks.with_clicks(make_df(spark, "search_events", rows), click_events)
    )
    expected = [
        (date(2024, 3, 1), 0.0, 1.0),
        (date(2024, 3, 2), 1.0, 0.0),
        (None, None, None),
    ]
    assert_same_rows(
        report.select("day", "no_click_rate", "possible_reformulation_rate"), expected
    )


def test_unclicked_searches_lower_ctr_but_not_mrr(log):
    per_query = kpis.per_query_metrics(clicks.with_clicks(*log), min_count=2)
    assert_same_rows(per_query, [("cats", 4, 0.25, 0.25), ("dogs", 2, 0.5, 1.0)])
    assert_same_rows(kpis.top_bad_queries(per_query, 1), [(1, "cats", 4, 0.25, 0.25)])


@pytest.mark.parametrize("gap_minutes", [7, 2_000])
def test_single_pass_daily_kpis_match_joined_kpis_when_gap_does_not_divide_day(
    spark, awkward, gap_minutes
):
    searches, click_events = (
        make_df(spark, name, awkward[name])
        for name in ("search_events", "click_events")
    )
    scored = clicks.with_clicks(searches, click_events)
    session_kpis = kpis.daily_session_kpis(
        sessions.session_metrics(searches, click_events, gap_minutes)
    )
    assert_same_rows(
        kpis.daily_kpis(scored, gap_minutes),
        kpis.daily_query_kpis(scored).join(session_kpis, "day", "left"),
    )


TIMES = st.none() | st.builds(
    lambda steps, micros: at("03-09 23:00")
    + timedelta(minutes=15 * steps, microseconds=micros),
    st.integers(0, 16),
    st.integers(-1, 1),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), TIMES, st.integers(1, 3)),
        min_size=12,
        max_size=30,
    )
)
def test_hot_key_and_default_paths_assign_same_consecutive_session_numbers(
    spark, events
):
    rows = [
        search(i, user, "q", ts)
        for i, (user, ts, n_copies) in enumerate(events)
        for _ in range(n_copies)
    ]
    baseline = collect_rows(sessions.sessionize(make_df(spark, "search_events", rows)))
    with setting(spark, {HOT_GROUP_SETTING: "2"}):
        assert_same_rows(
            sessions.sessionize(make_df(spark, "search_events", rows[::-1])), baseline
        )
    for user in ("a", "b", None):
        session_numbers = {int(row[6]) for row in baseline if row[1] == user}
        assert session_numbers == set(range(1, len(session_numbers) + 1))


def test_rejects_gap_below_one_minute(log):
    with pytest.raises(ValueError, match="at least one minute"):
        sessions.session_spans(log[0], gap_minutes=0)


def test_intents_are_connected_components_of_queries_sharing_words(
    spark, awkward, tmp_path, either_path
):
    chain = [
        search(i, "chain", f"w{i * 7 % 20} W{i * 7 % 20 + 1}", "03-01 10:00")
        for i in range(20)
    ]
    searches = awkward["search_events"] + chain
    expected = []
    for rows in brute_force.sessionize_searches(searches):
        query_words = {
            row[3]: set(row[3].lower().split(" ")) - {""}
            for row in rows
            if row[3] and row[3].strip(" ")
        }
        sizes = [
            len(component)
            for component in brute_force.find_connected_components(query_words)
        ]
        if len(query_words) > 1:
            expected.append(
                (
                    rows[0][1],
                    rows[0][5],
                    len(query_words),
                    len(sizes),
                    max(sizes),
                    max(sizes) > 1,
                )
            )
    assert ("chain", at("03-01 10:00"), 20, 1, 20, True) in expected
    assert_same_rows(
        log_diagnostics.session_intents(
            spark, write_tables(tmp_path, search_events=searches)
        ),
        expected,
    )
