"""Boundary tests for the log diagnostics, using small logs with hand-computed expected values."""

from datetime import date

import pytest

from searchlens.plans import log_diagnostics
from tests.support import (
    assert_same_rows,
    at,
    read_report_rows,
    read_table_rows,
    write_tables,
)

TOP_RANK_CLICK = [("page", 1)]


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def search(query="q", time="03-01 10:00", clicks=(), user="u"):
    return user, query, time, clicks


def searches(query, time, n_clicked, n_total):
    return [
        search(query, time, TOP_RANK_CLICK if n < n_clicked else ())
        for n in range(n_total)
    ]


@pytest.fixture
def log(tmp_path):
    """Return a function that writes searches (IDs from 0), their clicks and any extra tables, and returns the path."""

    def write_log(rows, extra_clicks=(), **tables):
        events = [
            (n, user, None, query, query, time and at(time))
            for n, (user, query, time, _) in enumerate(rows)
        ]
        clicks = [
            (n, user, None, *click)
            for n, (user, *_, row_clicks) in enumerate(rows)
            for click in row_clicks
        ]
        return write_tables(
            tmp_path,
            search_events=events,
            click_events=[*clicks, *extra_clicks],
            **tables,
        )

    return write_log


def test_anomalous_days_with_zero_median_absolute_deviation_in_one_metric(spark, log):
    clicked_by_day = enumerate([8, 9, 7, 8, 1], 1)
    folder = log(
        [
            row
            for n, n_clicked in clicked_by_day
            for row in searches("q", f"03-0{n} 10:00", n_clicked, 10)
        ]
    )
    z_scores = [(0.8, 0.0), (0.9, 0.6745), (0.7, -0.6745), (0.8, 0.0), (0.1, -4.7215)]
    expected = [
        (day(n), ctr, 1.0, z, None, n == 5) for n, (ctr, z) in enumerate(z_scores, 1)
    ]
    assert_same_rows(log_diagnostics.anomalous_days(spark, folder), expected)


def test_diagnose_bad_days_identifies_each_root_cause(spark, log, out):
    rows = []
    for n, n_clicked in enumerate([16, 17, 18] * 3, 1):
        rows += searches("good", f"03-0{n} 10:00", n_clicked, 18) + searches(
            "poor", f"03-0{n} 10:00", 0, 2
        )
    rows += searches("good", "03-11 10:00", 0, 10)
    rows += searches("good", "03-12 10:00", 1, 9) + [
        search("good", "03-12 11:59", [(None, 1), (None, 0)])
    ]
    rows += searches("good", "03-13 10:00", 1, 1) + searches(
        "poor", "03-13 10:00", 0, 8
    )
    rows += searches("new", "03-13 10:00", 0, 1)
    rows += searches("good", "03-14 10:00", 1, 10)
    baseline_ctr = 17 / 18
    expected = [
        (day(11), 10, -0.85, -baseline_ctr, baseline_ctr - 0.85, None, 0.0, "logging"),
        (
            day(12),
            10,
            -0.75,
            0.1 - baseline_ctr,
            baseline_ctr - 0.85,
            0.5,
            0.0,
            "logging",
        ),
        (day(13), 10, -0.75, 1 / 180, -0.75 - 1 / 180, 0.0, 0.0, "query_mix"),
        (
            day(14),
            10,
            -0.75,
            0.1 - baseline_ctr,
            baseline_ctr - 0.85,
            0.0,
            0.0,
            "behaviour",
        ),
    ]
    assert_same_rows(log_diagnostics.diagnose_bad_days(spark, log(rows), out), expected)
    assert [row["day"] for row in read_report_rows(out, "bad_days")] == [
        str(row[0]) for row in expected
    ]
    assert sorted(read_table_rows(out, "bad_hours"))[1:3] == [
        (at("03-12 10:00"), 9, 1, 0),
        (at("03-12 11:00"), 1, 2, 2),
    ]


def test_spelling_fixes_cover_every_single_edit_type_and_position(spark, log):
    text = "a😀 quick\nbrown fox jumps"
    typos = {
        text[:n] + "X" + text[n + skipped :]
        for n in range(len(text) + 1)
        for skipped in (0, 1)
    }
    typos |= {text[:n] + text[n + 1 :] for n in range(len(text))}
    typos |= {
        text[:n] + text[n + 1] + text[n] + text[n + 2 :] for n in range(len(text) - 1)
    }
    multi_edit_typos = [
        "XX" + text[2:],
        text[2:],
        text + "XX",
        text[2] + text[1] + text[0] + text[3:],
        text.upper(),
    ]
    counts = {
        text: (10, 20),
        "cat": (20, 20),
        "cut": (20, 20),
        "cot": (1, 2),
        "dog": (19, 19),
        "dig": (0, 1),
    }
    counts |= {"b": (20, 40), "c": (1, 2), "bb": (0, 1)} | dict.fromkeys(
        [*typos, *multi_edit_typos], (0, 1)
    )
    folder = log(
        [
            row
            for query, (n_clicked, n) in counts.items()
            for row in searches(query, None, n_clicked, n)
        ]
    )
    expected = [(typo, 1, 0.0, text, 20, 0.5, 0.5) for typo in typos]
    expected += [
        ("cot", 2, 0.5, "cat", 20, 1.0, 1.0),
        ("bb", 1, 0.0, "b", 40, 0.5, 0.5),
    ]
    assert_same_rows(log_diagnostics.suggest_spelling_fixes(spark, folder), expected)


def test_click_rank_profile_at_bucket_boundaries(spark, log):
    rows = [
        search(clicks=[("page", rank)]) for rank in (1, 2, 3, 4, 10, 11, 0, None)
    ] + [search(clicks=[(None, 1)])]
    expected = [(day(1), 8, 0.125, 0.25, 0.25, 0.125, 0.25)]
    assert_same_rows(log_diagnostics.click_rank_profile(spark, log(rows)), expected)


def test_hourly_click_volume_baseline_uses_only_other_dates(spark, log):
    rows = [
        search(time="03-01 10:00", clicks=TOP_RANK_CLICK * 3),
        search("", "03-01 10:59:59"),
        search(time="03-01 11:00"),
    ]
    rows += [
        search(time="03-02 10:30", clicks=[(None, None)]),
        search(time=None, clicks=TOP_RANK_CLICK),
    ]
    expected = [
        (at("03-01 10:00"), 2, 3, 1.5, 1.0),
        (at("03-01 11:00"), 1, 0, 0.0, None),
    ]
    assert_same_rows(
        log_diagnostics.hourly_click_volume(spark, log(rows)),
        [*expected, (at("03-02 10:00"), 1, 1, 1.0, 1.5)],
    )


def test_malformed_click_audit_counts_each_error_type(spark, log):
    rows = [
        search(
            clicks=[
                *TOP_RANK_CLICK,
                *TOP_RANK_CLICK,
                ("", 0),
                (None, None),
                ("page", -1),
            ]
        )
    ]
    folder = log(
        rows, extra_clicks=[(0, None, None, "page", 1), (99, "u", None, "page", 1)]
    )
    expected = [(day(1), 6, 0, 2, 1, 2, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0)]
    assert_same_rows(log_diagnostics.malformed_click_audit(spark, folder), expected)


def test_query_mix_shift_requires_previous_calendar_day(spark, log):
    queries_by_day = {1: "aaab", 2: "abbc", 4: "a"}
    folder = log(
        [
            search(query, f"03-0{n} 10:00")
            for n, queries in queries_by_day.items()
            for query in queries
        ]
    )
    expected = [
        (day(1), 4, 1.0, None, None),
        (day(2), 4, 0.25, 0.5, "b"),
        (day(4), 1, 0.0, None, None),
    ]
    assert_same_rows(log_diagnostics.query_mix_shift(spark, folder), expected)


def test_user_with_exactly_one_percent_of_searches_is_not_heavy(spark, log):
    rows = [
        search(user="exact", clicks=TOP_RANK_CLICK),
        search(user="heavy", clicks=TOP_RANK_CLICK),
        search(user="heavy"),
    ]
    folder = log(rows + [search(user=None)] * 97)
    assert_same_rows(
        log_diagnostics.heavy_user_impact(spark, folder),
        [(day(1), 100, 0.02, 0.02, 1 / 98, 0.75)],
    )


def test_kpis_by_query_class_and_ctr_change_attribution(spark, log):
    rows = searches("a.example", "03-01 10:00", 2, 2) + [
        search("cats", clicks=[("page", 4)]),
        search("cats"),
    ]
    labels = [
        ("cats", "pets", "train"),
        ("cats", "animals", "test"),
        ("a.example", "pets", "train"),
    ]
    folder = log(rows + searches("cats", "03-02 10:00", 0, 2), query_labels=labels)
    expected_kpis = [
        (day(1), "url", 2, 0.5, 1.0, 1.0),
        (day(1), "animals", 2, 0.5, 0.5, 0.25),
    ]
    assert_same_rows(
        log_diagnostics.kpis_by_query_class(spark, folder),
        [*expected_kpis, (day(2), "animals", 2, 1.0, 0.0, None)],
    )
    expected_effects = [
        (day(1), "url", 0.5, 1.0, 1 / 12, 0.0),
        (day(1), "animals", 0.5, 0.5, 1 / 24, 0.125),
        (day(2), "url", 0.0, None, -1 / 6, 0.0),
        (day(2), "animals", 1.0, 0.0, -1 / 12, -0.25),
    ]
    assert_same_rows(
        log_diagnostics.ctr_change_attribution(spark, folder), expected_effects
    )


def test_lost_click_impact_includes_only_queries_strictly_below_overall_ctr(spark, log):
    counts = {
        "none": (0, 20),
        "few": (5, 20),
        "average": (10, 20),
        "rare": (0, 19),
        "best": (49, 49),
    }
    folder = log(
        [
            row
            for query, (n_clicked, n) in counts.items()
            for row in searches(query, None, n_clicked, n)
        ]
    )
    expected = [("none", 20, 0, 1, 10.0, 2 / 3), ("few", 20, 5, 0, 5.0, 1 / 3)]
    assert_same_rows(log_diagnostics.lost_click_impact(spark, folder), expected)


def test_ctr_at_exactly_half_of_baseline_is_not_flagged_as_drop(spark, log):
    cases = {
        "half": ("04-01", 2, 5),
        "less": ("04-07", 1, 5),
        "thin": ("04-01", 0, 4),
        "too late": ("04-08", 0, 5),
    }
    rows = []
    for query, (search_date, n_clicked, n) in cases.items():
        rows += searches(query, "03-04 00:00", 16, 20) + searches(
            query, f"{search_date} 10:00", n_clicked, n
        )
    assert_same_rows(
        log_diagnostics.query_ctr_drops(spark, log(rows)),
        [("less", date(2024, 4, 1), 5, 0.2, 20, 0.8)],
    )


def test_most_clicked_page_is_low_ranked_only_beyond_rank_two(spark, log):
    rows = [search("buried", clicks=[("deep", 4), ("deep", 9)])] * 10 + [
        search("buried", clicks=TOP_RANK_CLICK)
    ] * 9
    rows += [search("second", clicks=[("deep", 2)])] * 10 + [
        search("seldom", clicks=[("deep", 4)])
    ] * 9
    rows += [search("served", clicks=[("deep", 4)])] * 10 + [
        search("served", clicks=TOP_RANK_CLICK)
    ] * 11
    assert_same_rows(
        log_diagnostics.buried_results(spark, log(rows)),
        [("buried", "deep", 10, 4.0, 7.5)],
    )


def test_reformulation_follows_unclicked_search_within_session_gap(spark, log):
    def make_pair(user, time, first_clicks=(), second_clicks=()):
        return [
            search("a", "03-01 10:00", first_clicks, user),
            search("b", f"03-01 {time}", second_clicks, user),
        ]

    rows = make_pair("1", "10:30", second_clicks=TOP_RANK_CLICK) + make_pair(
        "2", "10:00"
    )
    rows += (
        make_pair("3", "10:30:00.000001")
        + make_pair("4", "10:01", TOP_RANK_CLICK)
        + make_pair(None, "10:01")
    )
    assert_same_rows(
        log_diagnostics.reformulation_pairs(spark, log(rows)), [("a", "b", 2, 2, 0.5)]
    )


def test_session_length_distribution_and_ctr_abandonment_correlation(spark, log):
    rows = [search("a", "03-01 10:00"), search("b", "03-01 10:01:30", TOP_RANK_CLICK)]
    folder = log(
        [
            *rows,
            search(time="03-02 10:00"),
            search(time="03-03 10:00", clicks=TOP_RANK_CLICK),
        ]
    )
    expected_lengths = [(1, 2, 2 / 3, 0.5, 0.0, 0.0), (2, 1, 1 / 3, 0.0, 1.0, 90.0)]
    assert_same_rows(
        log_diagnostics.session_length_distribution(spark, folder), expected_lengths
    )
    assert_same_rows(
        log_diagnostics.ctr_no_click_correlation(spark, folder),
        [(3, -(3**0.5) / 2, 2 / 3)],
    )
