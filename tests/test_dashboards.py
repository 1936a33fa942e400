from datetime import date

from searchlens.operators.query_classes import kpi_rollup
from searchlens.plans import dashboards, dashboards_sql, evaluation
from searchlens.sources.tables import Folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_executed_plan,
    read_report_rows,
    write_tables,
)


def test_rollup_counts_distinct_users_and_separates_null_dates_from_subtotals(
    spark, tmp_path, out
):
    searches = [
        ("u", "cats", at("03-10")),
        ("u", "a.org", at("03-09")),
        (None, "cats", None),
        ("v", " ", at("03-10")),
    ]
    source_dir = write_tables(
        tmp_path,
        search_events=[
            (n, user, None, text, text, ts)
            for n, (user, text, ts) in enumerate(searches)
        ],
        click_events=[(0, "u", None, "page", 4)],
        query_labels=[("cats", "entity", "train")],
    )
    rollup = dashboards.dashboard_kpi_rollup(spark, source_dir, out)
    expected = [
        ("day", date(2024, 3, 9), 1, 1, 0.0, None),
        ("day", date(2024, 3, 10), 1, 1, 1.0, 0.25),
        ("day", None, 1, 0, 0.0, None),
        ("week", date(2024, 3, 4), 2, 1, 0.5, 0.25),
        ("week", None, 1, 0, 0.0, None),
        ("all", None, 3, 1, 1 / 3, 0.25),
    ]
    assert_same_rows(rollup.filter("query_class IS NULL").drop("query_class"), expected)
    exported = read_report_rows(out, "kpi_rollup")
    assert len(exported) == 14 and [row["query_class"] for row in exported[:3]] == [
        "entity",
        "url",
        "",
    ]


def test_rollup_plan_has_one_scan_per_table_and_one_expand(spark, sample_dir):
    rollup = kpi_rollup(
        *Folder(spark, sample_dir).read_all(
            "search_events", "click_events", "query_labels"
        )
    )
    plan = get_executed_plan(rollup)
    assert (
        plan.count("FileScan") == 3
        and plan.count("Expand") == 1
        and "Union" not in plan
    )


def test_views_support_custom_sql_and_are_replaced_on_republish(
    spark, awkward, awkward_dir, sample_dir
):
    dashboards.publish_evaluation_views(spark, sample_dir)
    query = "SELECT * EXCEPT (source) FROM eval_summary WHERE source = 'dense'"
    summary = dashboards.publish_evaluation_views(spark, awkward_dir, sql=query)
    assert_same_rows(summary, evaluation.eval_summary(spark, awkward_dir, "dense"))
    assert_matches_sql(
        spark.sql("SELECT * FROM eval_base"), awkward_dir, dashboards_sql.EVAL_BASE
    )
    assert_same_rows(
        spark.sql("SELECT * FROM relevant"),
        [row[:2] for row in awkward["qrels"] if row[2] > 0],
    )
