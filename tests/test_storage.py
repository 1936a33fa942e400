import logging
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from searchlens.plans import (
    collection,
    housekeeping,
    log_estimates,
    log_loading,
    pooling,
)
from searchlens.sources import formats, scratch
from searchlens.sources.files import Location
from searchlens.sources.tables import Folder, Table
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    make_df,
    read_report_rows,
    collect_rows,
    stopping,
    write_parquet_file,
    write_tables,
)

# Synthetic strings that a naive CSV writer would corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "old\r\nlines",
    "cr\ronly",
    "back\\",
    '\\"',
    "#1",
    "é😀",
]

WEEK_1_SESSION = ("u1", at("03-04 10:00"), at("03-04 10:05"), 2)
WEEK_2_SESSION = ("u1", at("03-11 10:00"), at("03-11 10:05"), 3)
WEEK_3_SESSION = ("u2", at("03-18 10:00"), at("03-18 10:05"), 4)


@pytest.fixture
def table(spark, out) -> Table:
    return Folder(spark, out).maintained(
        "sessions",
        lambda: make_df(
            spark, "sessions", [WEEK_1_SESSION, WEEK_2_SESSION, WEEK_3_SESSION]
        ),
    )


def reopen_sessions_table(spark, out) -> Table:
    return Folder(spark, out).maintained(
        "sessions", lambda: pytest.fail("the table was filled a second time")
    )


def test_csv_export_preserves_characters_and_row_order_across_files(
    spark, out, hot_groups
):
    df = make_df(
        spark,
        "text STRING, n INT",
        [(text, n) for n, text in enumerate(EDGE_CASE_TEXTS)][::-1],
    )
    Folder(spark, out).export("report", df, ["n"])
    assert len(list(Path(out, "report.csv").glob("part-*"))) > 1
    assert [row["text"] for row in read_report_rows(out, "report")] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(formats.read_csv(spark, f"{out}/report.csv", df.schema), df)


def test_copy_table_overwrites_or_appends_and_logs_row_count(
    spark, awkward, awkward_dir, out, caplog
):
    housekeeping.copy_table(spark, awkward_dir, out, "qrels")
    with caplog.at_level(logging.INFO, "searchlens"):
        assert_same_rows(
            housekeeping.copy_table(spark, awkward_dir, out, "qrels", append=True),
            awkward["qrels"] * 2,
        )
    assert caplog.messages == [f"rows added to qrels.parquet: {len(awkward['qrels'])}"]
    assert_same_rows(
        housekeeping.copy_table(spark, awkward_dir, out, "qrels"), awkward["qrels"]
    )


def test_rewrite_can_empty_partition_without_touching_other_partitions(table, out):
    unaffected_files = set(
        Path(out).glob("sessions.parquet/end_week=2024-03-18/*.parquet")
    )
    weeks = ["2024-03-04", "2024-03-11"]
    table.rewrite(weeks, table.read_partitions(weeks).filter("n_searches = 3"))
    assert_same_rows(table.read(), [WEEK_2_SESSION, WEEK_3_SESSION])
    assert unaffected_files and unaffected_files == set(
        Path(out).glob("sessions.parquet/end_week=2024-03-18/*.parquet")
    )


def test_rewrite_interrupted_during_partition_swap_recovers_on_reopen(
    spark, table, out, monkeypatch
):
    doubled = table.read_partitions(["2024-03-04"]).selectExpr(
        "* EXCEPT (n_searches)", "2 * n_searches AS n_searches"
    )
    with stopping(monkeypatch, Table, "_swap"), pytest.raises(Stop):
        table.rewrite(["2024-03-04"], doubled, "doubling")
    formats.write_table(
        make_df(spark, "sessions", []), f"{out}/sessions.parquet/end_week=2024-03-04"
    )
    assert not table.changes.is_finished("doubling")
    assert_same_rows(
        reopen_sessions_table(spark, out).read(),
        [(*WEEK_1_SESSION[:3], 4), WEEK_2_SESSION, WEEK_3_SESSION],
    )
    assert table.changes.is_finished("doubling")


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_append_is_applied_exactly_once(
    spark, table, out, monkeypatch, after
):
    new_session = ("u3", *WEEK_1_SESSION[1:])
    with stopping(monkeypatch, Table, "write", after=after), pytest.raises(Stop):
        table.append_whole(make_df(spark, "sessions", [new_session]))
    assert_same_rows(
        reopen_sessions_table(spark, out).read(),
        [WEEK_1_SESSION, WEEK_2_SESSION, WEEK_3_SESSION, new_session],
    )


def test_refuses_to_overwrite_file_or_unmanaged_directory(spark, awkward, tmp_path):
    folder = Folder(spark, write_tables(tmp_path, qrels=awkward["qrels"]))
    df = make_df(spark, "qrels", [])
    (tmp_path / "report.csv").mkdir()
    (tmp_path / "report.csv" / "thesis.txt").touch()
    for overwrite in (
        lambda: folder.write("qrels", df),
        lambda: folder.export("report", df),
    ):
        with pytest.raises(FileExistsError, match="did not write"):
            overwrite()
    assert_same_rows(folder.read("qrels"), awkward["qrels"])


@pytest.mark.parametrize("foreign", ["a.txt", "notes", "zz.csv"])
def test_detects_unmanaged_file_among_many_part_files(spark, tmp_path, foreign):
    for name in [
        *(f"part-{n}" for n in range(500)),
        foreign,
        *(f"part-{n}" for n in range(500, 1_000)),
    ]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=foreign):
        formats.write_table(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("marked_complete", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "refuses"),
    [
        (housekeeping.copy_table, "search_events", True),
        (log_estimates.sample_whole_users, "search_events", True),
        (collection.load_eval_collection, "qrels", True),
        (log_loading.append_log_delivery, "search_events", True),
        (collection.expand_qrels, "qrels", False),
        (pooling.deepen_judge_pools, "judge_pools", False),
    ],
)
def test_job_preserves_input_when_output_path_resolves_to_source(
    spark, awkward, tmp_path, job, table, refuses, marked_complete
):
    source = tmp_path / "my tables"
    symlink = tmp_path / "alias"
    for name, rows in awkward.items():
        write_parquet_file(source / f"{name}.parquet" / "part-0.parquet", name, rows)
        if marked_complete:
            (source / f"{name}.parquet" / "_SUCCESS").touch()
    symlink.symlink_to(source)
    with pytest.raises(FileExistsError) if refuses else nullcontext():
        job(spark, str(source), f"file://{symlink}/")
    before = Counter(awkward[table])
    after = Counter(collect_rows(Folder(spark, str(source)).read(table)))
    assert after == before if refuses else after > before


def test_folder_falls_back_to_latest_upstream_folder_for_missing_tables(
    spark, awkward, awkward_dir, tmp_path
):
    first, second = (
        Folder(spark, str(tmp_path / name)) for name in ("first one", "second")
    )
    second.built_on(first.built_on(second))
    assert second.find("qrels") is None
    first.built_on(Folder(spark, awkward_dir)).write(
        "qrels", make_df(spark, "qrels", awkward["qrels"][:1])
    )
    assert_same_rows(second.read("qrels"), awkward["qrels"][:1])
    assert_same_rows(second.read("eval_queries"), awkward["eval_queries"])


def test_workspace_cleans_up_only_its_own_tables(spark):
    with scratch.Workspace(spark) as workspace:
        workspace_df = workspace.materialize(spark.range(3))
        external_df = scratch.materialize(workspace_df)
    assert not any(Location(spark, file).exists() for file in workspace_df.inputFiles())
    assert external_df.count() == 3


def test_rewrite_rejects_table_with_different_partition_layout(spark, out):
    df = make_df(spark, "sessions", [WEEK_1_SESSION, WEEK_2_SESSION])
    df.write.parquet(f"{out}/sessions.parquet")
    with pytest.raises(FileExistsError, match="did not write"):
        reopen_sessions_table(spark, out).rewrite(["2024-03-04"], df.limit(1))


def test_overwriting_table_clears_change_log(spark, table):
    table.rewrite(["2024-03-04"], make_df(spark, "sessions", [WEEK_1_SESSION]), "first")
    table.write(make_df(spark, "sessions", [WEEK_2_SESSION]))
    assert not table.changes.is_finished("first")


def test_create_json_does_not_overwrite_existing_file(spark, out):
    json_file = Location(spark, out) / "note.json"
    json_file.create_json({"text": "é"})
    with pytest.raises(FileExistsError):
        json_file.create_json({})
    assert json_file.read_json() == {"text": "é"}


def make_fake_session(spark, master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: checkpoint_dir},
        sparkContext=context,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_folder_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    assert (
        Path(
            str(
                scratch.create_scratch_folder(
                    make_fake_session(spark, "yarn", str(tmp_path))
                )
            )
        ).parent
        == tmp_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(make_fake_session(spark, master, None))


def test_scratch_folder_does_not_require_checkpoint_dir_in_local_mode(spark):
    assert scratch.create_scratch_folder(
        make_fake_session(spark, "local[2]", None)
    ).exists()
