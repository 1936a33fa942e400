"""Tests for conversation repair. All chat turns in this file are synthetic."""

import random
import re
from itertools import product

import pytest

from searchlens.llm import conversations, queries
from searchlens.llm.conversations import repair_conversations
from searchlens.llm.corpus import SCHEMAS
from searchlens.llm.turn_edits import END, EditCosts, TurnEditor
from tests.llm.plain_repair import find_min_cost_repair, repair_table
from tests.support import assert_same_rows, get_executed_plan, make_df, read_table_rows

TURNS_SCHEMA = SCHEMAS["conversations"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turn_rows(symbols):
    def make_text(position, symbol):
        return "" if symbol == "x" else f"turn {position}" + "." * symbol.islower()

    return [
        (position, ROLES[symbol.lower()], make_text(position, symbol))
        for position, symbol in enumerate(symbols)
    ]


def enumerate_edit_scripts(symbols, max_inserts=2):
    """Yield (cost, audit, role initials) for every edit script, including those with invalid role sequences."""
    steps = [(5, "I", role, symbols, max_inserts - 1) for role in "ua" if max_inserts]
    if not symbols:
        yield 0, "", ""
    else:
        penalty, rest = 5 * symbols[0].isupper(), (symbols[1:], max_inserts)
        keep_or_rerole = [
            (penalty, "K", symbols[0].lower()),
            (penalty + 1, "R", "u"),
            (penalty + 1, "R", "a"),
        ]
        steps += [
            (*step, *rest)
            for step in [(2, "D", ""), *(keep_or_rerole if symbols[0] != "x" else [])]
        ]
    for cost, edit, role, *rest in steps:
        yield from (
            (cost + rest_cost, edit + audit, role + roles)
            for rest_cost, audit, roles in enumerate_edit_scripts(*rest)
        )


def test_selects_lexicographically_first_min_cost_script_for_short_conversations():
    editor = TurnEditor(EditCosts())
    for symbols in (
        "".join(sequence)
        for n in range(4)
        for sequence in product("suaoSUAx", repeat=n)
    ):
        valid_scripts = (
            script[:2]
            for script in enumerate_edit_scripts(symbols)
            if re.fullmatch("(s?(ua)+)?", script[2])
        )
        assert editor.edit(symbols + END) == min(valid_scripts), symbols


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 9, 1, 3), EditCosts(0, 0, 1, 0)],
)
def test_run_length_repair_matches_row_by_row_reference(costs):
    rng, editor = random.Random(0), TurnEditor(costs)
    for _ in range(120):
        symbols = "".join(
            rng.choice("suuaaoSUAOx") * rng.choice([1, 1, 2, 3, 7, 16, 45])
            for _ in range(6)
        )
        assert (
            editor.edit(symbols + END)
            == find_min_cost_repair(make_turn_rows(symbols), costs)[:2]
        ), symbols


def test_million_turn_run_caches_only_powers_of_two():
    editor = TurnEditor(EditCosts())
    assert editor.edit("u" * 1_000_001 + END) == (500_002, "D" + "KR" * 500_000)
    assert len(editor._powers) == 21


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="must cost something"):
        TurnEditor(EditCosts(insert=0))


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello. \n"),
        ("assistant", "And so"),
    ]
    repair = repair_conversations(
        make_df(
            spark, TURNS_SCHEMA, [(7, 2 * n, *turn) for n, turn in enumerate(turns)]
        )
    )
    assert_same_rows(repair.report(), [(7, 4, 0, 1, 1, 2, 5, "KKDRD")])
    expected_turns = [
        ("system", "Be brief.", "K", 0),
        ("user", "Hi!", "K", 2),
        ("assistant", "Hello. \n", "R", 6),
    ]
    assert_same_rows(
        repair.turns(), [(7, n, *turn) for n, turn in enumerate(expected_turns)]
    )
    assert get_executed_plan(repair.report(with_digest=True)).count("Exchange") == 1


def generate_edge_case_turns():
    """Generate turns with nulls in every column, tied turn numbers, duplicates and a third of rows in one conversation."""
    rng = random.Random(1)
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    )
    rows = []
    for conv_id in [0] * 300 + [None] * 9 + [rng.randrange(1, 120) for _ in range(600)]:
        unique_text = f"text {len(rows)}"
        variants = [unique_text + suffix for suffix in (".\r\n", "!", "?", "")]
        text = rng.choice([None, "", " \t", "Same.", "\u00a0", "é😀?", *variants])
        turn = (
            None
            if rng.random() < 0.05
            else rng.randrange(-3, 400 if conv_id == 0 else 12)
        )
        rows.append((conv_id, turn, rng.choice(roles), text))
    rows += [(200, None, "user", None)] * 40 + [
        (201, 1, "user", "word " * 50_000 + "."),
        (201, 2, "assistant", "Ok."),
    ]
    return rows + rng.choices(rows, k=40)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=9, delete=4, insert=1, truncated=1)]
)
def test_matches_reference_with_edge_cases_and_column_collisions(spark, costs):
    rows = generate_edge_case_turns()
    turns_df = make_df(
        spark,
        f"{TURNS_SCHEMA}, segment INT, n_bytes INT, `rows` INT",
        [(*row, 1, 2, 3) for row in rows],
    )
    repair, (expected_report, expected_turns) = repair_conversations(
        turns_df.repartition(3), costs
    ), repair_table(rows, costs)
    assert_same_rows(repair.report(with_digest=True), expected_report)
    assert_same_rows(repair.turns(), expected_turns)


def test_segmented_conversations_match_reference(spark, either_path, monkeypatch):
    monkeypatch.setattr(conversations, "_SEGMENTS_PER_NODE", 24)
    rows = generate_edge_case_turns()
    costs = EditCosts(insert=2)
    repair, (expected_report, expected_turns) = repair_conversations(
        make_df(spark, TURNS_SCHEMA, rows), costs, 500
    ), repair_table(rows, costs)
    assert max(len(segment.rows) for segment in repair.long.collect()) <= 8
    assert_same_rows(repair.report(with_digest=True), expected_report)
    assert_same_rows(repair.turns(), expected_turns)


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    assert_same_rows(
        repair_conversations(make_df(spark, TURNS_SCHEMA, rows)).report(),
        [(1, None, 0, 0, 0, 0, 0, "KK")],
    )
    empty_repair = repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    assert (
        empty_repair.report(with_digest=True).collect()
        == empty_repair.turns().collect()
        == []
    )


def test_jobs_match_reference_repair(spark, sample_dir):
    expected_report, expected_turns = repair_table(
        read_table_rows(sample_dir, "conversations")
    )
    assert_same_rows(
        queries.conversation_faults(spark, sample_dir),
        [row[:-1] for row in expected_report],
    )
    assert_same_rows(queries.repaired_conversations(spark, sample_dir), expected_turns)


@pytest.mark.parametrize("segment_bytes", [200, 2**20])
def test_changes_list_deleted_and_reroled_turns_with_faults(spark, segment_bytes):
    # Keeping any two of the three valid turns costs 9; the audit DDDKDR wins the lexicographic tie-break.
    turns = [
        ("user", "Hello.", ("D", None)),
        ("user", "Hello.", ("D", "duplicate")),
        ("assistant", None, ("D", "blank")),
        ("user", "Welcome.", None),
        ("user", "What is", ("D", "truncated")),
        ("user", "Anyone there?", ("R", None)),
    ]
    rows = [(1, turn, role, text) for turn, (role, text, _) in enumerate(turns)]
    rows += [
        (2, 0, "user", "Fine?"),
        (2, 1, "assistant", "Fine."),
        (None, None, "tool", "Done."),
    ]
    turns_df = make_df(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    )
    expected = [
        (1, turn, role, text or "", *change)
        for turn, (role, text, change) in enumerate(turns)
        if change
    ]
    changes_df = repair_conversations(
        turns_df.selectExpr("*", "1 AS edit"), segment_bytes=segment_bytes
    ).changes()
    assert_same_rows(changes_df, [*expected, (None, None, "tool", "Done.", "D", None)])
    assert repair_conversations(turns_df.limit(0)).changes().collect() == []


def test_inserted_turns_do_not_misalign_changes(spark):
    rows = [
        (1, 0, "assistant", "Yes."),
        (1, 1, "assistant", "No."),
        (1, 2, "user", " "),
    ]
    turns_df = make_df(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    )
    repair = repair_conversations(turns_df, EditCosts(rerole=9, delete=9, insert=1))
    assert repair.report().first().audit == "IKIKD"
    assert_same_rows(repair.changes(), [(1, 2, "user", " ", "D", "blank")])
