"""Tests for judge prompts, model calls, reply parsing and stored runs. All model replies in this file are synthetic."""

import io
import json
import random
import uuid
from urllib.error import HTTPError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlens.operators import judges, judging, reply_audits
from searchlens.operators.live_judge import Call
from searchlens.plans import (
    judge_replies,
    judging_sql,
    review,
    verification,
    verification_sql,
)
from searchlens.plans import judging as jobs
from searchlens.plans.call_log import JudgeCallFailed
from searchlens.sources.endpoint import make_generate_client
from searchlens.sources.files import TemporaryFolder
from searchlens.sources.tables import Folder
from tests import brute_force
from tests.awkward_tables import REPLIES
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    read_report_rows,
    collect_rows,
    stopping,
    read_table_rows,
    write_tables,
)

ITEM_SCHEMA = "query_id STRING, query_text STRING, n_rel BIGINT, doc_id STRING, title STRING, text STRING, slot INT"
OLD_PICKS = [
    ("gone", 1, "a", "m", "v1", at("06-01 00:00")),
    ("0", 1, "a", "m", "v2", at("06-01 00:00")),
]


def parse_response_slots(spark, responses):
    rows = judging.parse_responses(
        make_df(spark, "n INT, response STRING", list(enumerate(responses)))
    ).collect()
    assert all(row.parse_ok or row.raw_slots == [] for row in rows)
    return [
        row.raw_slots if row.parse_ok else None
        for row in sorted(rows, key=lambda row: row.n)
    ]


def test_slot_values_are_coerced_to_integers_or_invalidate_the_reply(spark):
    responses = [
        '{"slots":["2",3.9,-1,true," +07 ",-0.5,1e1]}',
        '{"slots":[]}',
        '{"slots":[1,"1.0"]}',
        '{"slots":["1\\n"]}',
    ]
    assert parse_response_slots(spark, responses) == [
        [2, 3, -1, 1, 7, 0, 10],
        [],
        None,
        None,
    ]


def test_malformed_reply_parsing_matches_strict_parser(spark):
    rng = random.Random(0)

    def corrupt(reply):
        position = rng.randint(0, len(reply))
        inserted = rng.choice(
            ['"', ",", "]", "}", "{", " ", "0", "-", ".", "\\", "\n", ""]
        )
        return reply[:position] + inserted + reply[position + rng.randint(0, 1) :]

    responses = REPLIES + [
        corrupt(reply) for reply in REPLIES if reply for _ in range(150)
    ]
    assert parse_response_slots(spark, responses) == [
        brute_force.parse_reply_numbers(response) for response in responses
    ]


def test_deep_nesting_and_numeric_overflow_do_not_fail_the_job(spark):
    responses = [
        '{"slots":' + "[" * 9_000 + "]" * 9_000 + "}",
        '{"slots":[1e999]}',
        '{"slots":[' + "9" * 5_000 + "]}",
    ]
    assert (
        parse_response_slots(spark, [*responses, '{"slots":["' + "9" * 30 + '"]}'])
        == [None] * 4
    )


SLOT_LISTS = st.lists(
    st.integers(-14, 14) | st.sampled_from([-(2**63), 2**63 - 1]), max_size=15
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(SLOT_LISTS, st.integers(1, 14), st.integers(1, 12)),
        min_size=20,
        max_size=40,
    )
)
def test_repair_keeps_valid_slots_in_order_and_pads_with_lowest_unused(spark, cases):
    repaired = judging.repair_slots(
        make_df(spark, "raw_slots ARRAY<BIGINT>, n_rel BIGINT, pool_size INT", cases)
    )
    for raw_slots, n_rel, pool_size, slots, n_padded in collect_rows(repaired):
        valid_slots = list(
            dict.fromkeys(
                abs(slot) for slot in raw_slots if 1 <= abs(slot) <= pool_size
            )
        )
        assert (
            slots
            == list(dict.fromkeys([*valid_slots, *range(1, pool_size + 1)]))[:n_rel]
        )
        assert n_padded == len(set(slots) - set(valid_slots))


def test_prompt_lists_items_in_slot_order_and_treats_text_as_literal(spark):
    items = [
        ("q", "100% {n_rel}", 2, "unshown-id", " T ", "abcdef", 10),
        ("q", "100% {n_rel}", 2, "unshown-id", None, None, 9),
    ]
    prompts = judging.build_prompts(
        make_df(spark, ITEM_SCHEMA, items),
        "{query_text}|{n_rel}/{pool_size} {{}}|{item_list}",
        text_chars=3,
    )
    assert prompts.first().prompt == "100% {n_rel}|2/2 {}|9. \n   \n\n10. T\n   abc…"


def test_default_prompt_contains_claim_items_and_instructions(
    spark, awkward, awkward_dir
):
    prompts = jobs.build_judge_prompts(spark, awkward_dir)
    assert_matches_sql(prompts.drop("prompt"), awkward_dir, judging_sql.PROMPT_CONTENTS)
    claims = {query_id: text or "" for query_id, text, _ in awkward["eval_queries"]}
    for query_id, n_rel, pool_size, item_list, prompt in collect_rows(prompts):
        expected_substrings = [
            f"Claim: {claims[query_id]}\n",
            item_list,
            f"exactly {n_rel} distinct",
            f"from 1 to {pool_size}.",
            '"slots"',
        ]
        assert all(substring in prompt for substring in expected_substrings)


def test_replay_returns_latest_logged_answer(spark, awkward_dir):
    answers_sql = f"({judging_sql.REPLAYED_ANSWERS}) SEMI JOIN ({judging_sql.PROMPT_CONTENTS}) USING (query_id)"
    calls = jobs.replay_judge_calls(spark, awkward_dir).select(
        "query_id", "model", "prompt_v", "response"
    )
    assert_matches_sql(
        calls, awkward_dir, f"SELECT * EXCLUDE (reply_id) FROM {answers_sql}"
    )


def test_quote_matching_ignores_word_boundaries(spark, either_path):
    texts = [
        None,
        "mice grow",
        "Young  MICE\ngrow fast",
        "young mice grow fast",
        "old mice grow slowly",
    ]
    slot_by_quote = {
        "ng mice grow fa": 3,
        "ice gro": 2,
        "owl": 5,
        "fast young": None,
        "mice grow quickly": None,
    }
    docs = make_df(
        spark, "docs", [(str(n), "a title", text) for n, text in enumerate(texts, 1)]
    )
    pools = make_df(
        spark,
        "judge_pools",
        [("q", str(n), n, "any") for n in range(1, len(texts) + 2)],
    )
    replies = [
        (n, "q", json.dumps({"quote": quote})) for n, quote in enumerate(slot_by_quote)
    ]
    answers = make_df(
        spark, "reply_id BIGINT, query_id STRING, response STRING", replies
    )
    actual = reply_audits.verify_cited_evidence(answers, pools, docs)
    assert_same_rows(
        actual.select("reply_id", "found_slot"), enumerate(slot_by_quote.values())
    )


def test_client_sends_one_deterministic_json_request():
    sent_requests = []

    def send(request, timeout):
        sent_requests.append(
            (request.get_method(), request.full_url, json.loads(request.data), timeout)
        )
        return io.BytesIO(b'{"done": true}')

    client = make_generate_client("http://judge.invalid/api/generate", send=send)
    assert client(Call("m", "v1", "claim", "hello", 1)) == (200, "")
    expected_body = {
        "model": "m",
        "prompt": "hello",
        "format": "json",
        "stream": False,
        "keep_alive": "5m",
        "options": {"temperature": 0},
    }
    assert sent_requests == [
        ("POST", "http://judge.invalid/api/generate", expected_body, 180)
    ]


@pytest.fixture
def six_pools(spark, tmp_path):
    ids = [str(n) for n in range(6)]
    return write_tables(
        tmp_path / "source",
        corpus_docs=[("a", "A", "first"), ("b", "B", "second")],
        eval_queries=[(query_id, f"claim-{query_id}", "test") for query_id in ids],
        qrels=[(query_id, "a", 1, None, "test") for query_id in ids],
        judge_pools=[
            (query_id, doc_id, slot, "any")
            for query_id in ids
            for slot, doc_id in enumerate("ab", 1)
        ],
        judge_picks=OLD_PICKS,
    )


def test_failed_call_aborts_run_and_restart_sends_only_pending_prompts(
    spark, six_pools, tmp_path, out
):
    answered_dir = tmp_path / "answered"
    outage_flag = tmp_path / "outage"
    answered_dir.mkdir()

    def send(request, timeout):
        if b"claim-3" in request.data and outage_flag.read_text() == "on":
            raise HTTPError(request.full_url, 503, "busy", None, None)
        (answered_dir / uuid.uuid4().hex).touch()
        return io.BytesIO(json.dumps({"response": '{"slots":[2]}'}).encode())

    def run_judge():
        return jobs.live_model_judge(
            spark,
            six_pools,
            out,
            url="http://judge.invalid",
            model="m",
            wave_size=4,
            send=send,
        )

    outage_flag.write_text("on")
    with pytest.raises(JudgeCallFailed, match="claim 3.*503"):
        run_judge()
    assert 0 < len(list(answered_dir.iterdir())) <= 3
    assert_same_rows(
        [row[:6] for row in read_table_rows(out, "judge_picks")], OLD_PICKS
    )

    outage_flag.write_text("off")
    assert_same_rows(
        run_judge(), [(str(n), 2, "b", "m", "v1", False) for n in range(6)]
    )
    assert len(list(answered_dir.iterdir())) == 6
    assert len(read_table_rows(out, "judge_picks")) == 7
    assert_same_rows(
        judge_replies.judge_reply_health(spark, out), [("m", "v1", 7, 1, 0, 6, 1, 1.0)]
    )
    assert [
        row[4] for row in sorted(read_table_rows(out, "judge_replies")) if row[1] == "3"
    ] == [503, 200]


def test_reply_audits_run_on_live_verification_log(
    spark, six_pools, tmp_path, out, monkeypatch
):
    prompts_dir = tmp_path / "asked"
    prompts_dir.mkdir()

    def send(request, timeout):
        (prompts_dir / uuid.uuid4().hex).write_text(json.loads(request.data)["prompt"])
        answer = {"slots": [2], "verdict": "Refute", "quote": " SECOND"}
        return io.BytesIO(json.dumps({"response": json.dumps(answer)}).encode())

    def run_judge(prompt_v):
        options = {
            "url": "http://judge.invalid",
            "model": "m",
            "wave_size": 4,
            "send": send,
        }
        return jobs.live_model_judge(
            spark, six_pools, out, prompt_v=prompt_v, **options
        )

    with pytest.raises(ValueError, match="needs a template"):
        run_judge("v9")
    with stopping(
        monkeypatch, TemporaryFolder, "discard", lambda folder: "wave=" in folder.name
    ), pytest.raises(Stop):
        run_judge("v3")
    run_judge("v3")
    prompts = [file.read_text() for file in prompts_dir.iterdir()]
    assert len(prompts) == 6 and all(
        '"verdict"' in prompt and '"quote"' in prompt for prompt in prompts
    )
    assert_same_rows(
        judge_replies.judge_reply_health(spark, out), [("m", "v3", 6, 0, 0, 6, 0, 1.0)]
    )
    assert_same_rows(judge_replies.pending_judge_work(spark, out), [])
    assert_same_rows(
        judge_replies.padding_effect(spark, out), [("m", "v3", False, 6, 0, 0.0)]
    )
    citations = judge_replies.verify_cited_evidence(spark, out).drop("reply_id")
    assert_same_rows(citations, [(str(n), "refute", "found", 2) for n in range(6)])


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_replayed_verification_matches_sql_and_writes_output_tables(
    spark, request, out, tables
):
    folder = request.getfixturevalue(tables)
    claims = verification.run_verification_judge(spark, folder, out)
    assert_matches_sql(claims.drop("prompt"), folder, verification_sql.VERIFIED_CLAIMS)
    n_claims, n_picks = claims.agg(F.count("*"), F.sum("n_picks")).first()
    assert len(read_table_rows(out, "verdicts")) == n_claims
    assert (
        Folder(spark, out).read("judge_replies").count()
        == len(read_table_rows(folder, "judge_replies")) + n_claims
    )
    pending, still_pending = (
        judge_replies.pending_judge_work(spark, log_dir)[judging.RUN_CLAIM_KEYS]
        for log_dir in (folder, out)
    )
    assert_same_rows(still_pending, pending)
    assert pending.filter("prompt_v = 'v3'").count() > 0
    assert (
        len(read_table_rows(out, "judge_picks"))
        == len(read_table_rows(folder, "judge_picks")) + n_picks
    )
    assert [row["prompt_v"] for row in read_report_rows(out, "prompt_agreement")] == [
        "v1",
        "v3",
    ]
    assert read_report_rows(out, "missed_positives")


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_evidence_sentences_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    claims = {
        query_id: text for query_id, text, _ in read_table_rows(folder, "eval_queries")
    }
    texts = {doc_id: text for doc_id, _, text in read_table_rows(folder, "corpus_docs")}
    expected = [
        (
            query_id,
            slot,
            doc_id,
            *brute_force.find_best_sentence(claims[query_id], texts[doc_id]),
        )
        for query_id, doc_id, slot, _ in read_table_rows(folder, "judge_pools")
        if query_id in claims and doc_id in texts
    ]
    assert_same_rows(verification.find_evidence_sentences(spark, folder), expected)


def test_sentence_is_visible_only_within_first_600_code_points(spark, tmp_path):
    cases = {
        "\xa0 " + "😀" * 587 + "?\xa0\nMice grew! More.": (2, 2, "Mice grew!", True),
        "😀" * 588 + "?\xa0\nMice grew! More.": (2, 2, "Mice grew!", False),
        "😀" * 594 + ". Mice": (1, 2, "Mice", True),
        "😀" * 595 + ". Mice": (1, 2, "Mice", False),
        "Mice, mice.Mice ran. They grew.": (1, 1, "Mice, mice.Mice ran.", True),
        "Nothing.": (0, None, None, None),
    }
    source_dir = write_tables(
        tmp_path,
        corpus_docs=[(str(n), "mice grew", text) for n, text in enumerate(cases)],
        eval_queries=[("q", "MICE grew, mice", "test")],
        judge_pools=[("q", str(n), n, "any") for n in range(len(cases))],
    )
    expected = [
        ("q", n, str(n), *best_match) for n, best_match in enumerate(cases.values())
    ]
    assert_same_rows(verification.find_evidence_sentences(spark, source_dir), expected)


def test_stored_run_is_not_replaced_when_judge_skips_prompts(spark, six_pools, out):
    with pytest.raises(JudgeCallFailed, match="skipped"):
        jobs.run_model_judge(
            spark,
            six_pools,
            out,
            "m",
            judge=lambda prompts: judges.stand_in_judge(prompts.limit(2)),
        )
    assert_same_rows(
        [row[:6] for row in read_table_rows(out, "judge_picks")], OLD_PICKS
    )


def test_run_without_pools_makes_no_calls(spark, empty_dir):
    assert jobs.live_model_judge(
        spark, empty_dir, url="http://judge.invalid", model="m"
    ).isEmpty()


def test_rerunning_a_completed_run_calls_the_judge_again(spark, six_pools, out):
    def make_judge(slot):
        return lambda prompts: judges.stand_in_judge(prompts).withColumn(
            "response", F.lit(f'{{"slots":[{slot}]}}')
        )

    jobs.run_model_judge(spark, six_pools, out, "m", judge=make_judge(2))
    assert {
        row.slot
        for row in jobs.run_model_judge(
            spark, six_pools, out, "m", judge=make_judge(1)
        ).collect()
    } == {1}


def test_runs_preserve_exact_names_and_are_replaced_independently(spark, out):
    runs = [
        ("lab/judge:3b", "01"),
        ("lab/judge:3b", "1"),
        ("", "a=b%20"),
        ("LAB/judge:3b", "01"),
    ]
    existing_rows = [("q", 1, "d", *run, at("06-01 00:00")) for run in runs]
    table = Folder(spark, out).maintained(
        "judge_picks", lambda: make_df(spark, "judge_picks", existing_rows)
    )
    picks = make_df(
        spark, "query_id STRING, slot INT, doc_id STRING", [("other", 2, "e")]
    )

    [new_row] = jobs.replace_judge_run(table, picks, *runs[0]).collect()
    assert new_row[:5] == ("other", 2, "e", *runs[0]) and new_row.created_at > at(
        "06-01 00:00"
    )
    assert jobs.replace_judge_run(table, picks.limit(0), *runs[1]).isEmpty()
    assert_same_rows(table.read(), [new_row, *existing_rows[2:]])


def test_review_exports_are_sorted_and_preserve_text(spark, awkward_dir, out):
    def claim_sort_key(query_id):
        return (0, int(query_id)) if query_id.isdigit() else (1, query_id)

    def to_export_rows(rows):
        return [
            {
                name: "" if value is None else str(value)
                for name, value in row.asDict().items()
            }
            for row in rows
        ]

    queue = review.disagreement_queue(spark, awkward_dir, out).collect()
    queue.sort(
        key=lambda row: (
            row.model,
            row.prompt_v,
            claim_sort_key(row.query_id),
            row.slot,
        )
    )
    assert queue and read_report_rows(out, "disagreement_queue") == to_export_rows(
        queue
    )

    missed = sorted(
        review.export_missed_positives(spark, awkward_dir, out).collect(),
        key=lambda row: claim_sort_key(row.query_id),
    )
    assert missed and read_report_rows(out, "missed_positives") == to_export_rows(
        missed
    )
