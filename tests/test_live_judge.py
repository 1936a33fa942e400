"""Tests for rate limits, retries and crash recovery of live model calls. All endpoints and responses are synthetic."""

import io
import json
import os
import threading
import time
import uuid
from collections import Counter
from email.utils import formatdate
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from searchlens.operators.live_judge import CallLimits, LiveJudge
from searchlens.plans import judge_replies, judging
from searchlens.plans.call_log import CallLog, JudgeCallFailed
from searchlens.sources.files import Location
from searchlens.sources.tables import Folder
from tests.support import (
    assert_same_rows,
    read_report_rows,
    read_table_rows,
    write_tables,
)


def prompts(spark, count: int):
    run_cols = ["'m' AS model", "'v1' AS prompt_v"]
    return spark.range(count).selectExpr(
        "string(id) AS query_id", *run_cols, "'' AS prompt", "'' AS prompt_digest"
    )


def with_call_recording(folder: Path, endpoint):
    """Wrap the endpoint to write one file per call containing the model, query ID, attempt and timestamp."""
    folder.mkdir(exist_ok=True)

    def recording_endpoint(call):
        (folder / uuid.uuid4().hex).write_text(
            json.dumps([call.model, call.query_id, call.attempt, time.time()])
        )
        return endpoint(call)

    return recording_endpoint


def read_recorded_calls(folder: Path) -> list[tuple]:
    return sorted(
        tuple(json.loads(text))
        for file in folder.iterdir()
        if (text := file.read_text())
    )


@pytest.fixture
def pools(spark, tmp_path):
    ids = [f"{n:02}" for n in range(20)]
    return write_tables(
        tmp_path / "source",
        corpus_docs=[("a", "A", "first"), ("b", "B", "second")],
        eval_queries=[(query_id, f"claim {query_id}", "test") for query_id in ids],
        qrels=[(query_id, "a", 1, None, "test") for query_id in ids],
        judge_pools=[
            (query_id, doc_id, slot, "any")
            for query_id in ids
            for slot, doc_id in enumerate("ab", 1)
        ],
    )


@pytest.mark.parametrize("allowed", [2, 11])
def test_tasks_make_concurrent_calls_within_global_in_flight_limit(spark, out, allowed):
    def endpoint(call):
        start = time.time()
        time.sleep(0.1)
        return 200, json.dumps([start, time.time()])

    limits = CallLimits(max_in_flight=allowed, calls_per_second=None)
    calls = CallLog(Folder(spark, out)).ask(
        LiveJudge(endpoint, limits), prompts(spark, 12 * allowed), must_answer=True
    )
    spans = [json.loads(row.response) for row in calls.collect()]
    assert len(spans) == 12 * allowed
    peak_concurrency = max(
        sum(start <= ts < end for start, end in spans) for ts, _ in spans
    )
    assert limits.n_lanes < peak_concurrency <= allowed


def test_rate_limit_applies_across_tasks_batches_and_retries(spark, tmp_path, out):
    endpoint = with_call_recording(
        tmp_path / "seen", lambda call: (200 if call.attempt == 2 else 429, "")
    )
    limits = CallLimits(
        max_attempts=2, max_in_flight=24, calls_per_second=25, retry_pause=0
    )
    CallLog(Folder(spark, out)).ask(
        LiveJudge(endpoint, limits), prompts(spark, 48), must_answer=True, wave_size=24
    )
    times = sorted(call[-1] for call in read_recorded_calls(tmp_path / "seen"))
    # 50 calls take 2 seconds. Allow for jitter: a thread that wakes late makes subsequent calls appear early.
    assert (
        len(times) == 96
        and min(later - earlier for earlier, later in zip(times, times[50:])) > 1.7
    )


def test_backoff_is_exponential_and_respects_retry_after_up_to_cap(
    spark, tmp_path, out
):
    def endpoint(call):
        if call.attempt == 3:
            raise HTTPError(
                "http://judge.invalid", 429, "slow down", {"Retry-After": "3600"}, None
            )
        if call.attempt == 2:
            raise TimeoutError
        return (200, "at last") if call.attempt == 4 else (503, None)

    limits = CallLimits(max_attempts=5, retry_pause=0.2, max_pause=1.5)
    judge = LiveJudge(with_call_recording(tmp_path / "seen", endpoint), limits)
    calls = (
        CallLog(Folder(spark, out))
        .ask(judge, prompts(spark, 1), must_answer=True)
        .orderBy("reply_id")
        .collect()
    )
    assert [(call.attempt, call.status) for call in calls] == [
        (1, 503),
        (2, None),
        (3, 429),
        (4, 200),
    ]
    delays = [
        later[-1] - earlier[-1]
        for earlier, later in pairwise(read_recorded_calls(tmp_path / "seen"))
    ]
    assert all(
        min_delay <= delay < 30
        for delay, min_delay in zip(delays, [0.2, 0.4, 1.5], strict=True)
    )
    assert (
        abs(
            spark.sql("SELECT localtimestamp()").first()[0] - calls[-1].received_at
        ).total_seconds()
        < 120
    )


@pytest.mark.parametrize("as_date", [False, True])
def test_retry_after_delays_other_calls_in_same_partition(
    spark, tmp_path, out, as_date
):
    def endpoint(call):
        if call.query_id == "0":
            retry_after = formatdate(time.time() + 3, usegmt=True) if as_date else "2"
            raise HTTPError(
                "http://judge.invalid",
                429,
                "slow down",
                {"Retry-After": retry_after},
                None,
            )
        return 200, ""

    judge = LiveJudge(
        with_call_recording(tmp_path / "seen", endpoint), CallLimits(calls_per_second=5)
    )
    CallLog(Folder(spark, out)).ask(judge, prompts(spark, 8), must_answer=False)
    throttled_at, *other_times = (
        call[-1] for call in read_recorded_calls(tmp_path / "seen")
    )
    assert len(other_times) == 7 and not [
        ts for ts in other_times if 0.3 < ts - throttled_at < 2
    ]


def test_character_rate_limit_applies_across_tasks_and_batches(spark, tmp_path, out):
    limits = CallLimits(max_in_flight=16, calls_per_second=None, chars_per_second=400)
    judge = LiveJudge(
        with_call_recording(tmp_path / "seen", lambda call: (200, "")), limits
    )
    long_prompts = (
        prompts(spark, 16).drop("prompt").selectExpr("*", "repeat('x', 100) AS prompt")
    )
    CallLog(Folder(spark, out)).ask(judge, long_prompts, must_answer=True, wave_size=8)
    times = sorted(call[-1] for call in read_recorded_calls(tmp_path / "seen"))
    # Each of the two partitions may send one prompt every 0.5 seconds, and three of any five calls share a partition.
    assert (
        len(times) == 16
        and min(later - earlier for earlier, later in zip(times, times[4:])) > 0.85
    )


def test_outage_aborts_job_without_consuming_attempts_of_remaining_claims(
    spark, pools, tmp_path, out
):
    def run_job(should_succeed):
        limits = {"max_in_flight": 1, "retry_pause": 0, "max_lost_in_a_row": 2}
        endpoint = with_call_recording(
            tmp_path / "seen",
            lambda call: (200 if should_succeed(int(call.query_id)) else 503, ""),
        )
        return judging.judge_with_retries(
            spark, pools, out, ["m"], endpoint=endpoint, **limits
        )

    with pytest.raises(JudgeCallFailed, match="seems to be down"):
        run_job(lambda claim_id: claim_id in (0, 2, 4))
    calls = run_job(lambda claim_id: True).collect()
    assert {int(call.query_id) for call in calls if call.n_picks} == set(range(20)) - {
        1,
        3,
        5,
        6,
    }
    assert len(calls) == len(read_recorded_calls(tmp_path / "seen")) == 16 + 4 * 3


def test_rerun_task_reuses_checkpointed_calls(spark, tmp_path):
    judge = LiveJudge(
        with_call_recording(tmp_path / "seen", lambda call: (503, uuid.uuid4().hex)),
        CallLimits(2, retry_pause=0),
    )
    batch = prompts(spark, 5).selectExpr(
        "*", "0 AS n_tried", "2 AS n_allowed", "2 * bigint(query_id) AS first_reply_id"
    )
    calls = judge.calls(batch, tmp_path.as_uri())
    assert_same_rows(calls.select("*"), calls.select("*"))
    assert len(read_recorded_calls(tmp_path / "seen")) == 10


def test_batch_does_not_list_other_batches_and_compacts_small_files(
    spark, out, monkeypatch
):
    log = CallLog(Folder(spark, out))
    listed_dirs = []
    child_names = Location.child_names
    monkeypatch.setattr(
        Location,
        "child_names",
        lambda folder: listed_dirs.append(folder.name) or child_names(folder),
    )
    calls = log.ask(
        LiveJudge(lambda call: (200, "")),
        prompts(spark, 12),
        must_answer=True,
        wave_size=4,
    )
    assert (
        calls.count() == 12
        and "judge_replies.parquet" not in listed_dirs
        and len(listed_dirs) == len(set(listed_dirs))
    )
    assert len(list(Path(out).rglob("wave=done-*/*.parquet"))) == 3 and not list(
        Path(out).rglob("call-*")
    )


def test_audits_see_checkpointed_calls_after_crash_and_only_in_flight_call_is_repeated(
    spark, pools, tmp_path, out, capsys
):
    crash_marker = tmp_path / "crashed"

    def endpoint(call):
        if (call.model, call.query_id, call.attempt) == (
            "small",
            "07",
            2,
        ) and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        if call.model == "small" and call.query_id in ("03", "07"):
            return 500, "broken"
        return 200, "no JSON" if call.query_id == "05" else '{"slots":[2]}'

    def run_job():
        limits = {"max_in_flight": 1, "calls_per_second": None, "retry_pause": 0}
        runs = ["small", "lab@large@v3"]
        recording_endpoint = with_call_recording(tmp_path / "seen", endpoint)
        return judging.judge_with_retries(
            spark, pools, out, runs, endpoint=recording_endpoint, **limits
        )

    with pytest.raises(Exception, match="exited unexpectedly"):
        run_job()
    health = judge_replies.judge_reply_health(spark, out).select(
        "model", "n_calls", "n_failed"
    )
    assert_same_rows(health, [("lab@large", 8, 0), ("small", 10, 4)])

    calls = run_job().collect()
    call_counts = Counter(call[:3] for call in read_recorded_calls(tmp_path / "seen"))
    assert call_counts == Counter(
        [(call.model, call.query_id, call.attempt) for call in calls]
        + [("small", "07", 2)]
    )
    assert Counter((call.status, call.n_picks) for call in calls) == {
        (200, 1): 38,
        (500, 0): 6,
    }
    assert "unanswered of small with prompt v1: 2" in capsys.readouterr().err
    assert_same_rows(
        judge_replies.pending_judge_work(spark, out)["query_id", "n_attempts"],
        [("03", 3), ("07", 3)],
    )

    assert_same_rows(run_job(), calls)
    assert len(read_recorded_calls(tmp_path / "seen")) == call_counts.total()
    report = [list(row.values()) for row in read_report_rows(out, "run_report")]
    assert report == [
        ["lab@large", "v3", "20", "20", "0"],
        ["small", "v1", "24", "18", "2"],
    ]
    picks = read_table_rows(out, "judge_picks")
    assert Counter((pick[1], pick[6]) for pick in picks) == {
        (2, False): 36,
        (1, True): 2,
    } and all(p[5] for p in picks)


def test_rejects_invalid_limits_and_unknown_prompt_versions(spark, pools):
    with pytest.raises(ValueError, match="no call can be made"):
        CallLimits(max_in_flight=0)
    with pytest.raises(ValueError, match="needs a template"):
        judging.judge_with_retries(
            spark, pools, runs=["m@v9"], url="http://judge.invalid"
        )


def test_concurrent_responses_share_a_file_and_are_checkpointed_before_next_calls(
    spark, tmp_path
):
    def endpoint(call):
        n_saved = sum(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("call-*")
        )
        time.sleep(0.2 - time.time() % 0.2)
        return 200, str(n_saved)

    judge = LiveJudge(endpoint, CallLimits(max_in_flight=8, calls_per_second=None))
    batch = prompts(spark, 40).selectExpr(
        "*", "0 AS n_tried", "1 AS n_allowed", "bigint(query_id) AS first_reply_id"
    )
    calls = judge.calls(batch, tmp_path.as_uri()).collect()
    assert len(list(tmp_path.glob("call-*"))) <= 30 and all(
        int(call.response) > call.reply_id - 8 for call in calls
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), calls)
    assert_same_rows(judge.calls(batch, tmp_path.as_uri()), calls)


def test_live_model_judge_writes_concurrent_responses_to_shared_files(
    spark, pools, out
):
    def send(request, timeout):
        n_files = len(list(Path(out).glob("judge_replies.parquet/wave=open-*/call-*")))
        time.sleep(0.5 - time.time() % 0.5)
        return io.BytesIO(
            json.dumps(
                {"response": json.dumps({"slots": [2], "n_files": n_files})}
            ).encode()
        )

    limits = {"max_in_flight": 8, "calls_per_second": None}
    picks = judging.live_model_judge(
        spark, pools, out, url="http://judge.invalid", model="m", send=send, **limits
    )
    assert [pick.doc_id for pick in picks.collect()] == ["b"] * 20
    # The last of the 20 calls starts after at least 12 have been checkpointed.
    assert (
        max(
            json.loads(call[5])["n_files"]
            for call in read_table_rows(out, "judge_replies")
        )
        < 12
    )


def run_single_lane(spark, checkpoint_dir: Path, endpoint, count: int, **options):
    judge = LiveJudge(endpoint, CallLimits(max_in_flight=8, calls_per_second=None))
    batch = prompts(spark, count).selectExpr(
        "*", "0 AS n_tried", "1 AS n_allowed", "bigint(query_id) AS first_reply_id"
    )
    return judge.calls(batch, checkpoint_dir.as_uri(), **options).collect()


def test_fast_responses_avoid_a_thread_switch_per_call(spark, tmp_path):
    calls = run_single_lane(
        spark, tmp_path, lambda call: (200, str(threading.get_ident())), 2_000
    )
    assert (
        sum(earlier.response != later.response for earlier, later in pairwise(calls))
        < 1_000
    )
    ids_per_file = [
        pq.read_table(file)["reply_id"].to_pylist() for file in tmp_path.glob("call-*")
    ]
    assert (
        sorted(sum(ids_per_file, [])) == list(range(2_000))
        and max(map(len, ids_per_file)) <= 8
    )


def test_fast_responses_are_checkpointed_while_slow_call_is_in_flight(spark, tmp_path):
    def count_saved_calls():
        return sum(pq.read_metadata(file).num_rows for file in tmp_path.glob("call-*"))

    def endpoint(call):
        if call.query_id != "99":
            return 200, ""
        deadline = time.time() + 10
        while count_saved_calls() < 99 and time.time() < deadline:
            time.sleep(0.05)
        return 200, str(count_saved_calls())

    assert run_single_lane(spark, tmp_path, endpoint, 100)[-1].response == "99"


def test_stop_at_failure_aborts_partition_promptly_with_fast_responses(spark, tmp_path):
    def endpoint(call):
        return 500 if call.query_id == "0" else 200, ""

    calls = run_single_lane(spark, tmp_path, endpoint, 2_000, stop_at_failure=True)
    assert calls[0].status == 500 and len(calls) < 100
    assert_same_rows(spark.read.parquet(str(tmp_path)), calls)
