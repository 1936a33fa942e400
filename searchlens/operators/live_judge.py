"""Call a model endpoint from Spark tasks with concurrency, rate limiting, retries and per-call checkpointing.

The limits apply to the whole job. They are divided among a fixed number of partitions (``n_lanes``), so the tasks do
not need to coordinate.
"""

from __future__ import annotations

import math
import re
import sys
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import mktime_tz, parsedate_tz
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.judging import STATUS_OK, RUN_CLAIM_KEYS
from searchlens.operators.skew import Transform
from searchlens.sources.schemas import LOGGED_CALLS_SCHEMA

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALLS_PER_WORKER = 8
# Calls in a partition that complete within this many seconds of each other are batched into one file.
_BATCH_LINGER_SECONDS = 0.002

# Arrow equivalent of ``LOGGED_CALLS_SCHEMA``, for the files that tasks write directly.
_CALL_LOG_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "query_id": pa.string(),
        "model": pa.string(),
        "prompt_v": pa.string(),
        "status": pa.int32(),
        "response": pa.string(),
        "received_at": pa.timestamp("us"),
        "attempt": pa.int32(),
        "prompt_digest": pa.string(),
    }
)


class Call(NamedTuple):
    """A single request for a run's response to a claim. ``attempt`` is 1-based."""

    model: str
    prompt_v: str
    query_id: str
    prompt: str
    attempt: int
    context: Any = None


# Returns a call's status and response; any status other than 200 is a failure. Must be thread-safe.
# If it raises, the exception is logged as the response and its ``code``, if it has one, as the status.
Endpoint = Callable[[Call], tuple[int | None, str | None]]


@dataclass(frozen=True)
class CallLimits:
    """Concurrency, rate and retry limits for an endpoint.

    Retries use exponential backoff, or the endpoint's Retry-After header if that is longer, capped at ``max_pause``
    seconds. A call keeps its concurrency slot while backing off, which applies backpressure when the endpoint is
    overloaded. Retry-After also delays all other calls in the same partition.

    ``chars_per_second`` limits the prompt text sent, for endpoints with a token quota; each partition may exceed it by
    one prompt. ``max_lost_in_a_row`` is a circuit breaker: a partition stops after that many consecutive prompts fail,
    so that an outage does not exhaust the attempts of every claim.
    """

    max_attempts: int = 1
    max_in_flight: int = 4
    calls_per_second: float | None = 50.0
    retry_pause: float = 1.0
    max_pause: float = 60.0
    chars_per_second: float | None = None
    max_lost_in_a_row: int | None = None

    def __post_init__(self) -> None:
        optional_limits = (
            self.calls_per_second,
            self.chars_per_second,
            self.max_lost_in_a_row,
            self.retry_pause,
        )
        if min(self.max_attempts, self.max_in_flight) < 1 or any(
            (limit or 0) < 0 for limit in optional_limits
        ):
            raise ValueError(f"no call can be made within {self}")

    @property
    def n_lanes(self) -> int:
        return math.ceil(self.max_in_flight / CALLS_PER_WORKER)


def _parse_retry_after(retry_after: str) -> float:
    """Convert a Retry-After header (seconds or an HTTP date) to a delay in seconds, or 0 if it is invalid."""
    if retry_after.isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(mktime_tz(date) - time.time(), 0.0) if date else 0.0


class _RateLimiter:
    """Per-partition rate limiter. Time is divided into one tick per call, assigned to the partitions round-robin."""

    def __init__(self, limits: CallLimits, partition_id: int):
        self._rate = limits.calls_per_second
        self._n_lanes = limits.n_lanes
        self._lane = partition_id
        self._seconds_per_char = limits.n_lanes / (limits.chars_per_second or math.inf)
        self._queue, self._last_tick = threading.Lock(), 0
        self._holding = threading.Lock()
        self._held_until = 0.0

    def hold(self, seconds: float) -> None:
        """Block this partition's calls from starting for ``seconds``, including calls that are already waiting."""
        with self._holding:
            self._held_until = max(self._held_until, time.time() + seconds)

    def wait_for_turn(self, n_chars: int) -> None:
        with self._queue:
            self._wait_for_tick()
            while time.time() < self._held_until:
                self.wait_out_hold()
                self._wait_for_tick()
            self.hold(n_chars * self._seconds_per_char)

    def wait_out_hold(self) -> None:
        time.sleep(max(self._held_until - time.time(), 0))

    def _wait_for_tick(self) -> None:
        if self._rate:
            earliest_tick = max(
                math.ceil(time.time() * self._rate), self._last_tick + 1
            )
            self._last_tick = (
                earliest_tick + (self._lane - earliest_tick) % self._n_lanes
            )
            time.sleep(max(self._last_tick / self._rate - time.time(), 0))


class _CallCheckpointStore:
    """A partition's checkpoint files, written atomically to a shared directory.

    A file costs far more than a row, so calls that complete together are written together (group commit). There is one
    concurrency slot per thread, and a call holds its slot until it is checkpointed. Waking a thread costs more than a
    fast call, so while responses keep arriving, running threads acquire the released slots and the others stay asleep.
    """

    def __init__(self, uri: str, partition_id: int, n_threads: int):
        self._files, self._folder = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._prefix = f"call-{partition_id}-"
        self._n_threads = n_threads
        self._gathering = threading.Lock()
        self._unsaved = []
        self._n_free = 0
        self._last_return = 0.0
        self._writing = threading.Lock()
        self._watching = threading.Lock()
        partition_files = (
            f
            for f in self._files.get_file_info(FileSelector(self._folder))
            if f.base_name.startswith(self._prefix)
        )
        self._earlier = {
            call["reply_id"]: call
            for file in partition_files
            for call in self._read(file.path)
        }

    def find(self, reply_id: int) -> dict | None:
        """Return the call checkpointed by a previous attempt of this task, if any."""
        return self._earlier.get(reply_id)

    def save(self, call: dict) -> None:
        """Buffer the call, which keeps the thread's slot, and block until the thread acquires another slot.

        One thread therefore waits here per buffered call. The first waiter flushes the buffer once calls stop arriving.
        """
        with self._gathering:
            self._unsaved.append(call)
            buffer_full, self._last_return = (
                len(self._unsaved) == self._n_threads,
                time.monotonic(),
            )
        if buffer_full:
            self._flush()
        if self._take_place():
            return
        with self._watching:
            while True:
                while (
                    remaining_seconds := self._last_return
                    + _BATCH_LINGER_SECONDS
                    - time.monotonic()
                ) > 0:
                    time.sleep(remaining_seconds)
                self._flush()
                if self._take_place():
                    return

    def _take_place(self) -> bool:
        with self._gathering:
            if acquired := self._n_free > 0:
                self._n_free -= 1
            return acquired

    def _flush(self) -> None:
        """Write the buffered calls and release their slots. If the write fails, the slots are not released."""
        with self._writing:
            with self._gathering:
                calls = list(self._unsaved)
            if calls:
                self._write(calls)
            with self._gathering:
                del self._unsaved[: len(calls)]
                self._n_free += len(calls)

    def _read(self, path: str) -> list[dict]:
        with self._files.open_input_file(path) as file:
            return pq.ParquetFile(file).read().to_pylist()

    def _write(self, calls: list[dict]) -> None:
        table = pa.Table.from_pylist(calls, _CALL_LOG_SCHEMA)
        buffer = pa.BufferOutputStream()
        pq.write_table(
            table,
            buffer,
            use_dictionary=False,
            write_statistics=False,
            store_schema=False,
        )
        temp_path = f"{self._folder}/.{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path, compression=None) as file:
            file.write(buffer.getvalue())
        self._files.move(
            temp_path, f"{self._folder}/{self._prefix}{calls[0]['reply_id']}.parquet"
        )


class _Worker:
    """Executes the endpoint calls for one partition."""

    def __init__(
        self,
        endpoint: Endpoint,
        limits: CallLimits,
        checkpoint_dir: str,
        stop_at_failure: bool,
    ):
        partition_id = TaskContext.get().partitionId()
        self._endpoint, self._limits = endpoint, limits
        self._max_lost = 1 if stop_at_failure else limits.max_lost_in_a_row or math.inf
        self._counting, self._n_lost = threading.Lock(), 0
        self._n_threads = len(range(partition_id, limits.max_in_flight, limits.n_lanes))
        self._pace = _RateLimiter(limits, partition_id)
        self._stopped = threading.Event()
        self._receipts = _CallCheckpointStore(
            checkpoint_dir, partition_id, self._n_threads
        )

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self._n_threads) as thread_pool:
            for batch in batches:
                calls_by_thread = thread_pool.map(
                    self._settle_all, [iter(batch.to_pylist())] * self._n_threads
                )
                calls = sorted(
                    (call for thread_calls in calls_by_thread for call in thread_calls),
                    key=lambda call: call["reply_id"],
                )
                yield pa.RecordBatch.from_pylist(calls, _CALL_LOG_SCHEMA)
        # Rate limiter state does not carry over to the next wave of tasks, so wait for any pending delay to expire.
        if not self._stopped.is_set():
            self._pace.wait_out_hold()

    def _settle_all(self, prompts: Iterator[dict]) -> list[dict]:
        """Process prompts on one thread. All threads share the iterator and take the next prompt when idle."""
        return [call for prompt in prompts for call in self._settle(prompt)]

    def _settle(self, prompt: dict) -> list[dict]:
        if self._stopped.is_set():
            return []
        try:
            return list(self._attempts(prompt))
        except BaseException:
            self._stopped.set()
            raise

    def _count(self, succeeded: bool) -> None:
        """Record a prompt's final outcome and stop the worker after too many consecutive failures."""
        with self._counting:
            self._n_lost = 0 if succeeded else self._n_lost + 1
            if self._n_lost >= self._max_lost:
                self._stopped.set()

    def _attempts(self, prompt: dict) -> Iterator[dict]:
        """Yield a prompt's calls, reusing those checkpointed by a previous task attempt instead of repeating them."""
        backoff = 0.0
        for attempt_index in range(prompt["n_allowed"]):
            reply_id = prompt["first_reply_id"] + attempt_index
            retry_after = 0.0
            call = checkpointed_call = self._receipts.find(reply_id)
            if checkpointed_call is None:
                if backoff:
                    time.sleep(backoff)
                call, retry_after = self._call(
                    prompt, reply_id, prompt["n_tried"] + attempt_index + 1
                )
                self._pace.hold(min(retry_after, self._limits.max_pause))
            # Record the outcome first, because other threads keep running while this one checkpoints.
            if (
                succeeded := call["status"] == STATUS_OK
            ) or attempt_index + 1 == prompt["n_allowed"]:
                self._count(succeeded)
            if checkpointed_call is None:
                self._receipts.save(call)
            yield call
            if succeeded:
                return
            backoff = min(
                max(2 * backoff, self._limits.retry_pause, retry_after),
                self._limits.max_pause,
            )

    def _call(self, prompt: dict, reply_id: int, attempt: int) -> tuple[dict, float]:
        """Call the endpoint once and return the log row and the Retry-After delay in seconds."""
        key_fields = {name: prompt[name] for name in RUN_CLAIM_KEYS}
        retry_after_header = ""
        self._pace.wait_for_turn(len(prompt["prompt"] or ""))
        try:
            status, response = self._endpoint(
                Call(
                    *key_fields.values(),
                    prompt["prompt"],
                    attempt,
                    prompt.get("context"),
                )
            )
        except Exception as error:
            code = getattr(error, "code", None)
            status, response = (
                code if isinstance(code, int) and code != STATUS_OK else None
            ), repr(error)
            retry_after_header = str(
                (getattr(error, "headers", None) or {}).get("Retry-After")
            )
        now = datetime.now(timezone.utc).replace(tzinfo=None) + prompt["zone_offset"]
        outcome = {
            "reply_id": reply_id,
            "attempt": attempt,
            "status": status,
            "response": response,
            "received_at": now,
        }
        return key_fields | outcome | {
            "prompt_digest": prompt["prompt_digest"]
        }, _parse_retry_after(retry_after_header)


@dataclass(frozen=True)
class LiveJudge:
    """A judge that sends one prompt per endpoint call. ``add_context`` may join a ``context`` column to the prompts."""

    endpoint: Endpoint
    limits: CallLimits = CallLimits()
    add_context: Transform | None = None

    def calls(
        self, prompts: DataFrame, checkpoint_dir: str, stop_at_failure: bool = False
    ) -> DataFrame:
        """Call the endpoint for each prompt and return the call log.

        Each prompt has ``n_tried`` previous attempts and gets at most ``n_allowed`` more, with reply ids starting at
        ``first_reply_id``. A call counts as in flight until it is saved to ``checkpoint_dir``, so a retried task
        repeats only the calls that were in flight. With ``stop_at_failure``, a partition starts no new prompts once one
        has exhausted its attempts. Speculative execution would duplicate calls and should be disabled.
        """
        endpoint, limits = self.endpoint, self.limits

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _Worker(endpoint, limits, checkpoint_dir, stop_at_failure).run(
                batches
            )

        zone_offset = F.localtimestamp() - F.convert_timezone(
            None, F.lit("UTC"), F.localtimestamp()
        )
        partition_id = F.pmod(
            F.floor(F.col("first_reply_id") / limits.max_attempts),
            F.lit(limits.n_lanes),
        ).cast("int")
        partitioned_prompts = prompts.repartitionById(
            limits.n_lanes, partition_id
        ).sortWithinPartitions("first_reply_id")
        return partitioned_prompts.withColumn("zone_offset", zone_offset).mapInArrow(
            process_partition, LOGGED_CALLS_SCHEMA
        )
