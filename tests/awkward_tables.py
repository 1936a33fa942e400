"""Small tables dense with edge cases: nulls, duplicates, ties, boundary time gaps and orphaned foreign keys.

All queries, abstracts and model replies here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

QUERY_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "-",
    "cats",
    "cats",
    "cats",
    "cats",
    "Cats",
    " cats",
    "cat food",
    "dog food",
    "dogs",
    "dogs",
]
QUERY_TEXTS += [
    "shop.example",
    " shop.example ",
    "see shop.example",
    "v1.2",
    'say "hi",\nthen',
    "café",
    "\u00a0",
    "😀",
    "\uffee",
]
TIME_GAPS = [
    timedelta(minutes=n)
    for n in (0, 0, 1, 4, 5, 14, 29, 30, 30, 45, 100, 1_500, 4_000, 9_000)
]
TIME_GAPS += [timedelta(minutes=30, microseconds=1), timedelta(microseconds=999)]
WORDS = "the of cell cells growing grows gene genes relational".split()
WORDS += "Café cafe\u0301 straße İz x2y don't αβ mice T-cell".split()
REPLIES = [
    *[
        json.dumps({"slots": slots})
        for slots in (
            [1],
            [2, 1],
            [3, 3, 99],
            [],
            [-2, 0],
            ["2", 3.9, True],
            [" +4 "],
            [12],
        )
    ],
    *[
        json.dumps({"slots": slots})
        for slots in ([1, None], [[1]], ["3.5"], ["two"], "12", 2, None, [{"a": 1}])
    ],
    *[
        None,
        "",
        "busy",
        "{}",
        "[2]",
        '{"slots":[2,]}',
        "{'slots':[2]}",
        '{"Slots":[2]}',
        '{"slots":[2]} ok',
        '{"slots":[2',
    ],
    *[
        '```json\n{"slots":[2]}\n```',
        ' \n{"slots":[2]}\t',
        '{"slots":[2]}]',
        '{"slots":[2]},1',
        '{"slots":[NaN]}',
    ],
]
RUNS = [
    ("judge-s:8b", "v1"),
    ("judge-s:8b", "v2"),
    ("judge-s:8b", "v10"),
    ("judge-l:70b", "v1"),
    ("lab/judge-t:3b", "01"),
]


def _generate_visits(rng: random.Random, count: int, start: datetime):
    """Yield (user, query, timestamp) rows, skewed so that a third come from one user."""
    last_ts = {}
    for _ in range(count):
        user = rng.choice(
            ["gateway", "gateway", "gateway", "u1", "u1:1", "u2", "u3", "", None]
        )
        last_ts[user] = last_ts.get(user, start) + rng.choice(
            TIME_GAPS[:9] * 3 + TIME_GAPS if user == "gateway" else TIME_GAPS
        )
        yield user, rng.choice(QUERY_TEXTS), (
            None if rng.random() < 0.08 else last_ts[user]
        )
    yield from [("undated", "cats", None), ("undated", "dogs", None)]


def _result(rng: random.Random) -> tuple:
    return rng.choice(["p1", "p1", "p2", "p3", "p4", "", None]), rng.choice(
        [1, 1, 2, 3, 7, 0, -1, 300, None]
    )


def _generate_search_log(rng: random.Random) -> dict[str, list[tuple]]:
    # Start just before the hour skipped by New York's daylight saving time transition.
    start = datetime(2024, 3, 10, 1, 50)
    visits = enumerate(_generate_visits(rng, 500, start))
    searches = [
        (2**26 - 700 + 3 * i, user, text and f"h{len(text)}", text, text, ts)
        for i, (user, text, ts) in visits
    ]
    clicks = [
        (event_id, rng.choice([user, user, user, "u2", None]), query_id, *_result(rng))
        for event_id, user, query_id, text, _, ts in searches
        for _ in range(
            0
            if text == "cats" and ts and 18 <= ts.day <= 24
            else rng.choice([0, 0, 1, 1, 3])
        )
    ]
    clicks += [(5, "u1", None, "p1", 1), (2**27, None, None, None, None)]
    backfill = [
        (event_id, "u1", None, *_result(rng), datetime(2024, 6, rng.choice([1, 2])))
        for event_id in [row[0] for row in rng.sample(searches, 12)] + [2**30]
        for _ in range(3)
    ]

    def generate_items():
        items = [
            rng.choice(
                [None, *[(*_result(rng), flag) for flag in (True, True, False, None)]]
            )
            for _ in range(3)
        ]
        return rng.choice([None, [], items[:1], items])

    records = [
        (user, None, text, text, ts, generate_items())
        for user, text, ts in _generate_visits(rng, 240, start)
    ]
    records += rng.choices(records, k=25)
    return {
        "search_events": searches + rng.choices(searches, k=40) + [searches[-1]] * 5,
        "click_events": clicks + rng.choices(clicks, k=30),
        "click_backfill": backfill + backfill[:4],
        "query_log": [(5 * i - 10, *record) for i, record in enumerate(records)],
        "query_labels": [
            ("cats", "entity", "train"),
            ("cats", "informational", "test"),
            ("dogs", "transactional", "train"),
            ("dogs", "transactional", "train"),
            ("dogs", "entity", "train"),
            ("shop.example", "navigational", "train"),
            ("never searched", "entity", "test"),
        ],
    }


def _generate_reply(
    rng: random.Random, prompt_version: str, texts: list[str]
) -> str | None:
    if prompt_version != "v3" or rng.random() < 0.3:
        return rng.choice(REPLIES)
    quote = " \n".join(rng.choice(texts).upper().split(" ")[:2])
    verdict = rng.choice(["support", "Refute", "maybe", None, 3])
    return json.dumps(
        {
            "slots": [2],
            "verdict": verdict,
            "quote": rng.choice([quote, quote, "absent", " \t", 7, None]),
        }
    )


def _generate_collection(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_text(n_words: int) -> str:
        return " ".join(
            rng.choices(
                WORDS + [f"rare{letter}" for letter in rng.sample("bcdfghjklm", 2)],
                k=n_words,
            )
        )

    docs = [
        (
            str(n),
            rng.choice([None, "", f" {generate_text(2)}\u3000"]),
            generate_text(rng.choice([3, 8, 20])),
        )
        for n in range(1, 25)
    ]
    docs += [
        ("30", None, None),
        ("31", " ", ""),
        ("32", "a\r\nb", '\u00a0 "quoted", \\ text\n'),
        ("33", "long", generate_text(400)),
    ]
    docs += [
        ("34", None, "😀" * 598 + "  tail"),
        ("35", None, "x" * 600),
        *[(f"4{n}", "twin", "cell gene") for n in range(12)],
    ]
    doc_ids = [row[0] for row in docs] + ["missing"]

    claims = [
        (
            str(n),
            generate_text(rng.choice([1, 3, 6])),
            rng.choice(["test", "test", "train", "dev"]),
        )
        for n in range(1, 25)
    ]
    claims += [
        ("c-1", None, "test"),
        ("c-2", " ", "test"),
        ("c-3", "the of", "test"),
        ("100", "unheard words", "test"),
    ]
    claim_ids = [row[0] for row in claims] + ["ghost"]
    splits = {query_id: split for query_id, _, split in claims}

    qrels = []
    candidate_runs = []
    pools = []
    picks = []
    replies = []
    for query_id in claim_ids:
        candidate_ids = rng.sample(doc_ids, 25)
        for doc_id in rng.choices(
            candidate_ids[:14],
            k=22 if query_id == "2" else rng.choice([0, 1, 1, 1, 2, 5]),
        ):
            split = rng.choice([splits.get(query_id, "test")] * 5 + ["dev"])
            qrels.append(
                (
                    query_id,
                    doc_id,
                    rng.choice([1, 1, 1, 2, 0, -1]),
                    rng.choice(["0", None]),
                    split,
                )
            )
        for source in ("lexical", "dense", "Legacy"):
            ranked_docs = enumerate(
                rng.sample(candidate_ids, rng.choice([0, 4, 12, 22])),
                start=rng.choice([0, 1, 1]),
            )
            candidate_runs += [
                (query_id, doc_id, rank - (rank == 4), source)
                for rank, doc_id in ranked_docs
            ]
        pool = list(
            enumerate(
                rng.choices(candidate_ids[:14], k=rng.choice([0, 1, 6, 10, 10, 21])),
                start=1,
            )
        )
        pools += [(query_id, doc_id, slot, "bm25_fill") for slot, doc_id in pool]
        for model, prompt_version in rng.sample(RUNS, 4):
            for slot, doc_id in rng.sample(
                [*pool, (40, candidate_ids[0]), (41, candidate_ids[20])], 2
            ):
                picks.append(
                    (
                        query_id,
                        slot,
                        doc_id,
                        model,
                        prompt_version,
                        datetime(2024, 6, rng.choice([1, 2])),
                    )
                )
        for model, prompt_version in rng.choices(
            [RUNS[0], RUNS[0], ("judge-m:14b", "v1"), ("judge-l:70b", "v3")], k=6
        ):
            status = rng.choice([200, 200, 200, 500, None])
            response = _generate_reply(
                rng, prompt_version, [row[2] for row in docs[:24]]
            )
            reply_ts = datetime(2024, 6, 8) + timedelta(seconds=len(replies))
            replies.append(
                (
                    len(replies),
                    query_id,
                    model,
                    prompt_version,
                    status,
                    response,
                    reply_ts,
                )
            )
    return {
        "corpus_docs": docs,
        "eval_queries": claims,
        "qrels": qrels,
        "candidate_runs": candidate_runs,
        "judge_pools": pools,
        "judge_picks": picks,
        "judge_replies": replies + rng.choices(replies, k=15),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = _generate_search_log(rng) | _generate_collection(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
