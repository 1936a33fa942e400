import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from searchlens.llm import decontamination, queries
from searchlens.llm.arrays import mix_hash
from searchlens.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from searchlens.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.texts import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, run_duckdb_query

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("sizes", [[1, 4, 85], [86, 300, 700]])
def test_window_fingerprints_match_weighted_bit_majority(sizes):
    hashes = mix_hash(np.arange(600) // 90)
    weights = np.random.default_rng(0).choice([1, 3, 3, 3], 600)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(
        int
    )
    votes = (2 * bits - 1) * weights[:, None]
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, weights, sizes)):
        majorities = [
            votes[start : start + size].sum(axis=0) > 0
            for start in range(600 - size + 1)
        ]
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(majority))
            for majority in majorities
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = mix_hash(np.arange(60) % 50)
    masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(5_000)
    ]
    probes = rng.choice(fingerprints, 5_000) ^ np.array(masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).neighbours(probes), expected
    )


def test_finds_items_of_any_length_and_offset_with_multiple_blocks(spark):
    sizes = [5, 6, 10, 15, 16, 31, 59, 130, 700]
    items = [generate_text(f"item {size}", size) for size in sizes]
    cases = [
        (item_id, n_before, n_after)
        for item_id in range(len(sizes))
        for n_before, n_after in ((0, 0), (0, 9), (16_380, 0))
    ]
    texts = [
        f"{generate_text(1, n_before)} {items[item_id]} {generate_text(2, n_after)}"
        for item_id, n_before, n_after in cases
    ]
    split_item_words = generate_words("item 59", 59)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        list(
            enumerate(
                [
                    *texts,
                    " ".join(split_item_words[:30]),
                    " ".join(split_item_words[30:]),
                ]
            )
        ),
    ).coalesce(1)
    matches_df = find_benchmark_passages(
        docs_df, make_df(spark, ITEMS_SCHEMA, list(enumerate(items))), block_words=400
    )
    expected = [
        (n, item_id, 1.0, n_before, n_before + sizes[item_id])
        for n, (item_id, n_before, _) in enumerate(cases)
    ]
    assert_same_rows(matches_df.drop("text_hash"), expected)


def test_flags_reformatted_and_edited_items_but_not_reordered_words_or_shared_templates(
    spark,
):
    template = generate_text("which of the following", 30)
    items = [generate_text(n, 40) for n in range(40)] + [
        f"{template} {generate_text(f'q{n}', 6)}" for n in range(30)
    ]
    edited = [
        " ".join([*words[:n], "other", *words[n + 1 :]])
        for n, words in enumerate(map(str.split, items[:40]))
    ]
    reformatted = " -\n".join(f"“{word.upper()}”," for word in items[0].split())
    clean = [
        " ".join(reversed(items[1].split())),
        f"{template} {generate_text('new question', 6)}",
        generate_text("x", 900),
    ]
    texts = [
        f"{generate_text('before', 50)} {text} {generate_text('after', 50)}"
        for text in (*edited, reformatted, *clean)
    ]
    rows = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, texts),
            make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
        )
    )
    assert (
        sum(rows[n].item_id == n and 0.8 < rows[n].similarity < 1 for n in range(40))
        == 40
    )
    assert tuple(rows[40]) == (40, True, 1, 1.0, 0)
    assert [tuple(rows[n]) for n in (41, 42, 43)] == [
        (n, False, 0, 0.0, None) for n in (41, 42, 43)
    ]


def test_finds_embedded_items_in_languages_without_spaces(spark):
    # The questions and surrounding text are synthetic.
    items = [
        "哪一条河流经过这座城市的中心",
        "このコーヒーはどこの国から来ましたか",
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
        "DNA的全称是什么",
    ]
    texts = [
        f"请回答{items[0]}并说明",
        f"では{items[1]}と聞いた",
        f"ถามว่า{items[2]}ครับ",
        f"Q1：{items[3]}？",
        items[0][::-1],
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    expected = [(n, True, 1, 1.0, n) for n in range(4)] + [(4, False, 0, 0.0, None)]
    assert_same_rows(flag_contaminated(docs_df, benchmark_df), expected)
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), [(4, texts[4])])


def test_short_items_require_exact_match_and_are_logged(spark, caplog):
    # The questions are synthetic.
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        list(enumerate(["Who built Kamo first?", "it is true", "是的", "Tanuki"])),
    )
    contaminated = [
        "Q: who built Kamo first? A: none",
        "so it is true",
        "他说是的吧",
        "a tanuki, then",
    ]
    clean = [
        "who built Kamo last",
        "built Kamo first",
        "true it is",
        "it is not true",
        "的是",
        "tanukis",
    ]
    docs_df = make_documents_df(spark, contaminated + clean)
    matches_df = find_benchmark_passages(
        docs_df, benchmark_df, decontamination.MatchRule(min_similarity=0.3)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity"),
        [(n, n, 1.0) for n in range(4)],
    )
    assert "4 benchmark items have under 5 words" in caplog.text
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("text"), zip(clean)
    )
    assert (
        drop_contaminated(
            docs_df, benchmark_df, decontamination.MatchRule(min_item_words=4)
        ).count()
        == len(clean) + 3
    )


def test_recall_against_brute_force_with_many_edits(spark):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    items = []
    texts = []
    expected = {}
    for n in range(200):
        item_words = generate_words(f"item {n}", rng.randint(60, 160), "sch")
        edit_positions = rng.sample(range(len(item_words)), rng.randint(3, 14))
        doc_words = [
            *generate_words(n, 20),
            *(
                "other" if k in edit_positions else word
                for k, word in enumerate(item_words)
            ),
            *generate_words(-n, 20),
        ]
        passages = [
            get_shingles(doc_words[start : start + len(item_words)])
            for start in range(len(doc_words) - len(item_words) + 1)
        ]
        expected[n] = max(
            len(passage & get_shingles(item_words))
            / len(passage | get_shingles(item_words))
            for passage in passages
        )
        items.append((n, " ".join(item_words)))
        texts.append(" ".join(doc_words))
    matches = collect_by_id(
        find_benchmark_passages(
            make_documents_df(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
        )
    )
    assert all(
        row.item_id == n and 0.6 <= row.similarity <= expected[n] + 0.01
        for n, row in matches.items()
    )
    expected_ids = {n for n, similarity in expected.items() if similarity >= 0.6}
    assert 50 < len(expected_ids) < 200 and len(
        expected_ids & set(matches)
    ) >= 0.9 * len(expected_ids)


def test_finds_item_after_any_two_word_substitutions_insertions_or_deletions(spark):
    words = generate_words("item", 33, "sch")
    edits = ["other", "other {}", ""]
    texts = [
        " ".join(
            edit.format(word) if position in edit_positions else word
            for position, word in enumerate(words)
        )
        for edit_positions in combinations(range(len(words)), 2)
        for edit in edits
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text('before', 9)} {text} {generate_text('after', 9)}"
            for text in texts
        ],
    )
    assert (
        drop_contaminated(
            docs_df, make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
        ).count()
        == 0
    )


def test_fragment_similarity_matches_brute_force_regardless_of_adjacent_rows(spark):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    words = generate_words("item", 48, "sch")
    fragments = [
        fragment
        for split_at in range(3, 46)
        for fragment in (words[:split_at], words[split_at:])
    ]
    similarities = [
        len(get_shingles(fragment)) / len(get_shingles(words)) for fragment in fragments
    ]
    expected = [
        (n, similarity)
        for n, similarity in enumerate(similarities)
        if similarity >= 0.6
    ]
    adjacent_rows = list(enumerate(map(" ".join, fragments)))
    interleaved_rows = [
        row
        for fragment_row in adjacent_rows
        for row in (fragment_row, (None, generate_text(fragment_row[0], 60)))
    ]
    for rows in (adjacent_rows, interleaved_rows):
        docs_df = make_df(spark, DOCS_SCHEMA, rows).coalesce(1)
        benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
        assert_same_rows(
            find_benchmark_passages(docs_df, benchmark_df).select(
                "doc_id", "similarity"
            ),
            expected,
        )


def test_verifies_all_items_with_shared_prefix_in_batches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_VERIFIED_WORDS_AT_ONCE", 500)
    prefix = generate_text("which of the following", 12)
    items = [f"{prefix} {generate_text(n, 21, 'sch')}" for n in range(200)]
    docs_df = make_documents_df(
        spark, [f"{prefix} " * 50, f"{prefix} " * 50 + items[77], " ".join(items)]
    )
    flags_df = flag_contaminated(
        docs_df, make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    )
    assert_same_rows(
        flags_df,
        [(0, False, 0, 0.0, None), (1, True, 1, 1.0, 77), (2, True, 200, 1.0, 0)],
    )


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark):
    contaminated = generate_text(1, 20)
    clean = generate_text(2, 20)
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (8, contaminated),
            (7, contaminated),
            (7, contaminated),
            (1, None),
            (2, ""),
            (None, "absent"),
        ],
    )
    rows = [
        (1, contaminated),
        (1, contaminated),
        (1, clean),
        (None, contaminated),
        (None, None),
        (2, ""),
    ]
    docs_df = make_df(
        spark,
        f"{DOCS_SCHEMA}, text_hash INT, found INT, similarity INT",
        [(*row, 0, 0, 0) for row in rows],
    )
    expected_flags = [
        (n, *((True, 2, 1.0, 7) if text == contaminated else (False, 0, 0.0, None)))
        for n, text in rows
    ]
    assert_same_rows(flag_contaminated(docs_df, benchmark_df), expected_flags)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, 0, 0, 0) for row in rows if row[1] != contaminated],
    )
    assert drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count() == len(
        rows
    )
    assert (
        flag_contaminated(make_df(spark, DOCS_SCHEMA, []), benchmark_df).collect() == []
    )


def test_drops_contaminated_docs_in_one_scan_without_shuffle_for_any_block_size(
    spark, out
):
    items = [generate_text(f"item {n}", 20) for n in range(12)]
    texts = [
        f"{generate_text(n, 30)} {leaked_item}"
        for n, leaked_item in enumerate([*items, "", "", ""])
    ]
    make_documents_df(spark, texts).write.parquet(out)
    docs_df = spark.read.parquet(out)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    for block_words in (1_000, 30):
        clean_df = drop_contaminated(docs_df, benchmark_df, block_words=block_words)
        plan = get_executed_plan(clean_df)
        assert (
            "Exchange" not in plan
            and plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        )
        assert_same_rows(clean_df, list(enumerate(texts))[len(items) :])


def test_texts_are_fingerprinted_once_for_any_number_of_blocks(spark, monkeypatch):
    items = [generate_text(f"item {n}", 20) for n in range(40)]
    calls = []
    original_sliding_windows = decontamination._sliding_windows
    monkeypatch.setattr(
        decontamination,
        "_sliding_windows",
        lambda *args: calls.append(args) or original_sliding_windows(*args),
    )
    matcher = decontamination._build_matcher(
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
        decontamination.MatchRule(),
        50,
    )
    assert matcher(pa.array(items)) == [[[(n, 1.0, 0, 20)] for n in range(40)]]
    assert len(calls) == 1 and len(list(matcher._blocks())) > 10


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    normalize_sql = r"regexp_replace(lower({}.text), '[^\pL\pN]+', ' ', 'g')"
    contains_item_sql = f"EXISTS (FROM benchmark b WHERE contains({normalize_sql.format('d')}, trim({normalize_sql.format('b')})))"
    expected = run_duckdb_query(
        sample_dir, f"SELECT doc_id, {contains_item_sql} FROM documents d"
    )[1]
    assert any(flag for _, flag in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
