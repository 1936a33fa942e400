import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchlens.llm import bpe, queries
from searchlens.llm.arrays import lengths_to_offsets
from searchlens.llm.merges import MergeTable
from tests.llm.texts import DOCS_SCHEMA, generate_text
from tests.support import assert_same_rows, make_df, run_duckdb_query

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's  they'RE\n\n\nwe'll 'd 12345 3.14",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>\n\n<|endoftext|><|endoftext|> <|endoftext",
    "e\u0301 \u0301x İSTANBUL ΟΔΟΣ ǅ ﬁ \x00 \x1c\x85\xa0\u2028\u3000 \u200b",
    "日本語のテキスト 👩‍👩‍👧 ∑ ٣٤ Ⅷ",
    "a" * 301 + " " + "!" * 130 + " " + "ab" * 40,
    generate_text(0, 4_000, "sch").replace(" ", ""),
    "x" * 300_001,
]


@cache
def both(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_tokenizer_on_edge_cases(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(name, [""])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.text(max_size=6)
            | st.sampled_from([" ", "\n", "'s", "the", "<|endoftext|>"])
        ),
        min_size=1,
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(name, fragment_lists):
    assert_matches_reference_tokenizer(
        name, ["".join(fragments) for fragments in fragment_lists]
    )


def test_matches_reference_tokenizer_when_chunk_cache_overflows(monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_KNOWN_CHUNKS", 20)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            TOKENIZER_FILES[0], [generate_text(seed, 300)]
        )


def apply_merges_naively(word, merges):
    word = list(word)
    for left, right, token in merges:
        position = 0
        while position < len(word):
            if word[position : position + 2] == [left, right]:
                word[position : position + 2] = [token]
            position += 1
    return word


@pytest.mark.parametrize("seed", range(8))
def test_flags_only_incorrect_speculative_merges_and_corrects_them(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,), (2,)]
    merges = []
    while len(merges) < 30:
        left, right = (
            min(rng.randrange(len(vocab)), rng.randrange(len(vocab))) for _ in range(2)
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [
        rng.choices([0, 0, 0, 1, 2], k=rng.choice([1, 2, 3, 5, 8, 13, 70]))
        for _ in range(400)
    ]
    merge_table = MergeTable(merges, len(vocab))
    expected = [apply_merges_naively(word, merges) for word in words]
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets([len(word) for word in words])

    speculative_tokens = merge_table.speculate(symbols, offsets)
    speculative_words = [
        part[part >= 0].tolist() for part in np.split(speculative_tokens, offsets[1:-1])
    ]
    mismatched_indices = [
        i for i in range(len(words)) if speculative_words[i] != expected[i]
    ]
    assert 0 < len(mismatched_indices) < len(words)
    assert (
        merge_table.failing_words(speculative_tokens, offsets).tolist()
        == mismatched_indices
    )
    tokens, token_offsets = merge_table.encode(symbols, offsets)
    assert [part.tolist() for part in np.split(tokens, token_offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "change", [{"type": "Whitespace"}, {"use_regex": False}, {"add_prefix_space": True}]
)
def test_rejects_unsupported_pre_tokenizers(tmp_path, change):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": spec["pre_tokenizer"] | change})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer(str(tmp_path / "other.json"))


def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark):
    tokenizer, reference = both("byte_bpe_50k.json")
    rows = [
        (1, None),
        (None, "Same text"),
        (None, "Same text"),
        (2, ""),
        (3, generate_text(1, 400_000, "eau")),
    ]
    docs_df = make_df(
        spark,
        f"{DOCS_SCHEMA}, token_ids STRING, decoded INT",
        [(*row, "old", 0) for row in rows],
    )
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df,
        [
            (doc_id, text, reference.encode(text or "").ids, text or "")
            for doc_id, text in rows
        ],
    )
    assert (
        bpe.encode_and_decode(make_df(spark, DOCS_SCHEMA, []), tokenizer).collect()
        == []
    )
    invalid_ids_df = make_df(
        spark, "token_ids ARRAY<INT>", [(None,), ([],), ([64, None, -1, 10**6, 65],)]
    )
    assert [
        row.decoded
        for row in bpe.decode(invalid_ids_df.coalesce(1), tokenizer).collect()
    ] == ["", "", "ab"]


def test_token_digests_job_matches_reference_tokenizer(spark, sample_dir):
    reference = both("word_bpe_49k.json")[1]
    expected = []
    for doc_id, text in run_duckdb_query(
        sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    )[1]:
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
