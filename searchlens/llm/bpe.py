"""Byte-pair encoding (BPE) and decoding that matches the output of the ``tokenizers`` library.

The library's own normalizer and pre-tokenizer split text into words, which keeps the Unicode tables consistent.
``merges`` then converts words to tokens. Both steps run once per distinct *chunk*: a word with its leading space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlens.llm.arrays import (
    to_byte_buffer,
    lists,
    lengths_to_offsets,
    segment_sums,
)
from searchlens.llm.batches import Columns, apply_text_kernel, iter_slices
from searchlens.llm.merges import MergeTable

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_NEW_CHUNK_BYTES = 2**18
# Frequent chunks tend to appear early, so each task caches the first chunks it sees.
_MAX_KNOWN_CHUNKS = 150_000
_DECODE_BATCH_SIZE = 256
_ASCII_SPACES = [*range(0x09, 0x0E), 0x20]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def _build_pre_tokenizer(config: dict) -> Tokenizer:
    overrides = {
        "added_tokens": [],
        "post_processor": None,
        "model": config["model"] | {"vocab": {}, "merges": []},
    }
    return Tokenizer.from_str(json.dumps(config | overrides))


def _pre_tokenize(tokenizer: Tokenizer, texts: list[str]) -> list[list[str]]:
    """Split each text into words using the tokenizer's normalizer and pre-tokenizer."""
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return [[word for word, _ in pre_tokenize(normalize(text))] for text in texts]


def _is_supported(config: dict) -> bool:
    """Check that a tokenizer is plain byte-level BPE and splits sample chunks identically alone and concatenated."""
    options = [
        config["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        x[name]
        for x in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = [
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1],
        *filter(None, [config["decoder"]]),
    ]
    if (
        any(options)
        or config["model"]["type"] != "BPE"
        or any(step.get("type") != "ByteLevel" for step in steps)
    ):
        return False
    chunks = ["It's", " 12", " a.\n", "\nb, ", " (c)", "\td"]
    full_text_words, *words_by_chunk = _pre_tokenize(
        _build_pre_tokenizer(config), ["".join(chunks), *chunks]
    )
    return full_text_words == list(chain.from_iterable(words_by_chunk))


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file. Words may contain a space only at the start.

    Defaults to ``DEFAULT_TOKENIZER`` in the directory set by the TOKENIZER_DIR environment variable. The file is
    read once on the driver, and the lookup tables are shipped to tasks as a few megabytes of arrays.
    """

    def __init__(self, path: str | None = None):
        config_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if not _is_supported(
            config := json.loads(config_path.read_text(encoding="utf-8"))
        ):
            raise ValueError(f"{config_path} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._joins_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(id_to_token) + 1
        )
        alphabet = [*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_symbol, self._last_symbol = np.zeros(
            (2, max(alphabet) + 1), np.int64
        )
        self._inner_symbol[alphabet] = [
            vocab[chr(code_point)] for code_point in alphabet
        ]
        self._last_symbol[alphabet] = [
            vocab[chr(code_point) + suffix] for code_point in alphabet
        ]

        self._cutter = _build_pre_tokenizer(config)
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        special_lead_bytes = [token.encode()[0] for token in self._special_ids]
        self._is_space = np.isin(np.arange(256), _ASCII_SPACES)
        self._starts_word = ~np.isin(
            np.arange(256),
            [*range(0x21), *_MULTIBYTE_SPACE_LEAD_BYTES, *special_lead_bytes],
        )
        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        # Split just before the last space preceding a word; no word or special token spans that boundary.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._is_space[data[:-1]] & self._starts_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        n_cached = len(self._known_chunks)
        chunks = pc.dictionary_encode(pa.concat_arrays([self._known_chunks, chunks]))
        uncached = chunks.dictionary[n_cached:]
        batches = (
            uncached[s].to_numpy(zero_copy_only=False).tolist()
            for s in iter_slices(uncached, _NEW_CHUNK_BYTES)
        )
        ids_by_chunk = pa.concat_arrays(
            [self._known_ids, *map(self._encode_chunks, batches)]
        )
        self._known_chunks, self._known_ids = (
            chunks.dictionary[:_MAX_KNOWN_CHUNKS],
            ids_by_chunk[:_MAX_KNOWN_CHUNKS],
        )
        ids = ids_by_chunk.take(chunks.indices[n_cached:])
        return lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        if not any(map(self._specials.search, chunks)):
            return self._encode_plain(chunks)
        # Splitting on a capturing group puts the special tokens at odd indices.
        splits = list(map(self._specials.split, chunks))
        plain_ids = iter(
            self._encode_plain(
                [part for parts in splits for part in parts[::2]]
            ).to_pylist()
        )
        part_ids = (
            [
                [self._special_ids[x]] if i % 2 else next(plain_ids)
                for i, x in enumerate(parts)
            ]
            for parts in splits
        )
        return pa.array(
            [list(chain.from_iterable(ids)) for ids in part_ids], self._known_ids.type
        )

    def _encode_plain(self, chunks: list[str]) -> pa.ListArray:
        words_by_chunk = _pre_tokenize(self._cutter, chunks)
        words = list(chain.from_iterable(words_by_chunk))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_symbol[code_points]
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols[word_offsets[1:] - 1] = self._last_symbol[
            code_points[word_offsets[1:] - 1]
        ]

        ids, id_offsets = self._merges.encode(symbols, word_offsets)
        return lists(
            ids.astype(np.int32),
            id_offsets[
                lengths_to_offsets(np.fromiter(map(len, words_by_chunk), np.int64))
            ],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        valid_counts = segment_sums(
            tokens.is_valid().to_numpy(zero_copy_only=False), offsets
        )
        token_lists = lists(tokens.drop_null(), lengths_to_offsets(valid_counts))
        if not self._joins_bytes:
            return pc.binary_join(token_lists, " ")
        joined = pc.binary_join(token_lists, "").to_pylist()
        texts = [
            text.translate(_CODE_POINT_TO_BYTE)
            .encode("latin-1")
            .decode(errors="replace")
            for text in joined
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids``. Special tokens are never inserted, but those present in the text are recognized.

    A null or empty text has no IDs. All rows are preserved, including duplicates. Long texts are not truncated, and
    empty input returns no rows.
    """
    return apply_text_kernel(
        docs, text_col, lambda texts: [tokenizer.encode(texts)], "token_ids ARRAY<INT>"
    )


def decode(
    rows: DataFrame, tokenizer: BytePairTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the decoded text, including special tokens.

    Null and unknown IDs are skipped, and a row with no IDs decodes to an empty string. If the tokenizer defines no
    decoder, the token strings are joined with spaces.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield tokenizer.decode(id_lists[start : start + _DECODE_BATCH_SIZE])

    return rows.withColumn("decoded", F.arrow_udf(apply, "string")(ids_col))


def encode_and_decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, with one round trip to the Python worker."""

    def kernel(texts: pa.Array) -> Columns:
        id_lists = tokenizer.encode(texts)
        return [id_lists, tokenizer.decode(id_lists)]

    return apply_text_kernel(
        docs, text_col, kernel, "token_ids ARRAY<INT>, decoded STRING"
    )
