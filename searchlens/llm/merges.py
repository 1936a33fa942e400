"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if every token and every adjacent pair of tokens encodes to itself
(Berglund and van der Merwe, 2023). All words are therefore tokenized by greedy longest match, all adjacent pairs are
validated in bulk, and only the words that fail validation fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from searchlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

_NO_MERGE_RANK = 2**31 - 1
# Vectorized merging takes one pass over a word per merge, so longer words use the heap-based algorithm.
_MAX_VECTORIZED_SYMBOLS = 64
# Greedy matching takes one pass per symbol, so longer words are split into chunks that are matched together.
_MAX_MATCHED_SYMBOLS = 256


class _PairMap:
    """Hash map from pairs of small integers to integers, with vectorized lookup."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            np.array([left << 32 | right for left, right in entries], np.int64)
        )
        self._values = np.array([*entries.values(), default], np.int64)
        self._as_dict: dict[int, int] | None = None

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(left << 32 | right)]

    def get_one(self, left: int, right: int) -> int | None:
        if self._as_dict is None:
            self._as_dict = dict(zip(self._keys.tolist(), self._values.tolist()))
        return self._as_dict.get(left << 32 | right)


class MergeTable:
    """BPE merge rules for a vocabulary, given in rank order as (left, right, merged) token ids.

    Words are passed and returned as a flat array of token ids with offsets. *Symbols* are the base tokens, which no
    merge produces.
    """

    def __init__(self, merges: Sequence[Sequence[int]], n_tokens: int):
        self._rank_of_pair = _PairMap(
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            _NO_MERGE_RANK,
        )
        left, right, self._made = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self._born, self._left, self._right = np.full((3, n_tokens), -1)
        self._born[self._made], self._left[self._made], self._right[self._made] = (
            ranks,
            left,
            right,
        )
        if np.any(
            (self._born[self._made] != ranks)
            | (np.maximum(self._born[left], self._born[right]) >= ranks)
        ):
            raise ValueError("each merge must make a new token from earlier ones")

        # The trie holds only tokens that encode to themselves, so greedy matching never proposes any others.
        symbols_by_token = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        for (left_id, right_id, token), is_compatible in zip(
            merges, self.compatible(left, right, before=ranks)
        ):
            if (
                is_compatible
                and left_id in symbols_by_token
                and right_id in symbols_by_token
            ):
                symbols_by_token[token] = (
                    symbols_by_token[left_id] + symbols_by_token[right_id]
                )
        transitions, terminal_states = {}, []
        for token_symbols in symbols_by_token.values():
            state = 0
            for symbol in token_symbols:
                state = transitions.setdefault((state, symbol), len(transitions) + 1)
            terminal_states.append(state)
        self._next_state = _PairMap(transitions, 0)
        self._token_at = np.full(len(transitions) + 1, -1)
        self._token_at[terminal_states] = list(symbols_by_token)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        before: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge with a rank below ``before``.

        The merges that produced the two tokens are undone in reverse order. At each step, the subtokens on either side
        of the boundary must not have a merge that precedes the one just undone. On equal rank, the leftmost goes first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._rank_of_pair.get(left, right) < before
            is_compatible[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            split_left = self._born[left] > self._born[right]
            before = np.where(split_left, self._born[left], self._born[right] + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible

    def speculate(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, returning the token that starts at each position, or -1 if none does."""
        tokens = np.full(len(symbols), -1)
        starts = np.flatnonzero(
            concat_ranges(0, np.diff(offsets)) % _MAX_MATCHED_SYMBOLS == 0
        )
        ends = np.append(starts, len(symbols))[1:]
        while (unfinished := starts < ends).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            match_ends = starts + 1
            chunk_ids = np.arange(len(starts))
            positions = starts
            states = np.zeros(len(starts), np.int64)
            while len(chunk_ids):
                states = self._next_state.get(states, symbols[positions])
                positions = positions + 1
                matched = self._token_at[states] >= 0
                tokens[starts[chunk_ids[matched]]] = self._token_at[states[matched]]
                match_ends[chunk_ids[matched]] = positions[matched]
                active = (states > 0) & (positions < ends[chunk_ids])
                chunk_ids = chunk_ids[active]
                positions = positions[active]
                states = states[active]
            starts = match_ends
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose speculative tokenization contains an incompatible adjacent pair."""
        word_ids = offsets_to_parent_indices(offsets)[tokens >= 0]
        candidate_tokens = tokens[tokens >= 0]
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_words = word_ids[
            pair_starts[
                ~self.compatible(
                    candidate_tokens[pair_starts], candidate_tokens[pair_starts + 1]
                )
            ]
        ]
        return failed_words[run_start_mask(failed_words)]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = self.speculate(symbols, offsets)
        failed_words = self.failing_words(tokens, offsets)
        lengths = np.diff(offsets)[failed_words]
        is_short = lengths <= _MAX_VECTORIZED_SYMBOLS
        positions = concat_ranges(offsets[failed_words[is_short]], lengths[is_short])
        tokens[positions] = self._merge_in_lockstep(
            symbols[positions],
            offsets_to_parent_indices(lengths_to_offsets(lengths[is_short])),
        )
        for word_id in failed_words[~is_short]:
            span = slice(offsets[word_id], offsets[word_id + 1])
            tokens[span] = self._merge_from_heap(symbols[span].tolist())
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _merge_in_lockstep(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Run vectorized BPE: each pass applies every word's lowest-rank merge to all its matches, left to right."""
        result = np.full(len(tokens), -1)
        positions = np.arange(len(tokens))
        while len(tokens):
            starts = np.flatnonzero(run_start_mask(word_ids))
            ranks = self._rank_of_pair.get(tokens, np.roll(tokens, -1))
            ranks[starts - 1] = _NO_MERGE_RANK
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens))
            )
            active = min_ranks < _NO_MERGE_RANK
            result[positions[~active]] = tokens[~active]
            matches = np.flatnonzero(active & (ranks == min_ranks))
            # Matches overlap in a run such as "aaaa", so only every other one is merged.
            run_start = np.maximum.accumulate(
                np.where(run_start_mask(matches - np.arange(len(matches))), matches, 0)
            )
            merge_indices = matches[(matches - run_start) % 2 == 0]
            tokens[merge_indices], active[merge_indices + 1] = (
                self._made[ranks[merge_indices]],
                False,
            )
            tokens = tokens[active]
            word_ids = word_ids[active]
            positions = positions[active]
        return result

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        tokens, heap = [*symbols, -1], []
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_rank(pos: int) -> int | None:
            return self._rank_of_pair.get_one(tokens[pos], tokens[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:-1]
