"""Vectorised version of the dynamic programming algorithm in ``merges``: each step solves every word's next prefix.

A step takes a few array operations regardless of the word count, so this suits batches of many short words.
"""

import numpy as np
import pandas as pd

from tallyhouse.llm.merges import GIVEN, WORD_END_SHIFT, WORD_START, MergeTable

_ALPHABET_SIZE = 2 * WORD_END_SHIFT
# No token string contains a space, so spaces can be used as word delimiters.
_SPACE = ord(" ")
_NO_MERGE_RANK = np.iinfo(np.int32).max


class LockstepEncoder:
    """An array-backed merge table, with a trie of reversed tokens for finding the tokens that end a prefix."""

    def __init__(self, table: MergeTable):
        self._end_shift = table.end_shift
        self._tokens = max(table.spellings) + 1
        self._length, self._next_shorter, self._rank, self._head, self._tail = np.zeros(
            (5, self._tokens), np.int64
        )
        # Transition n leads to state n + 1. Each state stores the longest token matched on the path to it.
        transitions, longest = {}, [WORD_START]
        for token, token_text in sorted(
            table.spellings.items(), key=lambda entry: len(entry[1])
        ):
            state = 0
            for char in reversed(token_text):
                prev_state = state
                state = transitions.setdefault(
                    state * _ALPHABET_SIZE + ord(char), len(longest)
                )
                if state == len(longest):
                    longest.append(longest[prev_state])
            self._length[token], self._next_shorter[token], longest[state] = (
                len(token_text),
                longest[state],
                token,
            )
            self._rank[token], self._head[token], self._tail[token] = table.origin[
                token
            ]
        self._steps = pd.Index(list(transitions))
        self._longest = np.array(longest)

        merged = np.flatnonzero(self._length > 1)
        self._pairs = pd.Index(self._head[merged] * self._tokens + self._tail[merged])
        # A missing pair gets index -1, which selects the sentinel rank appended here.
        self._pair_rank = np.append(self._rank[merged], _NO_MERGE_RANK)

    def _longest_tokens(self, chars: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each character, or ``WORD_START`` at each space."""
        final_states = np.zeros(len(chars), np.int64)
        ends = np.flatnonzero(chars != _SPACE)
        depth = 0
        states = final_states[ends]
        while len(ends):
            states = (
                self._steps.get_indexer(states * _ALPHABET_SIZE + chars[ends - depth])
                + 1
            )
            active = np.flatnonzero(states)
            ends = ends[active]
            states = states[active]
            depth = depth + 1
            final_states[ends] = states
        return self._longest[final_states]

    def _clash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs where a merge would cross the token boundary, by undoing their merges in reverse order."""
        pair_indices, pairs = pd.factorize(left * self._tokens + right)
        conflicts = np.zeros(len(pairs), bool)
        pending = np.flatnonzero(pairs // self._tokens != WORD_START)
        (left, right), rank_limit = (
            np.divmod(pairs[pending], self._tokens),
            _NO_MERGE_RANK,
        )
        while len(pending):
            would_merge = (
                self._pair_rank[self._pairs.get_indexer(left * self._tokens + right)]
                < rank_limit
            )
            conflicts[pending[would_merge]] = True
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            left_is_later = left_rank > right_rank
            active = np.flatnonzero(
                ~would_merge & (left_is_later | (right_rank != GIVEN))
            )
            pending = pending[active]
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)[active]
            left = np.where(left_is_later, self._tail[left], left)[active]
            right = np.where(left_is_later, right, self._head[right])[active]
        return conflicts[pair_indices]

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each word's offsets into them. Every word must be followed by exactly one space."""
        chars = np.frombuffer(f" {words}".encode("utf-16-le"), "<u2").copy()
        in_word = chars != _SPACE
        spaces = np.flatnonzero(chars == _SPACE)
        chars[spaces[1:] - 1] += self._end_shift

        last_tokens = self._longest_tokens(chars)
        ends = spaces[:-1] + 1
        while len(pending := ends):
            while len(pending):
                tokens = last_tokens[pending]
                pending = pending[
                    self._clash(last_tokens[pending - self._length[tokens]], tokens)
                ]
                last_tokens[pending] = self._next_shorter[last_tokens[pending]]
            ends = ends[in_word[ends + 1]] + 1

        is_token_end = np.zeros(len(chars), bool)
        ends = spaces[1:] - 1
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._length[last_tokens[ends]]
            ends = ends[in_word[ends]]
        return last_tokens[is_token_end], np.cumsum(is_token_end)[spaces]
