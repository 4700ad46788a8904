"""Byte-pair encoding of one word in a single pass, by dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding the pair's text alone
yields the same two tokens. Each prefix of a word therefore has exactly one possible last token: the token ending there
that is compatible with the last token of the preceding prefix (van Antwerpen and Neubeck, 2024).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

# Sentinel that precedes the first token of a word. Every token is compatible with it.
WORD_START = -1
# The rank of a base token, which is not produced by any merge.
GIVEN = -1
# Byte-level vocabularies map bytes to code points below this value. Adding it marks a byte as the end of a word.
WORD_END_SHIFT = 0x200
_PAIR_CACHE_SIZE = 300_000


class MergeTable:
    """The ranked merges of a byte-level vocabulary, and an automaton that finds the tokens ending at any byte.

    ``spellings`` maps each reachable token to its text, and ``origin`` maps it to its merge's ``(rank, left, right)``.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        word_end: str = "",
    ):
        self.end_shift = WORD_END_SHIFT if word_end else 0
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._known: dict[int, dict[int, bool]] = defaultdict(dict)
        self._tested = 0

        token_texts = {ids[byte]: byte for byte in ids if len(byte) == 1}
        token_texts |= {
            ids[byte + word_end]: self._ended(byte) for byte in token_texts.values()
        }
        self.origin = {token: (GIVEN, token, token) for token in token_texts}
        defined_tokens = set(token_texts)
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                ids[left_text],
                ids[right_text],
                ids[left_text + right_text],
            )
            if not defined_tokens.issuperset((left, right)):
                raise ValueError(
                    f"The merge of {left_text!r} and {right_text!r} comes before that of a part."
                )
            defined_tokens.add(token)
            # A merge is unreachable if an earlier merge always consumes part of its inputs.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self.origin[token] = (rank, left, right)
                self._rank_of_pair[left, right] = rank

        self.spellings = token_texts
        self._suffixes = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self.end_shift)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, meaning no merge would cross the boundary between them.

        Their merges are undone in reverse order. At each step, the two subtokens at the boundary would have been
        merged if their merge ranks before the one just undone. On equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self.origin[left],
                self.origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank != GIVEN:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _test_pair(self, left: int, right: int) -> bool:
        if self._tested >= _PAIR_CACHE_SIZE:
            self._known.clear()
            self._tested = 0
        self._tested += 1
        compatible = self._known[right][left] = left == WORD_START or self._stay_apart(
            left, right
        )
        return compatible

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word, given in the vocabulary's byte-level alphabet, to token ids in linear time."""
        pair_cache = self._known
        # For each prefix length, store the last token and a backpointer to the prefix before that token.
        last_tokens = [WORD_START]
        backpointers = [0]
        prefix_length = 0
        for end_index, (token, length) in self._suffixes.iter(self._ended(word)):
            if end_index == prefix_length:
                start = end_index + 1 - length
                compatible = pair_cache[token].get(last_tokens[start])
                if compatible or (
                    compatible is None and self._test_pair(last_tokens[start], token)
                ):
                    last_tokens.append(token)
                    backpointers.append(start)
                    prefix_length += 1

        ids, end = [], len(word)
        while end:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]
