"""Estimate how hard a value is to guess from its minimum-cost segmentation into patterns that attackers try first.

Costs are in bits, the base-2 logarithm of the number of guesses. The model follows Wheeler (2016).
"""

import math
import re
from array import array
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

_BRUTE_FORCE_BITS = math.log2(10)
# For each segment after the first, an attacker must also guess which of the five patterns follows.
_SEGMENT_BITS = math.log2(5)
SHORTEST_WORD, LONGEST_WORD = 3, 24
_MIN_WALK_LENGTH = 3
_MAX_REPEAT_UNIT_LENGTH = 32

# Digits and symbols commonly substituted for letters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# The rows of a US keyboard, unshifted and shifted. Each row starts half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_TURN_BITS = math.log2(len(_NEIGHBOUR_OFFSETS))

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_YEAR_BITS = math.log2(200)
_DATE_BITS = _YEAR_BITS + math.log2(366)
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), bits)
    for pattern, bits in (
        (_YEAR, _YEAR_BITS),
        (rf"(?:{_YEAR}|\d\d)([-/._]?){_MONTH}\2{_DAY}", _DATE_BITS),
        (rf"{_DAY}([-/._]?){_MONTH}\2(?:{_YEAR}|\d\d)", _DATE_BITS),
        (rf"{_MONTH}([-/._]?){_DAY}\2(?:{_YEAR}|\d\d)", _DATE_BITS),
    )
]


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches. Upper or title case adds one bit; other capitals and leet characters add one each."""
    lower = "".join(letter.lower()[0] for letter in value)
    for variant in dict.fromkeys(
        [lower, lower.translate(str.maketrans(_LEET_SUBSTITUTIONS))]
    ):
        for start in range(len(value)):
            for end in range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
            ):
                if rank := ranks.get(variant[start:end]):
                    token = value[start:end]
                    case_bits = (
                        1
                        if token.isupper() or token.istitle()
                        else sum(map(str.isupper, token))
                    )
                    leet_bits = sum(
                        map(str.__ne__, variant[start:end], lower[start:end])
                    )
                    yield Segment(
                        start, end, "word", math.log2(rank + 1) + case_bits + leet_bits
                    )


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(*match.span(1), "date", bits)


def _find_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield runs of a repeated substring. Each costs the bits of the substring plus log2 of the repeat count."""
    for width in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
        for match in re.finditer(rf"(.{{{width}}})\1+", value, re.DOTALL):
            unit = match[1]
            if (
                unit not in (unit + unit)[1:-1]
            ):  # Otherwise a shorter unit produces the same run.
                yield Segment(
                    *match.span(),
                    "repeat",
                    estimate_guess_bits(unit, ranks)
                    + math.log2(len(match[0]) // width),
                )


def _get_step_direction(key: str, next_key: str) -> tuple | None:
    """Return the direction between two characters adjacent on the keyboard or in the alphabet, otherwise None."""
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    row_delta, column_delta, shift_delta = (
        after - before
        for before, after in zip(
            _KEY_POSITIONS[key], _KEY_POSITIONS[next_key], strict=True
        )
    )
    if next_key.isalpha() and ord(next_key) - ord(key) in (-1, 1):
        return 0, ord(next_key) - ord(key), 0
    return (
        (row_delta, column_delta, shift_delta)
        if (row_delta, column_delta) in _NEIGHBOUR_OFFSETS
        else None
    )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield sequences of adjacent keys. The cost covers the starting key, the length and each change of direction."""
    start, turns, direction = 0, 0, None
    for end in range(2, len(value) + 1):
        previous = direction
        direction = _get_step_direction(value[end - 2], value[end - 1])
        if direction is None:
            start, turns = end - 1, 0
            continue
        turns += direction != previous
        if end - start >= _MIN_WALK_LENGTH:
            yield Segment(
                start,
                end,
                "walk",
                math.log2(len(_KEY_POSITIONS) / 2 * (end - start)) + turns * _TURN_BITS,
            )


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find the words, dates, repeats and keyboard walks in a value. ``ranks`` maps lowercase words to 1-based ranks."""
    return chain(
        _words(value, ranks),
        _find_dates(value),
        _find_repeats(value, ranks),
        _find_keyboard_walks(value),
    )


def make_brute_force_segment(start: int, end: int) -> Segment:
    return Segment(start, end, "brute force", (end - start) * _BRUTE_FORCE_BITS)


def total_bits(segments: list[Segment]) -> float:
    return sum(segment.bits for segment in segments) + _SEGMENT_BITS * max(
        len(segments) - 1, 0
    )


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the patterns and brute-force spans that cover the value at minimum cost, in time linear in its length."""
    segments_by_end: dict[int, list[Segment]] = {}
    for segment in find_patterns(value, ranks):
        segments_by_end.setdefault(segment.end, []).append(segment)

    # Per prefix: the minimum cost and the start of the last segment, which is brute force unless in ``best_matches``.
    cost = array("d", [0])
    backpointers = array("q", [0])
    best_matches = {}
    # Brute force costs the same for every character, so the best start of such a span does not depend on its end.
    brute_start = 0
    for end in range(1, len(value) + 1):
        brute_segment = make_brute_force_segment(brute_start, end)
        best = min(
            [*segments_by_end.pop(end, ()), brute_segment],
            key=lambda segment: cost[segment.start] + segment.bits,
        )
        cost.append(cost[best.start] + best.bits + _SEGMENT_BITS)
        backpointers.append(best.start)
        if best is not brute_segment:
            best_matches[end] = best
        if cost[end] < cost[brute_start] + brute_segment.bits:
            brute_start = end

    segments, end = [], len(value)
    while end:
        segments.append(
            best_matches.get(end) or make_brute_force_segment(backpointers[end], end)
        )
        end = backpointers[end]
    return segments[::-1]


def estimate_guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Return the cost in bits of the minimum-cost segmentation, or 0 for an empty value."""
    return total_bits(find_min_cost_segments(value, ranks))
