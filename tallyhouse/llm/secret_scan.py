"""Detect and redact passwords and keys in text.

Patterns such as ``password = ...`` or ``https://user:...@`` identify candidate credentials, and ``guess_cost``
separates hard-to-guess values from placeholders and prose. Three formats are reported regardless of guess cost:
long assigned values, cloud access key ids and long hexadecimal numbers.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, length, make_valid_utf8

from tallyhouse.llm.batches import Batches, map_batches, map_values, encode_utf8
from tallyhouse.llm.guess_cost import LONGEST_WORD, SHORTEST_WORD, estimate_guess_bits
from tallyhouse.llm.rows import ROW_COLUMN, with_derived_columns

MIN_BITS = 26.0
DICTIONARY_WORDS = 30_000

# Common passwords and placeholder words, most frequent first.
COMMON_WORDS = (
    "password secret admin test example changeme your here token key api pass user root default none null true false "
    "welcome login letmein guest master dummy sample placeholder redacted hidden insert enter replace value string "
    "required optional iloveyou monkey dragon football baseball sunshine princess shadow hunter summer winter hello "
    "foo bar baz"
).split()


@dataclass(frozen=True)
class _DetectionRule:
    """A regex whose last matched group captures a candidate value, and the criteria for reporting it as a secret."""

    kind: str
    pattern: str
    min_length: int
    by_shape: bool = False


_CREDENTIAL_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
_DELIMITERS = r"""\s"'`,;&<>(){}\[\]"""
# An unquoted value ends at a delimiter and excludes trailing periods. A value followed by a call or subscript is code.
# It is consumed without being captured, so that the search does not restart inside it.
_UNQUOTED_VALUE_PATTERN = rf"""([^{_DELIMITERS}]*[^{_DELIMITERS}.])\.*(?:[\s"'`,;&<)}}\]]|$)|[^{_DELIMITERS}]+"""
_VALUE_PATTERN = rf"""(?:"([^"\s]+)"|'([^'\s]+)'|{_UNQUOTED_VALUE_PATTERN})"""
_DETECTION_RULES = (
    _DetectionRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        by_shape=True,
    ),
    _DetectionRule("access", r"(AKIA[A-Z0-9]{14,})", 18, by_shape=True),
    _DetectionRule("hex", r"([0-9a-f]{16,})", 16, by_shape=True),
    _DetectionRule(
        "credential",
        rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE_PATTERN}""",
        6,
    ),
    _DetectionRule(
        "credential",
        rf"(?:--{_CREDENTIAL_NAME_PATTERN}|(?i:pass(?:word|phrase|code) is:?)) +{_VALUE_PATTERN}",
        6,
    ),
    _DetectionRule("credential", r"://[^\s/:@]*:([^\s/@]+)@", 6),
    _DetectionRule(
        "credential",
        r"(?:Bearer|Authorization: *Basic) +([A-Za-z0-9+/_.~=-]*[A-Za-z0-9=])",
        12,
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in _DETECTION_RULES))
FORMAT_BASED_KINDS = tuple(rule.kind for rule in _DETECTION_RULES if rule.by_shape)

_ANY_RULE_PATTERN = "|".join(rule.pattern for rule in _DETECTION_RULES)
# Placeholders for values stored elsewhere, such as $TOKEN, ${TOKEN}, %TOKEN%, {{token}} or <token>.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_][A-Z0-9_]*|\$?\{.*\}|\$\(.*\)|%\w+%|<.*>|\[.*\]"
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    guess_bits: float
    match_start: int


def find_secrets(
    text: str, ranks: Mapping[str, int], min_bits: float = MIN_BITS
) -> list[Secret]:
    """Return the secrets in ``text``, sorted by start offset and then in ``KINDS`` order.

    A ``credential`` is skipped if a secret with the same span has already been found.
    """
    secrets, seen_spans = [], set()
    for rule in _DETECTION_RULES:
        for match in filter(
            attrgetter("lastindex"), re.finditer(rule.pattern, text, re.ASCII)
        ):
            value = match[match.lastindex]
            span = match.span(match.lastindex)
            if len(value) < rule.min_length or (
                span in seen_spans and not rule.by_shape
            ):
                continue
            bits = estimate_guess_bits(value, ranks)
            if rule.by_shape or (
                bits >= min_bits and not _PLACEHOLDER_PATTERN.fullmatch(value)
            ):
                secrets.append(Secret(rule.kind, *span, bits, match.start()))
                seen_spans.add(span)
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text if it matches any rule, otherwise an empty string. One linear scan rules out most texts."""
    for text, has_match in zip(
        texts,
        pc.match_substring_regex(texts, _ANY_RULE_PATTERN).to_pylist(),
        strict=True,
    ):
        yield text.as_py().decode(errors="replace") if has_match else ""


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].filter(
            pc.invert(pc.match_substring_regex(batch["text"], _ANY_RULE_PATTERN))
        )
        words, counts = pc.value_counts(
            pc.ascii_split_whitespace(texts).flatten()
        ).flatten()
        is_word = pc.match_substring_regex(
            words, rf"^\pL{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
        )
        yield pa.record_batch({"word": pc.utf8_lower(words), "uses": counts}).filter(
            is_word
        )


def build_corpus_dictionary(
    documents: DataFrame, size: int = DICTIONARY_WORDS, *, text_column: str = "text"
) -> list[str]:
    """Return ``COMMON_WORDS`` followed by the most frequent corpus words, so that corpus prose has a low guess cost.

    Texts that match a detection rule are excluded from the counts, so a frequently leaked password cannot become a
    common word. At most ``size`` corpus words are added, and words tied on frequency are all included or all excluded.
    """
    texts = documents.select(
        make_valid_utf8(encode_utf8(text_column).cast("string")).alias("text")
    )
    counts = (
        map_batches(texts, _count_words, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # A top-k would fetch k words from every partition. Derive a cutoff from the few distinct frequencies instead.
    cumulative_words = F.sum("count").over(Window.orderBy(desc("uses")))
    top_frequencies = (
        counts.groupBy("uses")
        .count()
        .withColumn("words", cumulative_words)
        .filter(col("words") <= size)
    )
    top_words = counts.filter(
        col("uses") >= top_frequencies.agg(F.min("uses")).scalar()
    ).collect()
    return [
        *COMMON_WORDS,
        *(word for word, _ in sorted(top_words, key=lambda row: (-row.uses, row.word))),
    ]


def build_word_ranks(dictionary: Sequence[str]) -> dict[str, int]:
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys(map(str.lower, dictionary)), 1)
    }


def scan_secrets(
    documents: DataFrame,
    dictionary: Sequence[str] = COMMON_WORDS,
    *,
    min_bits: float = MIN_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of structs with ``kind``, ``start``, ``end``, ``guess_bits`` and ``match_start``.

    ``start`` and ``end`` (exclusive) are the value's zero-based code point offsets. ``match_start`` is the start of the
    full match, including context such as the assigned name. ``dictionary`` lists words, most frequent first. A
    candidate credential is reported if its guess cost is at least ``min_bits``.

    Long texts and values are scanned in full, and null or empty texts have no secrets. Rows are scanned independently
    and without a shuffle, so duplicate rows, nulls in other columns and empty input need no special handling. An
    existing ``secrets`` column is replaced.
    """
    ranks = build_word_ranks(dictionary)

    def scan_batch(texts: pa.Array) -> pa.Array:
        field_types = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
        secret_type = pa.struct(zip(Secret._fields, field_types, strict=True))
        secrets = [
            find_secrets(text, ranks, min_bits) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(secrets, pa.list_(secret_type))

    return_type = "array<struct<kind: string, start: long, end: long, guess_bits: double, match_start: long>>"
    return documents.withColumn(
        "secrets",
        map_values(
            documents.sparkSession, scan_batch, encode_utf8(text_column), return_type
        ),
    )


def _mask_secrets(text: str, secrets: Sequence[Secret], mask: str) -> str | None:
    parts, masked_end = [], 0
    for secret in secrets:
        if secret.start > masked_end or not parts:
            parts += [text[masked_end : secret.start], mask]
        masked_end = max(masked_end, secret.end)
    return "".join([*parts, text[masked_end:]]) if parts else None


def redact_secrets(
    documents: DataFrame,
    dictionary: Sequence[str] = COMMON_WORDS,
    *,
    mask: str = "[SECRET]",
    min_bits: float = MIN_BITS,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects with ``mask``, merging adjacent or overlapping secrets.

    ``length_column`` names a character count column to recompute for redacted rows. No rows are dropped, and all other
    values, including null texts, are unchanged.
    """
    ranks = build_word_ranks(dictionary)

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidates = _prefilter_texts(texts)
        masked = [
            (
                _mask_secrets(text, find_secrets(text, ranks, min_bits), mask)
                if text
                else None
            )
            for text in candidates
        ]
        return pa.array(masked, pa.string())

    def build_updates(masked: Column) -> dict[str, Column]:
        updates = {text_column: masked} | (
            {length_column: length(masked)} if length_column else {}
        )
        return {
            name: coalesce(value, col(ROW_COLUMN)[name])
            for name, value in updates.items()
        }

    return with_derived_columns(
        documents,
        map_values(
            documents.sparkSession, redact_batch, encode_utf8(text_column), "string"
        ),
        build_updates,
    )
