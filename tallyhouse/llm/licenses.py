"""Detect licenses using an exact set-similarity join between text blocks and templates.

A token is a word bigram. A block matches a template if it contains a given fraction of the template's distinct
tokens. Blocks overlap by half, so any passage of up to half a block is fully contained in one of them.

The join follows PPJoin (Xiao et al., 2008). Tokens are ordered by corpus frequency, rarest first. Two sets with enough
overlap must share a token in their prefixes, so only the prefixes are joined. Length and positional filters prune the
candidates, and the rest are verified. None of the filters produces false negatives.

The texts are read once and never shuffled. Only the positions of tokens that occur in a template are passed downstream.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.batches import iter_words, map_values, encode_utf8
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.literals import create_literal_table

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and treat everything else as a word separator.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_NO_TOKEN = -1

Token = tuple[bytes, bytes]


def _words(text: bytes) -> Iterator[bytes]:
    return iter_words(text.translate(_WORD_TRANSLATION_TABLE))


def _locate_tokens(texts: pa.Array, numbers: Mapping[Token, int]) -> pa.Array:
    rows = []
    for words in map(_words, texts.to_pylist()):
        bigrams = pairwise(chain(words, [b""]))
        token_ids = np.fromiter(map(numbers.get, bigrams, repeat(_NO_TOKEN)), np.int32)
        positions = np.flatnonzero(token_ids != _NO_TOKEN)
        rows.append((len(token_ids), positions, token_ids[positions]))
    fields = {
        "n_words": pa.int64(),
        "place": pa.list_(pa.int64()),
        "token": pa.list_(pa.int32()),
    }
    return pa.array(rows, pa.struct(fields))


def _rank_tokens_by_frequency(doc_tokens: DataFrame, num_tokens: int) -> np.ndarray:
    """Rank tokens by ascending corpus frequency. Collects at most one row per template token to the driver."""
    counts = dict(
        doc_tokens.select(explode("token").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return np.argsort(
        np.argsort([counts.get(token, 0) for token in range(num_tokens)], kind="stable")
    ).astype(np.int32)


def _build_blocks(doc_tokens: DataFrame, ranks: np.ndarray, stride: int) -> DataFrame:
    """Build overlapping blocks with their sorted, distinct token ranks in ``tokens`` and positions in ``hits``."""
    stride_index = expr(f"place div {stride}")
    return (
        doc_tokens.select("row", inline(arrays_zip("place", "token")))
        .select(
            "row",
            "place",
            get(lit(ranks), col("token")).alias("token"),
            explode(sequence(greatest(stride_index - 1, lit(0)), stride_index)).alias(
                "block"
            ),
        )
        .groupBy("row", "block")
        .agg(collect_list(struct("place", "token")).alias("hits"))
        .withColumn("tokens", sort_array(array_distinct("hits.token")))
    )


def _find_similar_pairs(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return block-template pairs with at least ``needed`` common tokens, with the intersection in ``shared``."""
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefix_index = templates.select(
        "template",
        "needed",
        size("wanted").alias("template_size"),
        posexplode(prefix).alias("in_template", "token"),
    )
    probes = blocks.select(
        "row",
        "block",
        size("tokens").alias("block_size"),
        posexplode("tokens").alias("in_block", "token"),
    )
    length_filter = col("block_size") >= col("needed")
    prefix_filter = col("in_block") <= col("block_size") - col("needed")
    suffix_size = (
        least(
            col("block_size") - col("in_block"),
            col("template_size") - col("in_template"),
        )
        - 1
    )
    candidates = (
        probes.join(broadcast(prefix_index), "token")
        .filter(length_filter & prefix_filter)
        .groupBy("row", "block", "template", "needed")
        .agg((count("*") + F.min(suffix_size)).alias("possible"))
        .filter(col("possible") >= col("needed"))
        .select("row", "block", "template")
    )
    return (
        candidates.join(blocks, ["row", "block"])
        .join(broadcast(templates), "template")
        .withColumn("shared", array_intersect("tokens", "wanted"))
        .filter(size("shared") >= col("needed"))
    )


def _extract_matches(pairs: DataFrame) -> DataFrame:
    """Extract word spans: one covering a notice's shared tokens in the block, or one per occurrence of a phrase."""

    def is_phrase_start(hit: Column) -> Column:
        expected_hits = transform(
            "in_order",
            lambda token, offset: struct(
                (hit["place"] + offset).alias("place"), token.alias("token")
            ),
        )
        return forall(
            expected_hits, lambda expected_hit: array_contains("hits", expected_hit)
        )

    def to_span(start: Column, last_position: Column) -> Column:
        return struct(start.alias("start"), (last_position + 2).alias("end"))

    phrase_starts = F.filter("hits", is_phrase_start)["place"]
    shared_positions = F.filter(
        "hits", lambda hit: array_contains("shared", hit["token"])
    )["place"]
    spans = when(
        col("is_phrase"),
        transform(
            phrase_starts, lambda start: to_span(start, start + size("in_order") - 1)
        ),
    ).otherwise(
        array(to_span(array_min(shared_positions), array_max(shared_positions)))
    )
    containment = size("shared") / size("wanted")
    return pairs.select(
        "row", inline(spans), "label", "is_phrase", containment.alias("containment")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    threshold: float = 0.8,
    block_words: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_words`` and distinct license ``matches`` sorted by position.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), the template's ``label`` and
    ``is_phrase``, and its ``containment``, which is at least the threshold for a notice and 1 for a phrase. No template
    may be longer than half of ``block_words``.

    Long texts are scanned in full. A null or empty text has no words and no matches. Duplicate rows and null ids each
    get their own result, other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    stride = block_words // 2
    template_tokens = [
        list(pairwise(_words(template.text.encode()))) for template in templates
    ]
    if (
        not 0 < threshold <= 1
        or not template_tokens
        or not all(1 <= len(tokens) < stride for tokens in template_tokens)
    ):
        raise ValueError(
            f"Give a threshold above 0 and up to 1, and templates of 2 to {stride} words."
        )
    token_ids = {
        token: token_id
        for token_id, token in enumerate(
            dict.fromkeys(chain.from_iterable(template_tokens))
        )
    }

    locate = partial(_locate_tokens, numbers=token_ids)
    hits = map_values(
        spark,
        locate,
        encode_utf8(text_column),
        "n_words long, place array<long>, token array<int>",
    )
    doc_tokens = documents.select(as_column(id_column).alias("id"), hits.alias("found"))
    doc_tokens = materialize(
        doc_tokens.select(monotonically_increasing_id().alias("row"), "id", "found.*")
    )

    ranks = _rank_tokens_by_frequency(doc_tokens, len(token_ids))
    template_rows = []
    for template_id, (template, tokens) in enumerate(
        zip(templates, template_tokens, strict=True)
    ):
        token_ranks = [int(ranks[token_ids[token]]) for token in tokens]
        unique_ranks = sorted(set(token_ranks))
        min_overlap = (
            len(unique_ranks)
            if template.is_phrase
            else math.ceil(Fraction(str(threshold)) * len(unique_ranks))
        )
        template_rows.append(
            (
                template_id,
                template.label,
                template.is_phrase,
                token_ranks,
                unique_ranks,
                min_overlap,
            )
        )
    schema = "template int, label string, is_phrase boolean, in_order array<int>, wanted array<int>, needed int"

    matches = _extract_matches(
        _find_similar_pairs(
            _build_blocks(doc_tokens, ranks, stride),
            create_literal_table(spark, template_rows, schema),
        )
    )
    match = struct("start", "end", "label", "is_phrase", "containment")
    doc_matches = matches.groupBy("row").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    return doc_tokens.join(doc_matches, "row", "left").select(
        col("id").alias(id_column),
        "n_words",
        coalesce("matches", array()).alias("matches"),
    )
