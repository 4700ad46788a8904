"""Group near-duplicate texts by their SimHash fingerprints.

Fingerprints are deduplicated before the search, so a large group of duplicates costs the same as one document.
Only ids and fingerprints are shuffled to find the groups.
"""

from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.batches import iter_words, map_values, encode_utf8
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hamming import find_spanning_edges
from tallyhouse.llm.rows import select_one_row_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
# Small enough that a batch's per-bit counts fit in 16 bits.
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text with too few words forms a single shingle, and a text with no
    words has fingerprint 0.
    """
    words = iter_words(text.lower())
    first_shingle = list(islice(words, shingle_words))
    iterators = tee(chain(first_shingle, words), len(first_shingle))
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    identifier = as_column(id_column)
    return struct(
        identifier.isNull().alias("lacks_id"),
        identifier.alias("id"),
        xxhash64(encode_utf8(text_column)).alias("text_hash"),
    )


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = map_values(
        documents.sparkSession, fingerprint_batch, encode_utf8(text_column), "long"
    )
    keyed = documents.select(
        _row_key(id_column, text_column).alias("key"), fingerprints.alias("fingerprint")
    )
    return materialize(keyed)


def _components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its connected ``component``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    return distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives. Long
    texts are not truncated. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows each produce an output row. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored; empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(
        documents, shingle_words, id_column, text_column
    )
    components = materialize(_components(fingerprints, max_distance))
    component_ids = materialize(
        components.groupBy("component").agg(F.min("key.id").alias("component_id"))
    )
    labeled = lookup_join(
        components, component_ids, "component", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    members = lookup_join(
        fingerprints, materialize(labeled), "fingerprint", spread_by="key"
    )
    return members.select(col("key.id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, with all columns unchanged.

    Exactly one row per group is kept, even with null ids or duplicate rows.
    """
    components = _components(
        _fingerprint_documents(documents, shingle_words, id_column, text_column),
        max_distance,
    )
    min_keys = components.groupBy("component").agg(F.min("key").alias("key"))
    return select_one_row_per_key(documents, _row_key(id_column, text_column), min_keys)
