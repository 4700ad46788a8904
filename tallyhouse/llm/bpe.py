"""Encode texts as the token ids of a byte-level BPE vocabulary, and decode them again, without a shuffle.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers`` library. Texts are split into words by the
file's own normaliser and pre-tokeniser, to match the library on every Unicode character. The ids come from ``merges``.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.batches import map_values, encode_utf8
from tallyhouse.llm.lockstep import LockstepEncoder
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.rows import with_derived_columns
from tallyhouse.sources.folders import Folder

# Longer words are too rare in a batch to benefit from vectorisation, and are faster to encode individually.
_MAX_LOCKSTEP_LENGTH = 24
_ID_BYTES = 4
# Pre-tokenised words never contain a space, so this prefix unambiguously marks an added token.
_ADDED_TOKEN_MARKER = " "
# A visible ASCII character followed by a space is always a word boundary, so it is safe to split there.
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation
_PLAIN_CHUNK_PATTERN = f"^ ?[{_LATIN_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"

ArrayTransform = Callable[[pa.Array], pa.Array]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 and up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _apply_by_mask(
    mask: pa.Array, values: pa.Array, if_true: ArrayTransform, if_false: ArrayTransform
) -> pa.Array:
    """Apply ``if_true`` where the mask is set and ``if_false`` elsewhere, preserving the input order."""
    mask = mask.to_numpy(zero_copy_only=False)
    indices = np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    return pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    ).take(indices)


def _join_with_terminator(strings: pa.Array, terminator: str) -> str:
    """Concatenate the strings, appending ``terminator`` to each."""
    parts = pa.concat_arrays([strings, pa.array([""])])
    return pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), terminator)[
        0
    ].as_py()


def _encode_parts(lists: pa.ListArray, encode: ArrayTransform) -> pa.Array:
    """Encode the parts of each list and concatenate their packed ids. Each distinct part is encoded once."""
    parts = lists.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lists.offsets, encode(parts.dictionary).take(parts.indices)
        ),
        b"",
    )


class _PreTokenizer:
    """Splits texts on whitespace into chunks, then into normalised words in the vocabulary's byte-level alphabet.

    Most chunks are plain: Latin letters with optional trailing punctuation. If the tokenizer's rules map each of those
    two parts to one word, character by character, a much faster translation table derived from the rules is used.
    """

    def __init__(self, definition: dict):
        without_vocabulary = {
            **definition,
            "model": {**definition["model"], "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(without_vocabulary))
        self._normaliser = tokenizer.normalizer
        self._pre_tokeniser = tokenizer.pre_tokenizer
        self._keeps_white_space = bool(self._words(" \t\n\v\f\r"))
        tokens_longest_first = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, tokens_longest_first)) or '(?!)'})"
        )

        probe = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        self._table = {ord(letter): "".join(self._words(letter)) for letter in probe}
        self._table |= str.maketrans(f"{_PUNCTUATION}\n\t", f"{_PUNCTUATION}\n ")
        self._table_holds = (
            all(self._table[ord(letter)] for letter in _LATIN_LETTERS)
            and all(
                self._words(probe + suffix) == [probe.translate(self._table), suffix]
                for suffix in [*_PUNCTUATION, _PUNCTUATION * 2]
            )
            and all(
                token.rstrip(_PUNCTUATION).lstrip(_LATIN_LETTERS)
                for token in tokens_longest_first
            )
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        if self._keeps_white_space:
            return pa.array(
                map(_BEFORE_SPACE.split, texts.to_pylist()), pa.list_(pa.binary())
            )
        return pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        ).view(pa.list_(pa.binary()))

    def _words(self, chunk: str) -> list[str]:
        normalised = (
            chunk if self._normaliser is None else self._normaliser.normalize_str(chunk)
        )
        return [word for word, _ in self._pre_tokeniser.pre_tokenize_str(normalised)]

    def _words_by_table(self, chunks: pa.Array) -> pa.ListArray:
        chunks = chunks.view(pa.string())
        letters = pc.ascii_rtrim(chunks, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(chunks, f" {_LATIN_LETTERS}")
        delimited = pc.ascii_rtrim(
            pc.binary_join_element_wise(letters, punctuation, "\t"), "\t"
        )
        lines = _join_with_terminator(delimited, "\n").translate(self._table)
        return pc.split_pattern(pa.array(lines.splitlines(), pa.string()), " ")

    def _words_by_rules(self, chunks: pa.Array) -> pa.ListArray:
        word_lists = [[] for _ in range(len(chunks))]
        for words, chunk in zip(
            word_lists, chunks.to_numpy(zero_copy_only=False), strict=True
        ):
            for index, segment in enumerate(
                self._added_token.split(chunk.decode(errors="replace"))
            ):
                words += (
                    [_ADDED_TOKEN_MARKER + segment]
                    if index % 2
                    else self._words(segment)
                )
        return pa.array(word_lists, pa.list_(pa.string()))

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. Added tokens are kept whole and prefixed with ``_ADDED_TOKEN_MARKER``."""
        use_table = pc.and_(
            pc.match_substring_regex(chunks.view(pa.string()), _PLAIN_CHUNK_PATTERN),
            self._table_holds,
        )
        return _apply_by_mask(
            use_table, chunks, self._words_by_table, self._words_by_rules
        )


class _Encoder:
    """Encodes batches of texts as lists of token ids. Each distinct word in a batch is encoded once."""

    def __init__(self, definition: dict):
        model = definition["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            model["vocab"], pairs, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            _ADDED_TOKEN_MARKER + token["content"]: [token["id"]]
            for token in definition["added_tokens"]
        }
        self._splitter, self._lockstep = _PreTokenizer(definition), LockstepEncoder(
            self._merges
        )

    def _encode_in_lockstep(self, words: pa.Array) -> pa.Array:
        ids, offsets = self._lockstep.encode(_join_with_terminator(words, " "))
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32) * _ID_BYTES, ids.astype(np.int32))
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])

    def _encode_one_by_one(self, words: pa.Array) -> pa.Array:
        id_lists = (
            self._added.get(word) or self._merges.encode(word)
            for word in words.to_pylist()
        )
        return pa.array([array("i", ids).tobytes() for ids in id_lists], pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        skip_lockstep = pc.or_(
            pc.greater(pc.utf8_length(words), _MAX_LOCKSTEP_LENGTH),
            pc.starts_with(words, _ADDED_TOKEN_MARKER),
        )
        return _apply_by_mask(
            skip_lockstep, words, self._encode_one_by_one, self._encode_in_lockstep
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        return _encode_parts(self._splitter.words(chunks), self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = _encode_parts(
            self._splitter.chunks(texts), self._encode_chunks
        ).to_pylist()
        offsets = np.cumsum([0, *map(len, encoded)]) // _ID_BYTES
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pc.list_value_length(self.encode(texts)).cast(pa.int64())


class _Decoder:
    """Decodes batches of token id lists to the bytes of their texts."""

    def __init__(self, definition: dict):
        vocabulary = definition["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        if definition["decoder"]:
            pieces = {
                token_id: bytes(map(char_to_byte.get, token))
                for token, token_id in vocabulary.items()
            }
        else:
            pieces = {
                token_id: token.encode() for token, token_id in vocabulary.items()
            }
        pieces |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self._ids = pa.array(pieces.keys(), pa.int64())
        self._pieces = pa.array(pieces.values(), pa.binary())
        self._separator = b"" if definition["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(id_lists.flatten().cast(pa.int64()), self._ids)
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        skipped = np.flatnonzero(indices.is_null().to_numpy(zero_copy_only=False))
        offsets = np.r_[0, ends - np.searchsorted(skipped, ends)].astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._pieces.take(indices.drop_null())),
            self._separator,
        )


def _as_text(decoded: Column) -> Column:
    return make_valid_utf8(decoded.cast("string"))


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> dict:
    """Read and validate a tokenizer definition. Only the driver needs access to the file.

    ``folder`` is a local path or a URI, and defaults to the ``TOKENIZER_DIR`` environment variable. Raises
    ``ValueError`` if the definition uses features that cannot be reproduced exactly.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    text = Folder(
        spark, folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    ).read_note(name)
    if not text:
        raise FileNotFoundError(f"There is no tokenizer {name} in {folder}.")
    definition = json.loads(text)
    model = definition["model"]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than byte-level BPE": model["type"] != "BPE"
        or _build_char_to_byte_map().keys() - model["vocab"].keys(),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            option: any(token[option] for token in definition["added_tokens"])
            for option in matching_options
        },
        "white space in added tokens": any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        ),
        "add_prefix_space": '"add_prefix_space": true'
        in json.dumps(definition["pre_tokenizer"]),
        "a decoder other than ByteLevel": definition["decoder"]
        and definition["decoder"]["type"] != "ByteLevel",
    }
    if used := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"The tokenizer {name} uses what is not supported: {', '.join(used)}."
        )
    return definition


def encode(
    documents: DataFrame,
    tokenizer: dict,
    *,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation, padding or extra special tokens.

    A special token's string in a text is encoded as that token. A null or empty text has no ids, and invalid UTF-8 is
    treated as U+FFFD. Rows are encoded independently, so duplicate rows, nulls in other columns and empty input need
    no special handling. An existing ``ids_column`` is overwritten.
    """
    ids = map_values(
        documents.sparkSession,
        _Encoder(tokenizer).encode,
        encode_utf8(text_column),
        "array<int>",
    )
    return documents.withColumn(ids_column, ids)


def count_tokens(
    documents: DataFrame,
    tokenizer: dict,
    *,
    text_column: str = "text",
    count_column: str = "n_tokens",
) -> DataFrame:
    """Add a column with the number of ids that ``encode`` produces, without transferring the ids out of the task."""
    counts = map_values(
        documents.sparkSession,
        _Encoder(tokenizer).count,
        encode_utf8(text_column),
        "long",
    )
    return documents.withColumn(count_column, counts)


def decode(
    documents: DataFrame,
    tokenizer: dict,
    *,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each list of ids, including special tokens.

    With a byte-level decoder, the text is reconstructed and invalid UTF-8 is replaced with U+FFFD. Without a decoder,
    the raw vocabulary tokens are joined by spaces. Null and unknown ids are skipped, and a null list decodes to an
    empty string. An existing ``text_column`` is overwritten.
    """
    text = map_values(
        documents.sparkSession,
        _Decoder(tokenizer).decode,
        as_column(ids_column),
        "binary",
    )
    return documents.withColumn(text_column, _as_text(text))


def encode_and_decode(
    documents: DataFrame, tokenizer: dict, *, text_column: str = "text"
) -> DataFrame:
    """Add the ``ids`` from ``encode`` and the ``decoded`` text from ``decode``, using one Python worker, not two."""
    encoder = _Encoder(tokenizer)
    decoder = _Decoder(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    result = map_values(
        documents.sparkSession,
        round_trip,
        encode_utf8(text_column),
        "ids array<int>, decoded binary",
    )
    return with_derived_columns(
        documents,
        result,
        lambda struct: {"ids": struct["ids"], "decoded": _as_text(struct["decoded"])},
    )
