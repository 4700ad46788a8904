"""Hashed character n-grams of a text, weighted by TF-IDF."""

import numpy as np

_FEATURE_BITS = 18
NUM_FEATURES = 2**_FEATURE_BITS

_MAX_NGRAM_LENGTH = 3
_CHARS_PER_CHUNK = 2**20
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _to_code_points(text: bytes) -> np.ndarray:
    """Return lowercase code points with a space at each end, collapsing each run of non-letter ASCII to one space."""
    padded = f" {text.translate(_LETTER_TRANSLATION_TABLE).decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    return code_points[keep_mask]


def _hash_chunk_ngrams(code_points: np.ndarray, start: int) -> np.ndarray:
    """Hash the n-grams that start in one chunk of a text to feature indices."""
    chunk = code_points[start : start + _CHARS_PER_CHUNK + _MAX_NGRAM_LENGTH - 1]
    hashes = [chunk * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ chunk[offset:]) * _HASH_MULTIPLIER)
    return np.concatenate(
        [values[:_CHARS_PER_CHUNK] for values in hashes]
    ) >> np.uint32(32 - _FEATURE_BITS)


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of a text's 1- to 3-grams and their counts."""
    code_points = _to_code_points(text)
    if len(code_points) <= _CHARS_PER_CHUNK:
        return np.unique(_hash_chunk_ngrams(code_points, 0), return_counts=True)
    starts = range(0, len(code_points), _CHARS_PER_CHUNK)
    counts = sum(
        np.bincount(_hash_chunk_ngrams(code_points, start), minlength=NUM_FEATURES)
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute smoothed inverse document frequencies."""
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def compute_tf_idf(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's L2-normalised sparse TF-IDF vector, using sublinear term frequency."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features.astype(np.int32), values / np.sqrt(values @ values)
