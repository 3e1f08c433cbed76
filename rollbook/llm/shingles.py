"""Represent texts as sets of hashed word n-grams (shingles)."""

import numpy as np
import pyarrow as pa
import xxhash

from rollbook.llm.batches import split_words, hash_words

SIGNATURE_WORDS = 8

# Any odd number with well-mixed bits will do; this is 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct word n-grams in each text.

    A text shorter than ``ngram_size`` words yields one shingle; a text without words yields none.
    """
    words, lengths = split_words(texts)
    hashes = hash_words(words.dictionary)
    hashes_by_text = np.split(hashes[words.indices.to_numpy()], np.cumsum(lengths))[:-1]
    return [
        _shingle_set(word_hashes, min(ngram_size, len(word_hashes)))
        for word_hashes in hashes_by_text
    ]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a shingle set. Equal sets have the same fingerprint."""
    return xxhash.xxh3_128_digest(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Return a parity bitmap in which each shingle toggles one bit.

    The Hamming distance of two signatures is a lower bound on the sets' symmetric difference size.
    """
    n_bits = 64 * SIGNATURE_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def _shingle_set(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    n_shingles = len(word_hashes) - ngram_size + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, ngram_size):
        shingles = shingles * _MULTIPLIER + word_hashes[offset : offset + n_shingles]
    ordered = np.sort(shingles.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
