"""Words, word hashes and word shingles of UTF-8 texts.

A word is a maximal run of bytes that are not ASCII white space. Texts are
handled as bytes: ``bytes.lower`` and ``bytes.split`` touch ASCII only, so the
result doesn't depend on Unicode tables.
"""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(29)


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word.

    Long words aren't remembered and a full table is emptied by ``of``, so
    memory stays bounded whatever the vocabulary.
    """

    LIMIT = 1 << 18

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order."""
    n = max(0, len(words) - width + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed ^= words[k : k + n]
        mixed *= MIX
        mixed ^= mixed >> FOLD
    return mixed


def shingle_set(text: bytes | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's word shingles.

    A text with fewer than ``width`` words has its whole word sequence as the
    one shingle; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(ngram_hashes(hashes.of(words), min(width, len(words))))
