"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rateloom.llm.batches import texts_of
from rateloom.llm.hashing import mix, prefix_sums, range_hashes

BLOCK_BYTES = 1 << 19  # text worked on at once, unless a single one is longer
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch in blocks of bounded size, each with the row it starts at."""
    texts = texts_of(batch.column(column))
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, texts[start:]


class Words:
    """The words of a block of texts, A-Z lower-cased.

    ``part_of_word`` tells for each byte value whether it belongs to words;
    the line feed, which is put between texts, must not. ``data`` holds the
    bytes, ``starts`` and ``ends`` the words in them, ``text`` the number of
    the text that each word is from.
    """

    def __init__(self, texts: list[bytes], part_of_word: np.ndarray):
        self.data = np.frombuffer(b"\n".join(texts).translate(LOWER), np.uint8)
        inside = np.concatenate([[False], part_of_word[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
        self.counts = np.diff(np.searchsorted(self.starts, ends_of_texts), prepend=0)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        return range_hashes(prefix_sums(self.data), self.starts, self.ends)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` words in a row."""
    found = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for i in range(length):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(found)])
    return found
