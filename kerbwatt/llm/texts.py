"""Vectorised tokenisation and 64-bit word and shingle hashing over a contiguous text buffer."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbwatt.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)

# Character classes. Values >= DIGIT are word characters, and values >= LOWER are letters.
SPACE, SYMBOL, PUNCTUATION, DIGIT, ACCENT, LOWER, UPPER = range(7)

# Unicode classifies these as punctuation, but in prose they act as symbols.
_SYMBOL_MARKS = "#%&*/@\\_"

_MAX_VECTORISED_WORD_LENGTH = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _char_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] == "L":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "P" and character not in _SYMBOL_MARKS:
        return PUNCTUATION
    return {"N": DIGIT, "M": ACCENT}.get(category[0], SYMBOL)


@cache
def _char_class_table() -> np.ndarray:
    # The first four Unicode planes contain all letters and digits.
    return np.array(
        [_char_class(chr(code_point)) for code_point in range(0x40000)], np.uint8
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _char_class_table().take(code_points, mode="clip")


class TextBlock:
    """Newline-terminated texts concatenated into one UTF-8 buffer. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        filled = texts.cast(pa.large_string()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(filled, empty, newline).buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data, np.uint8, self.bounds[-1])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def code_points(self) -> np.ndarray:
        """The block decoded to Unicode code points."""
        return np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the block to character offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def classify(self, classifier: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Label each byte with the 8-bit class that ``classifier`` assigns to its character."""
        table = classifier(np.arange(256)).tobytes()
        classes = np.frombuffer(bytearray(self.data).translate(table), np.uint8)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[non_ascii]
        code_points = np.frombuffer(str(encoded, "utf-8").encode("utf-32-le"), "<u4")
        classes[non_ascii] = classifier(code_points)[np.cumsum(encoded >= 0xC0) - 1]
        return classes

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class at each byte position."""
        return self.classify(classify_code_points)

    @cached_property
    def _octets(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def load(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian ``uint64``."""
        return self._octets[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]

    def _runs(self, mask: np.ndarray) -> WordSpans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))

    def visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def spaced_words(self) -> WordSpans:
        """Return word spans split on ASCII whitespace, including punctuation."""
        return self._runs(self.visible())

    def bare_words(self) -> WordSpans:
        """Return spans of consecutive letters, digits and combining marks."""
        return self._runs(self.kinds >= DIGIT)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a block; ``bounds`` holds each text's offsets into the spans."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        block = self.block
        starts = self.starts
        sizes = self.sizes
        hashes = mix64(
            block.load(starts, sizes) + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_LENGTH, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ block.load(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(block.data[starts[i] : self.ends[i]])
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle hashes, in order and with duplicates, and the row offsets."""
        return shingle_hashes(self.hashes, self.bounds, width)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix64(combined)


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's ``width``-word shingles. A shorter non-empty row yields one shingle."""
    counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(counts)) * (width - 1)
    padded = np.zeros(len(hashes) + len(counts) * (width - 1), np.uint64)
    padded[concat_ranges(starts, counts)] = hashes
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return ngram_hashes(padded, width)[concat_ranges(starts, sizes)], sizes_to_offsets(
        sizes
    )
