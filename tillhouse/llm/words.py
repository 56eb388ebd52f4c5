"""Words and n-gram hashes of many texts at once, for use inside tasks."""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on about this much text at a time, which bounds their memory. No text is ever cut.
SLICE_BYTES = 4 * 2**20
_ROW_BYTES = 64

LOWERCASE_TABLE = bytes(range(256)).lower()

_MAX_BULK_HASH_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows, each with about `max_bytes` of text and at least one row."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    part = (np.cumsum(sizes) - sizes) // max_bytes
    firsts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*firsts, len(texts)]))


def text_bytes(
    texts: pa.Array, translation: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds between them. Null counts as empty."""
    # The arrays made from here live for milliseconds. NumPy would ask for a fresh huge page for each,
    # which in a virtual machine can cost a hundred times the work that is done on it. The switch is
    # private, and only speed depends on it.
    with suppress(AttributeError):
        np._core.multiarray._set_madvise_hugepage(False)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    joined = bytes(memoryview(data or b"")[bounds[0] : bounds[-1]])
    return np.frombuffer(joined.translate(translation), np.uint8), bounds - bounds[0]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each start, with its length, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` has the words from `bounds[t]` to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Split at ASCII white space, after replacing each byte by its entry in `translation`."""
        data, bounds = text_bytes(texts, translation)
        inside = (data != 32) & (data - np.uint8(9) > 4)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(inside & ~joined[1:]) + 1,
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """The number of words before each word in its text."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts)

    def to_arrow(self) -> pa.Array:
        edges = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(edges) - 1, 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(lengths.astype(np.uint64))
        unfinished = np.arange(len(lengths))
        for done in range(0, _MAX_BULK_HASH_BYTES, 8):
            left = lengths[unfinished] - done
            chunk = (
                eight_bytes[self.starts[unfinished] + done]
                & _PREFIX_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[unfinished] = splitmix64_mix(hashes[unfinished] ^ chunk)
            unfinished = unfinished[left > 8]
        for word in unfinished:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def ngram_hashes(self, longest: int) -> Iterator[np.ndarray]:
        """For n from 1 to `longest`, the hash of the n words that end with each word.

        An entry means nothing where the word has fewer than n - 1 words before it in its text.
        """
        grams = hashes = self.hashes()
        yield grams
        for _ in range(longest - 1):
            grams = splitmix64_mix(
                np.roll(grams, 1) * np.uint64(0x9E3779B97F4A7C15) + hashes
            )
            yield grams
