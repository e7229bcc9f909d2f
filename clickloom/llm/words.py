"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\x0b\x0c\r"

# For each byte of UTF-8, whether it belongs to a word.
NON_WHITESPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Working arrays are many times the size of their text, and should fit the processor's cache.
CHUNK_BYTES = 2**19


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``CHUNK_BYTES``, with nulls as empty. No text is cut."""
    texts = texts.fill_null("")
    chunk_of_text = _get_offsets(texts)[:-1] // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(chunk_of_text)) + 1), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts[start:stop]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Non-null texts as one run of UTF-8, and the offsets at which they start and end."""
    offsets = _get_offsets(texts)
    content = texts.buffers()[2] or b""
    return bytes(memoryview(content)[offsets[0] : offsets[-1]]), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of ``values`` between consecutive bounds; 0 for an empty run."""
    filled = bounds[:-1] < bounds[1:]
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list of ``values`` between consecutive bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """Where the words of some texts lie.

    Word ``w`` is ``content[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]`` and has
    the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    content: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        """Find the longest runs of word bytes in non-null texts."""
        content, offsets = text_bytes(texts)
        inside = np.frombuffer(b"\0" + content.translate(word_bytes) + b"\0", bool)
        joined = inside[:-1] & inside[1:]
        joined[offsets] = False
        starts = np.flatnonzero(inside[1:] ^ joined)
        ends = np.flatnonzero(inside[:-1] ^ joined)
        return cls(content, offsets, starts, ends, np.searchsorted(starts, offsets))

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """For each word, how many its text has from there on, itself included."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def spellings(self) -> pa.Array:
        """The words as bytes, with A-Z in lower case."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.content))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.content.lower())]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(edges) - 1, 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, with A-Z in lower case, taken eight bytes at a time."""
        padded = self.content.lower() + bytes(8)
        eight_bytes_at = np.ndarray(len(self.content), "<u8", padded, strides=1)

        def piece(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            left = left.astype(np.uint64)
            beyond_word = np.uint64(64) - np.minimum(left, np.uint64(8)) * np.uint64(8)
            return mix64((eight_bytes_at[starts] << beyond_word) + mix64(left))

        lengths = self.ends - self.starts
        hashes = piece(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        bounds = np.append(0, np.cumsum(further))
        word = np.repeat(long, further)
        skip = 8 * (np.arange(len(word)) - np.repeat(bounds[:-1], further) + 1)
        hashes[long] += segment_sums(
            piece(self.starts[word] + skip, lengths[word] - skip), bounds
        )
        return hashes


def _get_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.dtype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = np.frombuffer(
        texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind.itemsize
    )
    return offsets.astype(np.int64)
