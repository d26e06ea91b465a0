"""Vectorized NumPy operations on text batches, so tasks never loop over words in Python."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 2 * 2**20

# Lookup tables marking the byte values that can be part of a word.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
NOT_PUNCTUATION = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def joined(cls, arrays: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from Arrow strings or binaries, treating nulls as empty."""
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = strings.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
            : len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum `weights` by row. It must be aligned element-wise with `values`."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), dtype)
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged.of_lengths(self.values[mask], self.sums(mask, np.int64))

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def split(self, num_chunks: int) -> Iterator["Ragged"]:
        """Yield `num_chunks` views over contiguous row ranges."""
        for i in range(num_chunks):
            offsets = self.offsets[
                len(self) * i // num_chunks : len(self) * (i + 1) // num_chunks + 1
            ]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def ended_by(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def as_binaries(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `size` bytes of `column` plus one row.

    Unused memory is released to the OS after each batch. Python workers are reused across tasks
    and would otherwise each hold on to their peak memory allocation.
    """
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(run_start_mask((np.cumsum(lengths) - lengths) // size))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
        # The system pool is the C allocator, which NumPy and the tokenizer use too.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the UTF-8 bytes of each text, lowercasing ASCII letters only."""
    return Ragged.of_bytes(pc.ascii_lower(texts))


def hash_words(
    texts: Ragged, is_word_byte: np.ndarray = NOT_SPACE, prefix_bytes: int | None = None
) -> Ragged:
    """Return a 64-bit hash of each word in each text, or of its first `prefix_bytes` bytes.

    A word is a run of consecutive bytes for which `is_word_byte` is true.
    """
    delimited = texts.ended_by(ord(" "))
    boundaries = np.flatnonzero(
        np.diff(is_word_byte.take(delimited.values), prepend=False)
    )
    starts, stops = boundaries[0::2], boundaries[1::2]
    lengths = (
        stops - starts
        if prefix_bytes is None
        else np.minimum(stops - starts, prefix_bytes)
    )
    hashes = hash_spans(delimited.values, starts, lengths)
    return Ragged(hashes, np.searchsorted(starts, delimited.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, processed in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunk) + remaining.astype(np.uint64) * GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    tail_offsets = Ragged.of_lengths(
        8 * concat_ranges(np.ones_like(counts), counts), counts
    )
    span_idx = np.repeat(long_spans, counts)
    tail_hashes = hash_chunks(
        starts[span_idx] + tail_offsets.values, lengths[span_idx] - tail_offsets.values
    )
    hashes[long_spans] += tail_offsets.sums(tail_hashes, np.uint64)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO + second)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or `default` if it is missing. `keys` must be sorted."""
    result = np.full(len(query_keys), default, values.dtype)
    # A bitmap of the keys' low bits filters out most missing keys, and searching for the rest in
    # ascending order keeps the table in the CPU cache.
    key_bitmap = np.zeros(2**16, bool)
    key_bitmap[keys.astype(np.uint16)] = True
    candidates = np.flatnonzero(key_bitmap.take(query_keys.astype(np.uint16)))
    candidates = candidates[np.argsort(query_keys[candidates])]
    idx = np.minimum(np.searchsorted(keys, query_keys[candidates]), len(keys) - 1)
    result[candidates] = np.where(
        keys[idx] == query_keys[candidates], values[idx], default
    )
    return result
