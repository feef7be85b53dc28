"""Tokenize batches of texts into NumPy arrays, so tasks avoid creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables that flag which bytes are part of a word. Non-ASCII bytes always are.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(
    offsets: np.ndarray, data: np.ndarray | bytes
) -> pa.LargeStringArray:
    """Build an Arrow string array from offsets and UTF-8 bytes, without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_utf8_buffer(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return a buffer of all texts, each followed by `terminator`, and their offsets. Nulls are treated as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = pc.binary_length(encoded).to_numpy() + len(terminator)
    return terminator.join(
        [*encoded.to_numpy(zero_copy_only=False), b""]
    ), counts_to_offsets(lengths)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values *= _ODD_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window to one value by combining two smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` hashes."""
    return _reduce_windows(
        hashes, width, lambda left, right: _mix_bits(left * _ODD_MULTIPLIER + right)
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    return _reduce_windows(values, width, np.minimum)


class WordBatch:
    """A batch of tokenized texts, with words indexed across the whole batch. Null texts have no words.

    Word i is `data[starts[i]:ends[i]]`, and text t covers word indices `bounds[t]` to `bounds[t + 1]` (exclusive).
    If `lower` is set, ASCII letters are lowercased.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NON_WHITESPACE,
        lower: bool = False,
    ) -> None:
        self._texts = texts
        self._original, self.text_offsets = to_utf8_buffer(texts, b" ")
        self.data = self._original.lower() if lower else self._original
        self._in_word = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def as_strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_string_array(
            counts_to_offsets(self.ends - self.starts),
            np.frombuffer(self.data, np.uint8)[self._in_word],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across machines."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = _mix_bits(
            _mix_bits(lengths.astype(np.uint64))
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
            )
            hashes[pending] = _mix_bits(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of `width` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], (self.counts - width + 1).clip(min=0))

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), counts_to_offsets(self.ends - self.starts + 1)

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words from `start` to `end` (exclusive), joined by single spaces."""
        data, offsets = self._single_spaced
        return data[offsets[start] : offsets[end] - 1]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of masked words. Runs never cross texts."""
        continues_run = np.zeros(len(self) + 1, np.bool_)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of masked words as text-relative (start, end) word indices, end exclusive."""
        run_starts, run_ends = self.runs(mask)
        base = self.bounds[self.owners[run_starts]]
        spans = pa.StructArray.from_arrays(
            [run_starts - base, run_ends - base], ["start", "end"]
        )
        return to_list_array(np.searchsorted(run_starts, self.bounds), spans)

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with the masked words and their trailing separators removed."""
        run_starts, run_ends = self.runs(mask)
        text_indices = self.owners[run_starts]
        end_offsets = np.minimum(
            np.append(self.starts, len(self.data))[run_ends],
            self.text_offsets[text_indices + 1] - 1,
        )
        removed_lengths = end_offsets - self.starts[run_starts]
        keep_mask = np.ones(len(self.data), np.bool_)
        keep_mask[self.text_offsets[1:] - 1] = False
        keep_mask[concat_ranges(self.starts[run_starts], removed_lengths)] = False
        lengths = np.diff(self.text_offsets) - 1
        np.subtract.at(lengths, text_indices, removed_lengths)
        texts = to_string_array(
            counts_to_offsets(lengths),
            np.frombuffer(self._original, np.uint8)[keep_mask],
        ).cast(pa.string())
        return pc.if_else(self._texts.is_valid(), texts, None)
