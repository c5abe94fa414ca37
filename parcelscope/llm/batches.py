"""Utilities for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Index arrays use tens of bytes per byte of text, so text is processed in slices of this size.
SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` in `column`, plus one extra row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(run_bounds(cumulative_bytes // max_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches sorted by the numeric `keys` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = run_bounds(*[table[key].to_numpy() for key in keys])[-2]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all `columns`, plus the end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def unpack_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_texts(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from `data` and `offsets` without copying `data`."""
    offset_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def pack_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """A batch of tokenised texts. Text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def passages(self, start_word: np.ndarray, stop_word: np.ndarray) -> pa.StringArray:
        """Return the text of each range `[start_word, stop_word)`, preserving inner whitespace."""
        starts = self.starts[start_word]
        lengths = self.ends[stop_word - 1] - starts
        return pack_texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def each(self) -> pa.StringArray:
        """Return each word as a separate string."""
        indices = np.arange(len(self.starts))
        return self.passages(indices, indices + 1)

    def only(self, mask: np.ndarray) -> "Words":
        """Return the words where `mask` is true."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.bounds],
        )

    def single_spaced(self) -> "Words":
        """Copy the words to a new buffer, with a single space between the words of each text."""
        space_before = np.ones(len(self.starts) + 1, np.int64)
        space_before[self.bounds] = 0
        lengths = self.ends - self.starts
        data = self.data[concat_ranges(self.starts, lengths + space_before[1:])]
        data[is_space(data)] = 0x20
        starts = lengths_to_offsets(lengths + space_before[1:])[:-1]
        return Words(data, starts, starts + lengths, self.bounds)

    def joined(self) -> pa.StringArray:
        """Return each text's words joined by single spaces."""
        normalised = self.single_spaced()
        return pack_texts(
            normalised.data,
            np.append(normalised.starts, len(normalised.data))[self.bounds],
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = unpack_texts(texts)
    is_word_byte = ~is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
