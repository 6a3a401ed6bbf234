"""NumPy views over the Arrow batches passed to tasks, split into size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 16


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_binary(
        cls, array: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype`` values. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data_buffer]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def chunks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below ``max_size``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // max_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_text_chunks(
    arrays: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield chunks of about ``max_bytes`` without splitting any text. Nulls become empty strings."""
    batches = (pa.record_batch({"text": array}) for array in arrays)
    return (texts for _, texts in iter_document_chunks(batches, max_bytes))


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(rows, texts)`` chunks of about ``max_bytes`` without splitting any text. Null texts become empty.

    Python workers are reused across tasks, so unused Arrow memory is released to the OS after the last chunk.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for row_slice in chunks(sizes, max_bytes):
            yield batch[row_slice], batch["text"][row_slice].fill_null("").cast(
                pa.string()
            )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the dictionary of distinct words and each text's indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return encoded.dictionary, RaggedArray(
        indices[is_word], lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )
