"""Byte-aligned variable-length encoding of unsigned 32-bit integers, with lengths stored in separate control bytes.

Each value takes one to four little-endian data bytes. Each control byte packs four 2-bit codes (length minus one),
least significant bits first. This is the layout from Lemire, Kurz and Rupp, "Stream VByte" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillhouse.llm.batches import RaggedArray, lengths_to_offsets

_VALUE_DTYPE = np.dtype("<u4")
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of which of the 16 bytes of its four values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)
_DATA_SIZES = _STORED_BYTE_MASKS.sum(axis=1)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, _VALUE_DTYPE)
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for max_value in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(values)] += values > max_value
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        values.view(np.uint8)[_stored_byte_indices(control, len(values))].tobytes(),
    )


def encode_rows(rows: RaggedArray) -> Iterator[tuple[bytes, bytes]]:
    """Encode all rows in one vectorized pass. Equivalent to calling ``encode`` on each row."""
    # Zero-pad each row to fill its last control byte. Each zero takes one data byte, which is trimmed from the output.
    padding = -rows.lengths % 4
    control, data = encode(
        np.insert(rows.values, np.repeat(rows.offsets[1:], padding), 0)
    )
    control_offsets = lengths_to_offsets((rows.lengths + padding) // 4)
    data_offsets = lengths_to_offsets(
        _DATA_SIZES.take(np.frombuffer(control, np.uint8))
    )[control_offsets]
    return zip(
        (control[start:end] for start, end in pairwise(control_offsets.tolist())),
        (
            data[start:end]
            for start, end in zip(
                data_offsets.tolist(), (data_offsets[1:] - padding).tolist()
            )
        ),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values, using one table lookup per control byte to find each data byte's output position."""
    byte_indices = _stored_byte_indices(np.frombuffer(control, np.uint8), count)
    if len(control) != control_size(count) or len(byte_indices) != len(data):
        raise ValueError("The control bytes do not match the data")
    values = np.zeros(count, _VALUE_DTYPE)
    values.view(np.uint8)[byte_indices] = np.frombuffer(data, np.uint8)
    return values


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return _STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count].nonzero()[0]
