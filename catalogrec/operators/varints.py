"""Varint encoding for lists of small integers, used to reduce the size of large shuffles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode_varints(values: np.ndarray, list_starts: np.ndarray) -> pa.Array:
    """Encode lists of non-negative integers with seven data bits and a continuation bit per byte."""
    byte_widths = np.searchsorted(128 ** np.arange(1, 9), values, "right") + 1
    value_offsets = np.append(0, np.cumsum(byte_widths))
    encoded = np.empty(value_offsets[-1], np.uint8)
    write_positions = value_offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[write_positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        write_positions = write_positions[has_more] + 1
    list_offsets = np.append(value_offsets[list_starts], len(encoded)).astype(np.int32)
    buffers = [None, pa.py_buffer(list_offsets), pa.py_buffer(encoded)]
    return pa.Array.from_buffers(pa.binary(), len(list_starts), buffers)


def decode_varints(encoded_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``encode_varints`` output into a flat array of values and the list offsets into it."""
    encoded = np.frombuffer(b"".join(encoded_lists.to_pylist()), np.uint8)
    value_ends = np.flatnonzero(encoded < 128)
    values = encoded[value_ends].astype(np.int64)
    byte_widths = np.diff(value_ends, prepend=-1)
    for offset_from_end in range(1, byte_widths.max()):
        pending = np.flatnonzero(byte_widths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | encoded[value_ends[pending] - offset_from_end] & 127
        )
    list_offsets = np.append(0, np.cumsum(pc.binary_length(encoded_lists).to_numpy()))
    return values, np.searchsorted(value_ends, list_offsets)
