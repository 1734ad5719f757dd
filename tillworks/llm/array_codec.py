"""Serialize lists of integer arrays, aligned for memory mapping or compressed for a shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence
from mmap import mmap

import numpy as np
import zstandard

ALIGNMENT = 8


def serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize to a length-prefixed JSON header followed by each array, 8-byte aligned."""
    header = json.dumps([(array.dtype.str, len(array)) for array in arrays]).encode()
    length_prefix = len(header).to_bytes(ALIGNMENT, "little")
    parts = [length_prefix, header, *(array.tobytes() for array in arrays)]
    return b"".join(part + bytes(-len(part) % ALIGNMENT) for part in parts)


def deserialize_arrays(buffer: bytes | mmap) -> list[np.ndarray]:
    """Return zero-copy views of the arrays written by ``serialize_arrays``."""
    end = ALIGNMENT + int.from_bytes(buffer[:ALIGNMENT], "little")
    arrays = []
    for dtype, length in json.loads(buffer[ALIGNMENT:end]):
        start = end + -end % ALIGNMENT
        arrays.append(np.frombuffer(buffer, dtype, length, start))
        end = start + arrays[-1].nbytes
    return arrays


def compress(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize like ``serialize_arrays``, but compress each array's byte planes separately."""
    header = json.dumps([(array.dtype.str, len(array)) for array in arrays]).encode()
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [compressor.compress(header + b"\n")]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts.append(compressor.compress(plane.tobytes()))
            # Each block has its own entropy table, which is not worth the cost for a short plane.
            if len(plane) > 256:
                parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def expand(data: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress`` into the original arrays."""
    header, payload = (
        zstandard.ZstdDecompressor().decompressobj().decompress(data).split(b"\n", 1)
    )
    arrays, offset = [], 0
    for dtype, length in json.loads(header):
        itemsize = np.dtype(dtype).itemsize
        planes = np.frombuffer(payload, np.uint8, itemsize * length, offset).reshape(
            itemsize, length
        )
        arrays.append(np.stack(planes, axis=1).ravel().view(dtype))
        offset += itemsize * length
    return arrays
