"""Whole numbers and words as short byte strings, for columns that are shuffled or stored in bulk."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers of 0 or more. Their bytes are sorted by weight first, so that zeros stand together."""
    return squeeze(np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(unsqueeze(packed), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending numbers by their differences."""
    return pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_sorted(packed: Iterable[bytes]) -> np.ndarray:
    """The numbers of several packed series, one after the other."""
    return np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(unpack(series), dtype=np.uint64) for series in packed)])
