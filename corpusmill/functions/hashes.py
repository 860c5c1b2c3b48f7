"""XXH64 of many texts at once, equal to Spark's ``xxhash64``.

For Arrow UDFs that hash only the distinct texts of a batch. The module is
pickled by value into the Python workers, so executors need no installed copy
of this library to run it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

P1, P2, P3, P4, P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
# The seed of Spark's function.
SEED = np.uint64(42)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _mixed(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _turned(state + words * P2, 31) * P1


def xxhash64(texts: pa.Array) -> np.ndarray:
    """The hash of each text's UTF-8 bytes as a signed 64-bit number; the texts hold no null."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")
    at, sizes = ends[:-1].copy(), np.diff(ends)
    read = lambda which, width, kind: data[at[which, None] + np.arange(width)].view(kind)

    with np.errstate(over="ignore"):
        hashes = np.full(len(sizes), SEED + P5)
        # Texts of 32 bytes and more go through four lanes of eight bytes first.
        long = np.flatnonzero(sizes >= 32)
        lanes = np.tile(np.array([SEED + P1 + P2, SEED + P2, SEED, SEED - P1]), (len(long), 1))
        left = sizes[long] // 32
        while (on := np.flatnonzero(left)).size:
            lanes[on] = _mixed(lanes[on], read(long[on], 32, "<u8"))
            at[long[on]] += 32
            left[on] -= 1
        if len(long):
            merged = sum(_turned(lanes[:, i], bits) for i, bits in enumerate((1, 7, 12, 18)))
            for i in range(4):
                merged = (merged ^ _mixed(np.uint64(0), lanes[:, i])) * P1 + P4
            hashes[long] = merged
        hashes += sizes.astype("uint64")

        # The rest: words of eight bytes, one of four, then single bytes.
        steps = [
            (8, "<u8", lambda h, w: _turned(h ^ _mixed(np.uint64(0), w), 27) * P1 + P4),
            (4, "<u4", lambda h, w: _turned(h ^ (w * P1), 23) * P2 + P3),
            (1, "u1", lambda h, w: _turned(h ^ (w * P5), 11) * P1),
        ]
        for width, kind, step in steps:
            while (on := np.flatnonzero(ends[1:] - at >= width)).size:
                hashes[on] = step(hashes[on], read(on, width, kind)[:, 0].astype("uint64"))
                at[on] += width

        hashes = (hashes ^ (hashes >> np.uint64(33))) * P2
        hashes = (hashes ^ (hashes >> np.uint64(29))) * P3
        return (hashes ^ (hashes >> np.uint64(32))).view("int64")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
