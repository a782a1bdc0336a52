"""A set of hashes as a bitmap of fixed size, small enough to broadcast however large the set.

It may hold a hash that was never added, but never misses one that was. Operators use it to
leave out rows that can't matter before a shuffle; what passes is then examined exactly. Once
a corpus fills the bitmap it passes nearly everything: results stay the same, only more rows move.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of a hash that choose its place: 2**29 places take 64 MB.
BITS = 29
#: Hashes of a task that are dealt to the parts of the bitmap at a time.
DEALT_AT_ONCE = 2_000_000
_PART_BITS = 16  # a part's places are numbered by two bytes


def places(hashes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit hash, as an int32."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


class Bitmap:
    """One bit for each place. It travels compressed, so a small set takes little room anywhere."""

    def __init__(self):
        self.bits = np.zeros(1 << (BITS - 3), np.uint8)

    def __getstate__(self):
        return zlib.compress(self.bits, 1)

    def __setstate__(self, state):
        self.bits = np.frombuffer(zlib.decompress(state), np.uint8)


def frequent(docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], least: int = 1) -> Bitmap:
    """The places on which at least ``least`` of all hashes fall, read by :func:`contains`.

    ``hashes_of`` yields the hashes of a batch of ``docs``. They travel as two bytes each, packed
    by part of the bitmap, and each part is counted for itself. No place takes more than
    ``least`` of a packed row, so equal hashes fill no task. At most 2**(BITS - 3) bytes reach
    Spark's driver.
    """

    def deal(held):
        at = np.sort(np.concatenate(held))
        more = np.ones(len(at), bool)
        more[least:] = at[least:] != at[:-least]
        at = at[more]
        part = at >> _PART_BITS
        begin = np.flatnonzero(np.diff(part, prepend=-1))
        edges = 2 * np.append(begin, len(at)).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(edges), pa.py_buffer(at.astype("<u2"))])
        return pa.RecordBatch.from_arrays([pa.array(part[begin]), packed], ["part", "places"])

    def pack(batches):
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(places(hashes))
                size += len(hashes)
                if size >= DEALT_AT_ONCE:
                    yield deal(held)
                    held, size = [], 0
        if size:
            yield deal(held)

    def count(batches):
        part, n = None, None
        for batch in batches:
            parts = batch.column(0).to_numpy()
            edges = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
            for begin, end in zip(edges[:-1], edges[1:]):
                if parts[begin] != part:
                    if part is not None:
                        yield row(part, n)
                    part, n = parts[begin], np.zeros(1 << _PART_BITS, np.int64)
                found = b"".join(batch.column(1).slice(begin, end - begin).to_pylist())
                n += np.bincount(np.frombuffer(found, "<u2"), minlength=len(n))
        if part is not None:
            yield row(part, n)

    def row(part, n):
        bits = zlib.compress(np.packbits(n >= least), 1)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    packed = docs.mapInArrow(pack, "part int, places binary").repartition("part").sortWithinPartitions("part")
    result = Bitmap()
    size = 1 << (_PART_BITS - 3)
    for r in packed.mapInArrow(count, "part int, bits binary").collect():
        result.bits[r.part * size:(r.part + 1) * size] = np.frombuffer(zlib.decompress(r.bits), np.uint8)
    return result


def contains(found: Bitmap, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    at = places(hashes)
    return (found.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
