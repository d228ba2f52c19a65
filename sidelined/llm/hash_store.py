"""Tables of sorted keys on shared storage that Python workers map into memory.

A table is dealt into 256 buckets, each a sorted array of 64-bit keys and an array of values. Workers read through the system's
page cache, so a table larger than a worker's memory can still be searched, and all workers of a machine share the pages.
The folder has to be mounted on every machine.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

BUCKETS = 256


def mounted_path(path: str) -> str:
    """The plain path of a folder given as a path or file: address."""
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"{path} cannot be mapped into memory; name a folder that is mounted on every machine")
    return parsed.path


def save_bucket(folder: str, bucket: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Write one bucket; a repeated task replaces the files by equal ones."""
    os.makedirs(folder, exist_ok=True)
    for name, array in (("keys", keys), ("values", values)):
        part = f"{folder}/.{uuid.uuid4().hex}.npy"
        np.save(part, array)
        os.replace(part, f"{folder}/{bucket}.{name}.npy")


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Put together the rows of each bucket from batches sorted by their column ``bucket``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a and held and held[-1]["bucket"][0].as_py() != bucket[a]:
                yield held[-1]["bucket"][0].as_py(), pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield held[-1]["bucket"][0].as_py(), pa.Table.from_batches(held)


class HashStore:
    """Lookups in a stored table. ``first`` numbers the rows of all buckets in a row."""

    def __init__(self, folder: str):
        self._parts = []
        for b in range(BUCKETS):
            names = [f"{folder}/{b}.{kind}.npy" for kind in ("keys", "values")]
            self._parts.append([np.load(n, mmap_mode="r") for n in names] if os.path.exists(names[0]) else None)
        self.first = np.r_[0, np.cumsum([len(p[0]) if p else 0 for p in self._parts])]

    def find(self, buckets: np.ndarray, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Row number of every key, -1 if absent, and its ``width`` values, 0 if absent."""
        rows, values = np.full(len(keys), -1, dtype=np.int64), np.zeros((len(keys), width))
        order = np.argsort(buckets, kind="stable")
        cuts = np.searchsorted(buckets[order], np.arange(BUCKETS + 1))
        for b, part in enumerate(self._parts):
            at = order[cuts[b] : cuts[b + 1]]
            if part is None or not len(at):
                continue
            place = np.minimum(np.searchsorted(part[0], keys[at]), len(part[0]) - 1)
            hit = part[0][place] == keys[at]
            rows[at[hit]] = self.first[b] + place[hit]
            values[at[hit]] = part[1][place[hit]].reshape(-1, width)
        return rows, values
