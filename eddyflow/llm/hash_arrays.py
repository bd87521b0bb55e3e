"""Large tables of 64-bit keys that Spark writes and workers map into memory.

The keys are hashes, so equal ranges of them hold about equally many.  Each range is one
part: a file of sorted keys and one of values in the shared checkpoint folder.  A worker
maps the parts it needs and reads only the pages that its lookups touch.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.session import run_folder


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each key's rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first, axis=0)


@dataclass
class HashArrays:
    """``folder`` holds a part for each range of keys; ``rows`` has their lengths.

    A key's position counts through all parts, so it can serve as a small number for it.
    """

    folder: str
    rows: list[int]
    totals: list[float]
    parts: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"parts": {}}

    def part(self, number: int) -> list[np.ndarray]:
        if number not in self.parts:
            store, path = fs.FileSystem.from_uri(f"{self.folder}/{number}")
            with tempfile.TemporaryDirectory() as near:  # what is mapped stays readable after its removal
                if not isinstance(store, fs.LocalFileSystem):  # mapping needs a file on this machine
                    fs.copy_files(path, near, source_filesystem=store)
                    path = near
                self.parts[number] = [np.load(f"{path}/{x}.npy", mmap_mode="r") for x in ("keys", "values")]
        return self.parts[number]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position (-1 if missing) and values (0 if missing) of sorted keys."""
        at, values = np.full(len(keys), -1), np.zeros((len(keys), len(self.totals)))
        before = np.cumsum([0, *self.rows])
        ends = np.searchsorted(part_of(keys, len(self.rows)), np.arange(len(self.rows) + 1))
        for number in np.flatnonzero(np.diff(ends)):
            if self.rows[number]:
                there, stored = self.part(int(number))
                asked = slice(ends[number], ends[number + 1])
                near = np.minimum(np.searchsorted(there, keys[asked]), len(there) - 1)
                found = there[near] == keys[asked]
                at[asked] = np.where(found, before[number] + near, -1)
                values[asked] = np.where(found[:, None], stored[near], 0)
        return at, values


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> 32) + 2**31) * parts >> 32


def save_hash_arrays(counts: DataFrame, parts: int, name: str, kind: str = "<f8") -> HashArrays:
    """``counts`` has a bigint ``key`` and numbers; rows of equal keys are added up.

    One shuffle brings each range of keys to one task, which writes its part under another
    name and then renames it, so a repeated task does no harm.  The driver gets one row for
    each part.
    """
    folder = run_folder(counts.sparkSession, name)
    columns = [x for x in counts.columns if x != "key"]

    def saved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = [], []
        for batch in batches:
            keys.append(batch.column("key").to_numpy())
            values.append(np.stack([batch.column(x).to_numpy().astype(kind) for x in columns], axis=1))
        if not keys:
            return
        keys, values = summed(np.concatenate(keys), np.concatenate(values))
        number = int(part_of(keys[:1], parts)[0])
        store, path = fs.FileSystem.from_uri(folder)
        own = f"{path}/{uuid.uuid4().hex}"
        store.create_dir(own)
        for what, array in (("keys", keys), ("values", values)):
            with store.open_output_stream(f"{own}/{what}.npy") as out:
                np.save(out, array)
        if store.get_file_info(f"{path}/{number}").type == fs.FileType.NotFound:
            store.move(own, f"{path}/{number}")
        totals = values.sum(axis=0, dtype=float).tolist()
        yield pa.record_batch([pa.array([number]), pa.array([len(keys)]), pa.array([totals])], ["part", "rows", "totals"])

    part = F.shiftright((F.shiftright("key", 32) + 2**31) * parts, 32).cast("int")
    placed = counts.repartitionById(parts, part)
    written = placed.mapInArrow(saved, "part long, rows long, totals array<double>").collect()
    rows, totals = [0] * parts, [0.0] * len(columns)
    for row in written:
        rows[row["part"]] = row["rows"]
        totals = [a + b for a, b in zip(totals, row["totals"])]
    return HashArrays(folder, rows, totals)
