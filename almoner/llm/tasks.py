"""Helpers for the Python code that runs inside Spark tasks."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from almoner.sources.files import FileSystemClient
from almoner.sources.scratch import new_scratch_path

_SLICE_ROWS = 4096

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        FileSystemClient(spark, zip_path).create_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Unlike strings, bytes can carry invalid UTF-8 to Python."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = 2 << 20
) -> Iterator[list[bytes]]:
    """Yield a batch of ``to_utf8_bytes`` values in slices of about ``slice_bytes`` to bound a task's memory use."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
        size += length
        if size >= slice_bytes or end - start == _SLICE_ROWS or end == len(texts):
            yield texts[start:end].to_pylist()
            start, size = end, 0
            # Arrow would otherwise retain its peak allocation for the worker's lifetime, on top of NumPy's.
            pa.default_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into a single array."""
    lengths = ends - starts
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def derive_keys(seed: int, count: int) -> np.ndarray:
    """Derive ``count`` unsigned 64-bit keys that depend only on the seed, not on the NumPy version."""
    return splitmix64_mix(
        splitmix64_mix(np.full(count, seed % 2**64, np.uint64))
        + np.arange(1, count + 1, dtype=np.uint64)
    )


class UnionFind:
    """Disjoint sets over one task's rows, with vectorized unions. ``roots`` maps each row to its set's smallest index."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
