"""What the text operators share: stored intermediate results, and words and shingles as numpy arrays."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nestloom.session import new_work_dir

#: Bytes of text that a worker turns into arrays at a time; a longer text is taken alone.
CHUNK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_powers = [np.ones(1, np.uint64)] * 2


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``; a local session without one gets its own."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nestloom-"))
    return new_work_dir(spark, purpose)


@contextmanager
def passing(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder for tables that are needed for a while only; it goes at the end."""
    path = work_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """``df`` written once to shared storage and read back, so later steps neither recompute it nor need its lineage.

    It gets a folder of its own, or one named ``purpose`` in ``folder``.
    """
    path = f"{folder}/{purpose}" if folder else work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``size`` bytes together."""
    start = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > size:
            yield start, i
            start, held = i, 0
        held += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed uint64 for each value (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mixed(np.arange(1, 257))


def _powers_to(n: int) -> list[np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64; a worker keeps them."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(n + n // 4, base, np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, one after another, and how many each text has.

    Words are runs of characters other than blank, tab and line breaks, with
    A-Z lower-cased. A word's hash is a polynomial in its bytes, so all words
    are hashed together.
    """
    buffer = np.frombuffer((b"\n".join(texts) + b"\n").lower(), np.uint8)
    blank = _BLANK[buffer]
    change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        change = np.append(0, change)
    starts, ends = change[::2], change[1::2]
    up, down = _powers_to(len(buffer))
    total = np.cumsum(_VALUES[buffer] * up[: len(buffer)], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    borders = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    sizes = np.diff(np.searchsorted(starts, borders), prepend=0)
    return mixed((total[ends - 1] - before) * down[starts]), sizes


def shingles(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of all texts, one after another, and how many each text has.

    A text of fewer words has one shingle of all its words; one without words
    has none.
    """
    ids, sizes = word_hashes(texts)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(ids))  # words from here to the end of the text
    code = ids.copy()
    for j in range(1, width):
        code *= np.uint64(_BASE)
        code[: len(ids) - j] += np.where(left[: len(ids) - j] > j, ids[j:], np.uint64(0))
    keep = left >= width
    keep[(ends - sizes)[sizes > 0]] = True
    return mixed(code[keep]), np.where(sizes, np.maximum(sizes - width + 1, 1), 0)
