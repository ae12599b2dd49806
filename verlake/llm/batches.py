"""Arrow and numpy helpers for work on batches of text inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verlake.session import fresh_dir, ship_package

NOT_LETTERS = r"[^\p{L}\p{M}]+"
_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))


#: While a step is written: its shuffle files go as soon as it ends, and texts reach Python a few megabytes at a time.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """The session with ``STEP_CONF``; its own settings come back afterwards."""
    before = {k: spark.conf.get(k, None) for k in STEP_CONF}
    for k, v in STEP_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage; the files are on shared storage, so a lost executor
    costs nothing already written.
    """
    path = fresh_dir(spark, name)
    with step_settings(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system; a worker lives on after its task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor; workers give memory back after each task."""
    ship_package(df.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return df.mapInArrow(task, schema)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into row ranges of about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for a, b in pairwise(cuts):
            if b > a:
                yield batch.slice(a, b - a)


def filled(texts: pa.Array) -> pa.Array:
    """Texts with null as the empty text, with 64-bit offsets."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Lower-case letter runs: row of each, index of each into the distinct words, distinct words."""
    clean = pc.utf8_lower(pc.replace_substring_regex(filled(texts), NOT_LETTERS, " "))
    lists = pc.utf8_split_whitespace(clean)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    # Marks alone, such as those that follow a symbol, make no word.
    real = pc.match_substring_regex(coded.dictionary, r"\p{L}")
    kept = real.to_numpy(zero_copy_only=False).astype(bool)
    some = kept[index]
    return row[some], (np.cumsum(kept) - 1)[index[some]], coded.dictionary.filter(real).to_pylist()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sorted_unique(x: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which hashes and is several times slower on large arrays of mostly different numbers."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def _powers(base: np.uint64, n: int, kept: dict = {}) -> np.ndarray:
    if int(base) not in kept or len(kept[int(base)]) < n:
        full = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        full[0] = 1
        kept[int(base)] = np.cumprod(full, dtype=np.uint64)
    return kept[int(base)][:n]


def hashed_words(texts: pa.Array, breaks: bytes = b"\t\n\x0b\x0c\r ", lower: Callable = pc.utf8_lower) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, found in one pass over their bytes.

    Returns the hash, row and line number (from 0) of each word.  Words are
    runs of bytes outside ``breaks``, in lower case.  A word's hash comes from
    differences of one running polynomial, so no word becomes a string.
    """
    a = lower(filled(texts))
    offsets = np.frombuffer(a.buffers()[1], np.int64)[a.offset : a.offset + len(a) + 1]
    data = np.frombuffer(a.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = bytes(c not in breaks for c in range(256))
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate(solid), bool)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.add(data, np.uint64(1), out=running[1:])
    running[1:] *= _powers(_POWER, len(data))
    np.cumsum(running, out=running)
    value = (running[ends] - running[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    # Words come in order, so a search for each text and line end does for all words between two of them.
    row = np.repeat(np.arange(len(a)), np.diff(np.searchsorted(starts, offsets)))
    newlines = np.flatnonzero(data == ord("\n"))
    before = np.repeat(np.arange(len(newlines) + 1), np.diff(np.searchsorted(starts, newlines), prepend=0, append=len(starts)))
    return mixed(value), row, before - np.searchsorted(newlines, offsets)[row]


class BitTable:
    """Which of many keys are wanted, as a table of fixed size that tasks can carry.

    It spares a shuffle of all texts where few are wanted.  Some other keys
    pass too, so a join with the wanted keys has to follow.  Each key has two
    bits, from different parts of it, so that few others pass even where one
    bit in ten is set.
    """

    def __init__(self, wanted: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], bits: int = 26):
        self.bits = bits

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(1 << (bits - 5), np.int64)
            for part in batches:
                key = keys(part)
                for spot in (key >> np.uint64(64 - bits), key << np.uint64(bits) >> np.uint64(64 - bits)):
                    np.bitwise_or.at(table, (spot >> np.uint64(5)).astype(np.int64), 1 << (spot & np.uint64(31)).astype(np.int64))
            at = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["at", "bits"])

        words = map_batches(wanted, mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.table = np.zeros(1 << (bits - 5), np.uint32)
        self.table[words["at"].to_numpy()] = words["bits"].to_numpy()

    def has(self, key: np.ndarray) -> np.ndarray:
        found = np.uint32(1)
        for spot in (key >> np.uint64(64 - self.bits), key << np.uint64(self.bits) >> np.uint64(64 - self.bits)):
            found = found & self.table[(spot >> np.uint64(5)).astype(np.int64)] >> (spot & np.uint64(31)).astype(np.uint32)
        return found.astype(bool)


def shingles(value: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words within a group, and the group of each.

    A group with fewer words has one shingle, made of all of them.  ``group``
    is sorted.
    """
    n = len(value)
    if not n:
        return value, group
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.concatenate([first, [n]]))
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out[: max(n - k, 0)] += value[k:]
        out *= _POWER
    few = size < width
    short, length = first[few], size[few]
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(width):
        whole = (whole + np.where(length > k, value[np.minimum(short + k, n - 1)], np.uint64(k + 1))) * _POWER
    out[short] = whole
    # The last words of a group start no run of their own.
    kept = np.ones(n, dtype=bool)
    for k in range(1, width):
        kept[(first + size - k)[size > k]] = False
    return mixed(out[kept]), group[kept]
