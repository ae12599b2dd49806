"""Spans found in texts, and their digest."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from verlake.llm.batches import filled, map_batches, text_slices

#: kind, start, end; in code points, end exclusive
Span = tuple[str, int, int]


def written(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """kind:start:end of each span, by start and then by the order of ``kinds``."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def find_spans(docs: DataFrame, find: Callable[[str], tuple[list[Span], list[Span]]], kinds: Sequence[str], worth: str, key: str = "doc_id", counted: Sequence[str] | None = None) -> DataFrame:
    """Run ``find`` over whole texts: its plain spans, and those that only it adds.

    Returns the key, ``n_<kind>`` (plain spans of each of ``counted``, all kinds by default),
    ``base_sha256`` (digest of the plain spans as written by :func:`written`)
    and ``spans`` (all of them).  ``worth`` is a pattern that any text with a
    span matches; others are not looked at.  A null text counts as empty.
    """

    counted = kinds if counted is None else counted

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = ([], [])
        for part in text_slices(batches):
            texts = filled(part.column("text"))
            likely = pc.match_substring_regex(texts, worth).to_pylist()
            found = [nothing] * len(texts)
            for k, ok in enumerate(likely):
                if ok:
                    found[k] = find(texts[k].as_py())
            counts = [pa.array([sum(s[0] == kind for s in plain) for plain, _ in found], pa.int64()) for kind in counted]
            digest = pa.array([hashlib.sha256(written(plain, kinds).encode()).hexdigest() for plain, _ in found], pa.string())
            every = pa.array([written([*plain, *more], kinds) for plain, more in found], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc"), *counts, digest, every], names)

    names = ["doc", *(f"n_{k}" for k in counted), "base_sha256", "spans"]
    schema = f"doc {docs.schema[key].dataType.simpleString()}, " + "".join(f"n_{k} long, " for k in counted) + "base_sha256 string, spans string"
    rows = docs.select(docs[key].alias("doc"), docs["text"].cast("string").alias("text"))
    return map_batches(rows, work, schema).withColumnRenamed("doc", key)
