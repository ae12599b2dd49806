"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash bands.

Each document's set of n-grams gets a MinHash signature, cut into bands;
documents that agree in a whole band meet in a bucket.  The number of bands
follows from the rows per band and the recall wanted at the threshold.

Buckets are never expanded into pairs.  Each member is tied to its bucket's
first document if their whole signatures are alike; only buckets that also
hold other documents have all their signatures compared, in blocks.  The ties
split the candidates into groups, and within a group all full n-gram sets are
compared exactly.  Copies of a text are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake.llm.batches import BitTable, hashed_words, map_batches, mixed, saved, shingles, sorted_unique, text_slices
from verlake.llm.links import components, keyed_classes, linked_in_groups

ROWS = 8
#: Signatures this much below the threshold still tie two documents: five
#: standard errors of the estimate, so that no similar pair is lost here.
SLACK = 0.15


def band_count(threshold: float, recall: float, rows: int = ROWS) -> int:
    """Bands needed to find a pair at the threshold with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _factors(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def _text_hashes(value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's sequence of words, and the row of each text that has any; ``row`` is sorted."""
    words = np.flatnonzero(np.diff(row, prepend=-1))
    place = np.arange(len(value), dtype=np.uint64) - np.repeat(words, np.diff(np.append(words, len(value)))).astype(np.uint64)
    return np.add.reduceat(mixed(value * _factors(1)[0] + place), words).view(np.int64) if len(words) else np.zeros(0, np.int64), row[words]


def _signatures(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """doc, item (a hash of its word sequence), bands (a long each), signature (a byte per hash); no row without words."""
    factors = _factors(bands * ROWS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 20):
            value, row, _ = hashed_words(part.column("text"))
            if not len(value):
                continue
            gram, of = shingles(value, row, width)
            first = np.flatnonzero(np.diff(of, prepend=-1))
            least = np.stack([np.minimum.reduceat(gram * f, first) for f in factors], 1)
            least = mixed(least)
            band = mixed(np.add.reduce(least.reshape(len(first), bands, ROWS) * _factors(ROWS), axis=2) + np.arange(bands, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                part.column("doc").take(pa.array(of[first])), pa.array(_text_hashes(value, row)[0]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * bands, pa.int32()), pa.array(band.view(np.int64).ravel())),
                pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary()),
            ], ["doc", "item", "bands", "signature"])

    return map_batches(docs, work, "doc long, item long, bands array<long>, signature binary")


def _alike(pairs: DataFrame) -> DataFrame:
    """Adds the share of equal signature bytes, corrected for chance, as ``alike``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(part.num_rows, -1) for c in ("signature", "first_signature"))
                yield pa.RecordBatch.from_arrays([part.column("item"), part.column("first"), pa.array(((a == b).mean(1) - 1 / 256) * 256 / 255)], ["item", "first", "alike"])

    return map_batches(pairs.select("item", "first", "signature", "first_signature"), work, "item long, first long, alike double")


def _ties(classes: DataFrame, least: float) -> DataFrame:
    """Edges (item, root) that connect any two documents that share a band and have signatures alike."""
    spark = classes.sparkSession
    places = classes.select("item", F.explode("bands").alias("group"))
    firsts = places.groupBy("group").agg(F.min("item").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = saved(spark, places.join(firsts, "group").where("item != first"), "band-places")
    marks = classes.select("item", "signature")
    pairs = met.select("item", "first").distinct().join(marks, "item").join(marks.toDF("first", "first_signature"), "first")
    pairs = saved(spark, _alike(pairs), "band-pairs")

    def compare(table: pa.Table) -> np.ndarray:
        mark = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        same = np.zeros((len(mark), len(mark)), np.int16)
        for column in mark.T:
            same += column[:, None] == column
        return same >= least * mark.shape[1]

    unlike = met.where("n > 2").join(pairs.where(F.col("alike") < least), ["item", "first"]).select("group").distinct()
    whole = met.join(unlike, "group")
    whole = whole.select("group", "item").union(whole.select("group", "first")).distinct().join(marks, "item")
    others = linked_in_groups(whole.withColumn("weight", F.lit(1).cast("long")), compare)
    return pairs.where(F.col("alike") >= least).select("item", F.col("first").alias("root")).union(others.select("item", "root"))


def _compare(threshold: float):
    """Exact links between documents by their full n-gram sets."""

    def compare(table: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        size = np.array([len(x) for x in sets])
        _, gram, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size)
        common = n[gram] > 1
        gram, row = np.unique(gram[common], return_inverse=True)[1], row[common]
        order = np.argsort(gram, kind="stable")
        gram, row = gram[order], row[order]
        both = np.zeros((len(sets), len(sets)))
        step = 8192
        for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, step):
            a, b = np.searchsorted(gram, [start, start + step])
            has = np.zeros((len(sets), min(step, int(gram[b - 1]) + 1 - start)), np.float32)
            has[row[a:b], gram[a:b] - start] = 1
            both += has @ has.T
        return both >= threshold * (size[:, None] + size - both) - 1e-9

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.99, key: str = "doc_id") -> DataFrame:
    """Near-duplicate classes: key, class_id, n_links, kept.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word n-grams (lower case, split at white space) is at least
    ``threshold``.  ``n_links`` counts the documents linked directly, copies
    included; ``class_id`` is the smallest key reachable by links and ``kept``
    marks the document that has it.  A shorter text has one n-gram, of all its
    words.  Null texts and texts without words are linked with nothing.  Rows
    that share a key are one document with several texts: it is in one class
    with what any of them is linked with, and ``n_links`` is that of the text
    with most.  A row without a key is kept, in a class of its own (null).
    Keys are integers.  Texts are told apart by 64-bit hashes of their words.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long").alias("doc"), docs["text"].cast("string").alias("text"))
    marks = saved(spark, _signatures(rows.where("doc is not null"), width, band_count(threshold, recall)), "signatures")
    # Texts go by their hash, so that one key may have several.
    classes = saved(spark, marks.groupBy("item").agg(F.min("doc").alias("first"), F.count("*").alias("weight"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "texts")
    groups = components(_ties(classes, threshold - SLACK)).select("item", F.col("component").alias("group"))

    wanted = saved(spark, groups.join(classes.select("item", "first", "weight"), "item"), "candidates")

    key_of = lambda doc: mixed(doc.to_numpy(zero_copy_only=False).astype(np.uint64))
    table = BitTable(wanted.select("first"), lambda part: key_of(part.column("first")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 20):
            part = part.filter(pa.array(table.has(key_of(part.column("doc")))))
            value, row, _ = hashed_words(part.column("text"))
            gram, of = shingles(value, row, width)
            item, rows = _text_hashes(value, row)
            cuts = np.searchsorted(of, [rows, rows + 1])
            sets = [sorted_unique(gram[a:b]).tobytes() for a, b in cuts.T]
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(sets, pa.binary())], ["item", "grams"])

    found = map_batches(rows.where("doc is not null"), full_sets, "item long, grams binary")
    sets = saved(spark, found.join(wanted.select("item", "group", "weight"), "item").dropDuplicates(["item"]), "gram-sets")
    linked = saved(spark, linked_in_groups(sets, _compare(threshold)), "document-links")

    return keyed_classes(rows.select("doc"), marks.select("doc", "item"), classes, linked).withColumnRenamed("doc", key)



def keep_representatives(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those that near-duplicate a kept one; columns unchanged."""
    gone = near_duplicates(docs, **options).where("not kept").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
