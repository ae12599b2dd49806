"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels within a window of scores.

Vectors are kept in an inverted multi-index: each half of a vector has its own
codebook, and a pair of codewords is a cell.  A codeword's score with the
anchor's half plus the anchor's length times the codeword's radius bounds the
score of any row's half, so two half bounds sum to a bound for the cell.  A
heap visits the cells of an anchor from the highest bound down.  Anchors first
see the nearest cells; what they find there tells how far down the others can
still matter, and only those cells are visited then.  The results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verlake.llm.batches import map_batches, saved
from verlake.llm.vectors import usable
from verlake.session import ship_package


#: Codewords in each half's book, so the cells stay few enough to send to every task; large cells are cut into blocks.
MOST_CODEWORDS = 256


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of doubles, which hold them exactly; short ones are filled with zeros."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def codewords(sample: np.ndarray, n: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """At most ``n`` centres of a k-means fit; one at the origin if the sample is empty."""
    sample = np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        near = nearest(sample, centres)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        size = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(size > 0, total / np.maximum(size, 1), centres)
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)


@dataclass
class MultiIndex:
    """Two codebooks with the radius of each codeword, and the number of rows in each cell."""

    width: int
    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.width // 2], rows[:, self.width // 2 :]

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest score that a row of each codeword can reach with each anchor."""
        out = []
        for half, book, radius in zip(self.halves(anchors), self.books, self.radii, strict=True):
            length = np.linalg.norm(half, axis=1, keepdims=True)
            # Rounding must not lower a bound.
            out.append(half @ book.T + length * radius + 1e-9 * length * (np.linalg.norm(book, axis=1) + radius) + 1e-6)
        return out

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound and codewords of every cell with rows, from the highest bound down, given an anchor's half bounds."""
        a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
        heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if self.sizes[a[i], b[j]]:
                yield -bound, int(a[i]), int(b[j])
            if j + 1 < len(b):
                heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def build_index(rows: DataFrame, width: int, total: int, cell_rows: int, sample_rows: int) -> tuple[MultiIndex, DataFrame]:
    """The index of all ``rows`` (id, label, weights, anchor), and the rows with their cell."""
    spark = rows.sparkSession
    n = int(min(MOST_CODEWORDS, max(1, round((total / cell_rows) ** 0.5))))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = matrix(rows.where(chance < min(1.0, sample_rows / max(1, total))).select("weights").toArrow()["weights"].combine_chunks(), width)
    index = MultiIndex(width, (np.zeros((1, 0)),) * 2, (np.zeros(1),) * 2, np.zeros((1, 1), np.int64))
    index.books = tuple(codewords(half, n) for half in index.halves(sample))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            halves = index.halves(matrix(part.column("weights"), width))
            codes = [nearest(half, book) for half, book in zip(halves, index.books, strict=True)]
            apart = [np.linalg.norm(half - book[code], axis=1) for half, book, code in zip(halves, index.books, codes, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, codes), *map(pa.array, apart)], [*part.schema.names, "first", "second", "apart_first", "apart_second"])

    kinds = "id long, label long, weights array<long>, anchor boolean, first long, second long, apart_first double, apart_second double"
    placed = saved(spark, map_batches(rows, assign, kinds), "indexed-vectors")
    index.sizes = np.zeros([len(book) for book in index.books], np.int64)
    index.radii = tuple(np.zeros(len(book)) for book in index.books)
    for r in placed.groupBy("first", "second").agg(F.count("*").alias("n"), F.max("apart_first").alias("a"), F.max("apart_second").alias("b")).collect():
        i, j = r["first"], r["second"]
        index.sizes[i, j] = r["n"]
        index.radii[0][i], index.radii[1][j] = max(index.radii[0][i], r["a"]), max(index.radii[1][j], r["b"])
    return index, placed.drop("apart_first", "apart_second")


def best(score: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, ties to the first."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[score[at] >= np.partition(score[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-score[at], kind="stable")][:k]


def block_number(first, second, block):
    """Number of a block of a cell, for plain numbers and columns alike."""
    return (first * MOST_CODEWORDS + second) * (1 << 40) + block


class Search:
    """Exact searches of anchors among indexed rows, in two rounds each."""

    def __init__(self, index: MultiIndex, rows: DataFrame, anchors: int, k: int, near_rows: int, block_values: int = 1 << 22):
        self.spark, self.index, self.k, self.near_rows = rows.sparkSession, index, k, near_rows
        # A block of rows and a chunk of anchors fill some tens of megabytes at any vector length.
        self.block = max(64, block_values // (8 * max(1, index.width)))
        self.chunks = -(-anchors // self.block) or 1
        self.blocks = -(-index.sizes // self.block)
        table = self.spark.createDataFrame([(i, j, int(self.blocks[i, j])) for i, j in np.argwhere(index.sizes).tolist()], "first long, second long, blocks long")
        part = F.pmod(F.xxhash64("id"), F.col("blocks"))
        self.rows = saved(self.spark, rows.join(F.broadcast(table), ["first", "second"]).select("id", "label", "weights", block_number(F.col("first"), F.col("second"), part).alias("place")), "placed-vectors")

    def visits(self, anchors: DataFrame, first_round: bool) -> DataFrame:
        """Blocks each anchor visits: those of its nearest cells, or else the others whose bound reaches ``need`` (null: all)."""
        index, near_rows, blocks = self.index, self.near_rows, self.blocks

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in batches:
                chosen = []
                bounds = index.bounds(matrix(part.column("weights"), index.width))
                for first, second, need in zip(*bounds, part.column("need").to_pylist(), strict=True):
                    seen, places = 0, []
                    for bound, i, j in index.cells(first, second):
                        if seen >= near_rows and (first_round or need is not None and bound < need):
                            break
                        if first_round == (seen < near_rows):
                            places += [block_number(i, j, b) for b in range(blocks[i, j])]
                        seen += index.sizes[i, j]
                    chosen.append(places)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(chosen, pa.list_(pa.int64()))], ["id", "places"])

        found = map_batches(anchors.select("id", "weights", "need"), work, "id long, places array<long>")
        return saved(self.spark, found.select("id", F.explode("places").alias("place"), F.pmod(F.xxhash64("id"), F.lit(self.chunks)).alias("chunk")), "visits")

    def compare(self, anchors: DataFrame, first_round: bool) -> DataFrame:
        """The best rows in each block for the anchors that visit it: anchor, target, id, score.

        Without ``targets`` these are rows of the anchor's label, else for each
        target rows of other labels that score 80 to 100 per cent of it.
        """
        visits, k, width = self.visits(anchors, first_round), self.k, self.index.width
        left = visits.join(anchors.select("id", "label", "weights", "targets"), "id")
        right = self.rows.join(visits.select("place", "chunk").distinct().toDF("place", "part"), "place")

        def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            anchors, rows = anchors.combine_chunks(), rows.sort_by("id").combine_chunks()
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            vectors = matrix(rows["weights"].combine_chunks(), width)
            out = []
            for anchor, own, vector, targets in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["weights"].combine_chunks(), width), anchors["targets"].to_pylist(), strict=True):
                score = (vectors @ vector).astype(np.int64)
                if targets is None:
                    found = [(0, best(score, (labels == own) & (ids != anchor), k))]
                else:
                    found = [(t, best(score, (labels != own) & (80 * t <= 100 * score) & (score <= t), k)) for t in targets]
                out += [(np.full(len(at), anchor), np.full(len(at), t), ids[at], score[at]) for t, at in found]
            columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
            return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor", "target", "id", "score"])

        found = left.groupBy("place", "chunk").cogroup(right.groupBy("place", "part")).applyInArrow(work, "anchor long, target long, id long, score long")
        return saved(self.spark, found, "best-rows")

    def ranked(self, found: DataFrame) -> DataFrame:
        """The ``k`` best rows for each anchor and target."""
        order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)

    def run(self, anchors: DataFrame) -> DataFrame:
        """The ``k`` best rows for each anchor (id, label, weights, targets) and target: anchor, target, id, score, rank."""
        near = self.compare(anchors.withColumn("need", F.lit(None).cast("double")), True)
        # Once k rows are found, only scores up to the last of them matter; within a window, also none below its lower end.
        last = self.ranked(near).where(F.col("rank") == self.k).select(F.col("anchor").alias("id"), "target", "score")
        windows = anchors.select("id", F.explode(F.coalesce("targets", F.array(F.lit(0).cast("long")))).alias("target"), F.col("targets").isNotNull().alias("windowed"))
        needs = windows.join(last, ["id", "target"], "left").withColumn("need", F.greatest("score", F.when(F.col("windowed"), F.col("target") * 0.8)))
        needs = needs.groupBy("id").agg(F.when(F.count("need") == F.count("*"), F.min("need")).cast("double").alias("need"))
        return self.ranked(near.union(self.compare(anchors.join(needs, "id"), False)))


def mine_negatives(table: DataFrame, anchors: Column, positives: int = 5, scale: int = 256, cell_rows: int = 500, sample_rows: int = 20_000, near_rows: int = 2000, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``anchors`` marks the rows of ``table`` to mine for.  Components count as
    floor(``scale`` * x), x as double, and a score is the inner product with
    the anchor.  An anchor's positives are its best other rows of the same
    label; for each, the best rows of other labels that score 80 to 100 per
    cent as high are its negatives.  Both are at most ``positives``, all if
    fewer.  Ties go to the smaller key.

    Rows with a null key or label, or a vector that is null or holds a null or
    non-finite component take no part; a shorter vector counts as filled up
    with zeros.  Of rows that share a key the one with the least label and
    vector counts.  Keys and labels are whole numbers; scores are exact up to
    2 ** 53.  An empty table, or one without anchors, gives no rows.

    The codebooks are fitted on about ``sample_rows`` vectors; all rows are
    indexed, and the results do not depend on the sample.
    """
    spark = table.sparkSession
    ship_package(spark)
    weights = F.transform(table[vector].cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    rows = table.where(usable(table[vector]) & table[key].isNotNull() & table[label].isNotNull())
    rows = rows.select(table[key].cast("long").alias("id"), F.struct(table[label].cast("long").alias("label"), weights.alias("weights"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    rows = saved(spark, rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("weights")).alias("width")).first()

    index, placed = build_index(rows, size["width"] or 0, size["rows"], cell_rows, sample_rows)
    search = Search(index, placed, size["anchors"], positives, near_rows)
    asked = rows.where("anchor").select("id", "label", "weights")
    near = saved(spark, search.run(asked.withColumn("targets", F.lit(None).cast("array<long>"))), "positives")
    targets = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("targets"))
    far = search.run(asked.join(targets, "id"))
    pairs = near.select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far, (F.col("anchor_id") == F.col("anchor")) & (F.col("positive_score") == F.col("target"))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
