"""Near-duplicate vectors: spherical k-means cells, compared in blocks.

Unit vectors are assigned to the cells of a spherical k-means fit.  Similar
vectors mostly share a cell; for those on a border each vector also visits
cells that are nearly as near.  Within a cell and label all cosines are computed as
blocked matrix products.  Copies of a vector are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake.llm.batches import map_batches, saved
from verlake.llm.links import keyed_classes, linked_in_groups


def usable(vector) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    inner = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(vector.isNotNull() & F.forall(inner, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def spherical_means(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors that maximise the summed cosine."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, total / np.maximum(length, 1e-12), centres)
    return centres


def visited_cells(unit: np.ndarray, centres: np.ndarray, threshold: float, sureness: float) -> tuple[np.ndarray, np.ndarray]:
    """The cells each unit vector visits, as row and cell numbers, by row.

    Two vectors with a cosine of ``threshold`` lie sqrt((1 - threshold) / 2)
    from their midpoint, so both surely visit the midpoint's nearest cell if
    that cell's cosine may fall short of the best by this times the distance of
    the two centres.  In many dimensions little of the way to the midpoint
    points from one centre to the other: ``sureness`` standard deviations of a
    random direction are allowed for.
    """
    cosine = unit @ centres.T
    home = cosine.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = np.sqrt(max(0.0, 1 - threshold) / 2) * min(1.0, sureness / np.sqrt(unit.shape[1]))
    return np.nonzero(cosine >= cosine.max(1, keepdims=True) - reach * apart[home] - 1e-9)


def near_duplicates(table: DataFrame, threshold: float = 0.93, cell_rows: int = 4000, sample_rows: int = 20_000, most_cells: int = 1024, sureness: float = 4.0, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of equal label: key, n_links, component_id, kept.

    Vectors are linked if their cosine is at least ``threshold``.  Every link
    returned is exact; a link is missed only if the two vectors visit no common
    cell, which is rare and cannot be in ``sureness`` ** 2 dimensions or fewer
    (see :func:`visited_cells`).  The cells are fitted on about ``sample_rows`` vectors, so
    that many rows at most reach the driver; all vectors are assigned.

    A vector that is null, empty or zero or has a null or non-finite
    component, or whose label is null, is linked with nothing, and so are
    vectors of different lengths.  ``component_id`` is the smallest key
    reachable by links and ``kept`` marks the vector that has it.  Keys are
    integers.  Rows that share one are one item with several vectors: it is in
    one component with what any of them is linked with, and ``n_links`` is
    that of the vector with most.
    """
    spark = table.sparkSession
    v = F.col("vector")
    rows = table.select(table[key].cast("long").alias("doc"), table[label].alias("label"), table[vector].cast("array<double>").alias("vector"))
    good = rows.where(F.col("doc").isNotNull() & F.col("label").isNotNull() & usable(v) & F.exists(v, lambda x: x != 0))
    # Vectors go by a hash of their label and components, so that one key may have several.
    members = saved(spark, good.select("doc", F.xxhash64("label", v).alias("item"), F.xxhash64("label", F.size(v)).alias("label"), "vector"), "vectors")
    distinct = members.groupBy("item").agg(F.min("doc").alias("first"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = saved(spark, distinct, "distinct-vectors")

    total = distinct.count()
    lengths = [r["n"] for r in distinct.select(F.size("vector").alias("n")).distinct().collect()]
    cells = int(min(most_cells, max(1, total // cell_rows)))
    chance = F.pmod(F.xxhash64("item"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    centres = {}
    for n in lengths if cells > 1 else ():
        sample = distinct.where((F.size("vector") == n) & (chance < min(1.0, sample_rows / total))).select("vector").toArrow()["vector"].combine_chunks()
        if len(sample):
            centres[n] = spherical_means(unit_rows(sample), cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            size = pc.list_value_length(part.column("vector")).to_numpy(zero_copy_only=False)
            for n in np.unique(size).tolist():
                rows = part.filter(pa.array(size == n))
                row, near = np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64)
                if n in centres:
                    row, near = visited_cells(unit_rows(rows.column("vector")), centres[n], threshold, sureness)
                cells = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)), pa.int32()), pa.array(near))
                yield pa.RecordBatch.from_arrays([rows.column("item"), rows.column("weight"), rows.column("label"), rows.column("vector"), cells], ["item", "weight", "label", "vector", "cells"])

    placed = map_batches(distinct.select("item", "weight", "label", "vector"), assign, "item long, weight long, label long, vector array<double>, cells array<long>")
    placed = placed.withColumn("cell", F.explode("cells")).withColumn("group", F.xxhash64("label", "cell"))

    def compare(table: pa.Table) -> np.ndarray:
        unit = unit_rows(table.column("vector").combine_chunks())
        linked = unit @ unit.T >= threshold
        # A pair may meet in several cells; the lowest-numbered one has it.
        cells, here = table.column("cells").combine_chunks(), table.column("cell")[0].as_py()
        row, cell = pc.list_parent_indices(cells).to_numpy(), cells.flatten().to_numpy()
        lower, code = np.unique(cell[cell < here], return_inverse=True)
        visits = np.zeros((len(cells), len(lower)), np.float32)
        visits[row[cell < here], code] = 1
        return linked & (visits @ visits.T == 0)

    linked = saved(spark, linked_in_groups(placed, compare, block=1024), "vector-links")
    found = keyed_classes(rows.select("doc"), members.select("doc", "item"), distinct.select("item", "first", "weight"), linked)
    return found.select(F.col("doc").alias(key), "n_links", F.col("class_id").alias("component_id"), "kept")
