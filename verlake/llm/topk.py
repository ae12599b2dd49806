"""Exact top-k by inner product, pruned a block at a time.

Rows are kept in blocks of consecutive keys, each with its own forward index
(the rows' weights) and the largest weight of every term.  For a query these
maxima bound the score of any row in the block.  Blocks are scored from the
highest bound down, until the next bound falls below the k-th score found.

A vector component is a pair of terms, one for positive and one for negative
weights, so that bounds also hold for vectors with negative components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake.llm.batches import saved
from verlake.llm.vectors import usable
from verlake.session import ship_package


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, short ones filled with zeros."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, block: int = 128) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows for each query: query id, row id, score; ties to the smaller id.

    ``ids`` is sorted.  A row with the query's own id is no candidate.
    """
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    # Doubles hold these integers exactly up to 2 ** 53, and multiply much faster.
    kind = np.float64 if largest < 2**53 else np.int64
    rows, queries = rows.astype(kind), queries.astype(kind)
    starts = np.arange(0, len(rows), block)
    top, low = np.maximum.reduceat(rows, starts).clip(0), (-np.minimum.reduceat(rows, starts)).clip(0)
    bounds = queries.clip(0) @ top.T + (-queries).clip(0) @ low.T
    out = []
    for q, (query, own, bound) in enumerate(zip(queries, query_ids, bounds, strict=True)):
        score, row = np.zeros(0, kind), np.zeros(0, np.int64)
        order = np.argsort(-bound, kind="stable")
        at, step = 0, 4
        while at < len(order) and (len(score) < k or bound[order[at]] >= score[-1]):
            chosen = (starts[order[at : at + step]][:, None] + np.arange(block)).ravel()
            chosen = chosen[chosen < len(rows)]
            chosen = chosen[ids[chosen] != own]
            score, row = np.concatenate([score, rows[chosen] @ query]), np.concatenate([row, chosen])
            best = np.lexsort((row, -score))[:k]
            score, row = score[best], row[best]
            at, step = at + step, step * 2
        out.append((np.full(len(row), q), row, score))
    q, row, score = (np.concatenate(x) for x in zip(*out, strict=True))
    return query_ids[q], ids[row], score.astype(np.int64)


def search(table: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, part_rows: int = 50_000, query_rows: int = 2000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` rows of ``table`` with the highest score: query_id, rank, vec_id, score.

    Components count as floor(``scale`` * x), x as double; the score is their
    inner product.  Ties go to the smaller key.  A query is not its own match.
    Vectors that are null or hold a null or non-finite component take no part;
    a shorter vector counts as filled up with zeros.  Fewer rows than ``k``
    are all returned.  Keys are integers; null keys take no part.

    Queries and rows are dealt into parts of bounded size, and each pair of
    parts is searched in a task of its own.
    """
    spark = table.sparkSession
    ship_package(spark)

    def ready(df: DataFrame, name: str) -> DataFrame:
        v = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
        return saved(spark, df.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), v.alias("weights")), name)

    rows, asked = ready(table, "search-rows"), ready(queries, "search-queries")
    deal = lambda df, size: (max(1, -(-df.count() // size)))
    parts, chunks = deal(rows, part_rows), deal(asked, query_rows)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumns({"chunk": F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"), "part": each(parts)})
    right = rows.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "chunk": each(chunks)})

    def work(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not rows.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        queries, rows = queries.combine_chunks(), rows.sort_by("id").combine_chunks()
        vectors = [t.column("weights").combine_chunks() for t in (queries, rows)]
        width = max(1, *(pc.max(pc.list_value_length(v)).as_py() for v in vectors))
        found = best_rows(_matrix(vectors[0], width), queries["id"].to_numpy(), _matrix(vectors[1], width), rows["id"].to_numpy(), k)
        return pa.table([pa.array(x) for x in found], names)

    found = left.groupBy("chunk", "part").cogroup(right.groupBy("chunk", "part")).applyInArrow(work, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
