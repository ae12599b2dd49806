"""Per-key primitives: newest row per key, and neighbouring versions.

Both are written so that a single hot key (one incident republished many
times) never lands whole in one task:

* ``latest_per_key`` is an aggregation (``max_by`` over an ordering struct),
  so Spark combines each key map-side before the shuffle and a hot key
  arrives at its reducer as one row per map partition.
* ``with_neighbors`` finds each version's previous and next version without a
  window over the whole key: rows are windowed within (key, time bucket), and
  only the first and last row of each bucket are windowed per key to stitch
  buckets together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verlake.functions.parse import col, epoch_micros


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def columns_of(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with just these columns, in this order; ``df`` itself if it has no others."""
    return df if df.columns == list(names) else df.selectExpr(*[f"`{c}`" for c in names])


def latest_per_key(
    df: DataFrame,
    keys,
    version: str,
    earliest_first: Sequence[str] = (),
    latest_first: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key: the one with the greatest ``version``.

    A NULL version loses to any non-NULL one.  Ties go to the smallest value of
    each ``earliest_first`` column (e.g. the earliest load time), then to the
    greatest of each ``latest_first`` column; rows tied on all of them are
    interchangeable and any one is kept.  Columns and their order are kept.
    """
    keys = _names(keys)
    order = [F.col(version)]
    for c in earliest_first:
        order.append(-epoch_micros(c) if _is_time(df, c) else -F.col(c))
    for c in latest_first:
        order.append(F.col(c))
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct("*"), rank).alias("_row"))
    return best.select("_row.*")


def _is_time(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("timestamp", "timestamp_ntz", "date")


_UNIT_MICROS = {"MICROSECOND": 1, "SECOND": 1_000_000, "MINUTE": 60_000_000, "HOUR": 3_600_000_000, "DAY": 86_400_000_000}


def time_bucket(c, unit: str = "HOUR") -> Column:
    """A bucket number that never decreases as time grows (hours by default)."""
    return F.floor(epoch_micros(c) / F.lit(_UNIT_MICROS[unit])).cast("long")


def with_neighbors(
    df: DataFrame,
    keys,
    order: str,
    carry: Sequence[str],
    prev: bool = True,
    nxt: bool = True,
    bucket_unit: str = "HOUR",
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each ``c`` in ``carry`` and for ``order``.

    The input must hold at most one row per (keys, order) with ``order`` not
    NULL.  Previous and next are taken in ``order`` within each key; the
    first row has no previous and the last no next (NULL).  Also adds boolean
    ``has_prev`` / ``has_next`` so that a NULL carried value can be told from
    a missing neighbour.

    Rows are windowed per (key, time bucket); only each bucket's first and
    last rows are windowed per key, to find their neighbours in the adjacent
    buckets.  A key's work is therefore split across its buckets, and the
    per-key window holds at most two rows per bucket, however many versions
    the key has.
    """
    keys = _names(keys)
    carry = list(carry)
    if order not in carry:
        carry_all = carry + [order]
    else:
        carry_all = carry
    x = df.withColumn("_b", time_bucket(order, bucket_unit))
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(order))
    packed = F.struct(*[F.col(c) for c in carry_all])
    x = x.withColumn("_in_prev", F.lag(packed).over(w)).withColumn("_in_next", F.lead(packed).over(w))

    # Rows inside a bucket have both neighbours already.  A bucket's first
    # and last rows (its edges) take the missing neighbour from the other
    # edges of the key: the edge before a bucket's first row is the previous
    # bucket's last row, and the edge after its last row is the next
    # bucket's first.  Only edges are windowed per key, and no join is
    # needed, so both branches share the (key, bucket) shuffle.
    is_edge = F.col("_in_prev").isNull() | F.col("_in_next").isNull()
    we = Window.partitionBy(*keys).orderBy(F.col(order))
    inner = x.where(~is_edge).withColumn("_p", F.col("_in_prev")).withColumn("_n", F.col("_in_next"))
    edges = (
        x.where(is_edge)
        .withColumn("_p", F.coalesce(F.col("_in_prev"), F.lag(packed).over(we)))
        .withColumn("_n", F.coalesce(F.col("_in_next"), F.lead(packed).over(we)))
    )
    x = inner.unionByName(edges)
    p = F.col("_p")
    n = F.col("_n")
    out = x
    if prev:
        out = out.withColumn("has_prev", p.isNotNull())
        for c in carry_all:
            out = out.withColumn(f"prev_{c}", p[c])
    if nxt:
        out = out.withColumn("has_next", n.isNotNull())
        for c in carry_all:
            out = out.withColumn(f"next_{c}", n[c])
    return out.drop("_b", "_in_prev", "_in_next", "_p", "_n")


def versions(df: DataFrame, keys, version: str, prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per (keys, version) with a non-NULL version.

    Where several rows share a version, the one ranking highest on ``prefer``
    (e.g. ``is_active``) is kept, then any.
    """
    keys = _names(keys)
    src = df.where(F.col(version).isNotNull())
    if not prefer:
        rank = F.lit(0)
    else:
        rank = F.struct(*[F.coalesce(p.cast("int"), F.lit(-1)).alias(f"p{i}") for i, p in enumerate(prefer)])
    best = src.groupBy(*keys, version).agg(F.max_by(F.struct("*"), rank).alias("_row"))
    return best.select("_row.*")
