"""Near repeats: pairs of events of one kind that lie close in place and time.

Events are put into cells as large as the farthest distance and the longest
gap, so both members of a pair are in one cell or in neighbouring ones.  Each
event stays in its own cell and visits half of the neighbours, so every pair
meets once.  Pairs are joined and counted within tasks; what is shuffled is
events and counts, never pairs.  A crowded cell is split: each of its own
events is in one share of the cell, and visitors go to every share.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verlake.functions import parse as P

DISTANCES = (500, 1000, 1500)
DAYS = (7, 14, 21, 28)
_DAY = 86_400_000_000


def _smallest(value: Column, limits: tuple[int, ...], scale) -> Column:
    """The smallest limit whose scaled value is not below ``value``; NULL beyond the last."""
    return F.coalesce(*[F.when(value <= scale(x), F.lit(x)) for x in sorted(limits)])


def near_repeat_pairs(
    events: DataFrame,
    key: str,
    kind: str,
    x: str,
    y: str,
    time: str,
    distances: tuple[int, ...] = DISTANCES,
    days: tuple[int, ...] = DAYS,
    share_rows: int = 2000,
) -> DataFrame:
    """Pairs of events by kind, distance and gap, with the number expected by chance.

    ``events`` has one row per ``key``, whole-number coordinates in the unit of
    ``distances`` and a timestamp; rows with a NULL in any of the columns take
    no part.  Returns ``kind``, within_distance, within_days, pairs and
    expected: the pairs there would be if distance and gap were independent
    among all pairs of the kind within the largest limits.  Combinations
    without pairs have no row.
    """
    farthest, longest = max(distances), max(days) * _DAY
    cell = lambda value, size: F.floor(F.col(value) / F.lit(size)).cast("long")
    points = events.select(F.col(key).alias("key"), F.col(kind).alias("kind"), F.col(x).alias("x"), F.col(y).alias("y"), P.epoch_micros(time).alias("t")).dropna()
    points = points.withColumns({"cx": cell("x", farthest), "cy": cell("y", farthest), "ct": cell("t", longest)})
    at = ["kind", "cx", "cy", "ct"]
    cells = points.groupBy(*at).agg(F.ceil(F.count("*") / F.lit(float(share_rows))).cast("int").alias("shares"))

    homes = points.join(cells, at).withColumn("share", F.pmod(F.xxhash64("key"), F.col("shares")).cast("int")).drop("shares")
    # Of two neighbouring cells the first in this order is visited by the other's events.
    steps = [s for s in product((-1, 0, 1), repeat=3) if s <= (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("dx", "dy", "dt"), s, strict=True)]) for s in steps]))
    visitors = points.withColumn("step", step).select(
        "kind", (F.col("cx") + F.col("step.dx")).alias("cx"), (F.col("cy") + F.col("step.dy")).alias("cy"), (F.col("ct") + F.col("step.dt")).alias("ct"),
        F.col("key").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("t").alias("ot"),
        ((F.col("step.dx") == 0) & (F.col("step.dy") == 0) & (F.col("step.dt") == 0)).alias("at_home"),
    )
    # The join with the cells drops visits to empty ones.
    visitors = visitors.join(cells, at).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")

    squared = (F.col("x") - F.col("ox")) * (F.col("x") - F.col("ox")) + (F.col("y") - F.col("oy")) * (F.col("y") - F.col("oy"))
    gap = F.abs(F.col("t") - F.col("ot"))
    near = (squared <= farthest * farthest) & (gap <= longest) & (~F.col("at_home") | (F.col("key") < F.col("other")))
    pairs = homes.join(visitors, [*at, "share"]).where(near)
    counts = pairs.groupBy("kind", _smallest(squared, distances, lambda d: d * d).alias("within_distance"), _smallest(gap, days, lambda d: d * _DAY).alias("within_days")).agg(F.count("*").alias("pairs"))

    # At most one row for each pair of limits in a window.
    total = lambda *by: F.sum("pairs").over(Window.partitionBy("kind", *by)).cast("double")
    expected = total("within_distance") * total("within_days") / total()
    return counts.select(F.col("kind").alias(kind), "within_distance", "within_days", "pairs", expected.alias("expected"))
