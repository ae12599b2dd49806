"""Where events of one kind cluster more than chance explains, on a grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hotspots(events: DataFrame, kind: str, x: str, y: str, size: int = 1000) -> DataFrame:
    """Getis-Ord Gi* score of every grid cell that has events, per kind.

    Each row of ``events`` is one event; rows with a NULL in any of the columns
    take no part.  The area is the rectangle of cells, ``size`` wide, around
    the events of all kinds.  Returns ``kind``, cell_x, cell_y, incidents (in
    the cell), nearby (in the cell and its neighbours) and score: how many
    standard deviations ``nearby`` lies above what an even spread would give,
    NULL where a kind is spread evenly or the neighbourhood is the whole area.

    Events are counted by cell first; all later steps work on one row for each
    kind and cell, so their size is bounded by the area.
    """
    cell = lambda value: F.floor(F.col(value) / F.lit(size)).cast("int")
    placed = events.select(F.col(kind).alias("kind"), cell(x).alias("cell_x"), cell(y).alias("cell_y")).dropna()
    cells = placed.groupBy("kind", "cell_x", "cell_y").agg(F.count("*").alias("n"))
    area, of_kind = Window.partitionBy(), Window.partitionBy("kind")
    cells = cells.withColumns({
        "area": F.struct(*[f(c).over(area).alias(f"{name}_{c[-1]}") for c in ("cell_x", "cell_y") for name, f in (("min", F.min), ("max", F.max))]),
        "total": F.sum("n").over(of_kind).cast("double"),
        "squares": F.sum(F.col("n").cast("double") * F.col("n")).over(of_kind),
    })

    # Every cell reports its count to itself and its neighbours.
    steps = F.array(*[F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    sent = cells.withColumn("step", F.explode(steps))
    own = F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col("n"))
    sums = sent.groupBy("kind", (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"), "area", "total", "squares").agg(F.sum(own).alias("incidents"), F.sum("n").alias("nearby"))

    def width(axis: str) -> tuple[Column, Column]:
        """Cells along an axis: in the whole area, and within one step of the cell."""
        at, low, high = F.col(f"cell_{axis}"), F.col(f"area.min_{axis}"), F.col(f"area.max_{axis}")
        return (high - low + 1).cast("double"), F.least(at + 1, high) - F.greatest(at - 1, low) + 1

    (all_x, near_x), (all_y, near_y) = width("x"), width("y")
    sized = sums.where("incidents is not null").withColumns({"cells": all_x * all_y, "near": (near_x * near_y).cast("double")})
    n, w, total = F.col("cells"), F.col("near"), F.col("total")
    # Whole numbers up to the root, so an even spread gives exactly 0.
    deviation = F.sqrt(F.greatest(n * F.col("squares") - total * total, F.lit(0.0))) / n
    spread = deviation * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    return sized.select(F.col("kind").alias(kind), "cell_x", "cell_y", "incidents", "nearby", F.try_divide(F.col("nearby") - w * total / n, spread).alias("score"))
