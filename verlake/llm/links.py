"""Links between similar items: comparing groups in blocks, and joining links to components.

A group of candidates may hold a large share of all rows.  It is cut into
blocks of bounded size, and each pair of blocks is compared in a task of its
own by matrix products.  What leaves a task is one row per item: how many
items it is linked with, and the smallest item it is connected with there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake.llm.batches import saved
from verlake.session import ship_package


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    n = len(linked)
    root = np.arange(n)
    rows, columns = np.nonzero(linked)
    while len(rows):
        least = root.copy()
        np.minimum.at(least, rows, root[columns])
        least = least[least]
        if (least == root).all():
            break
        root = least
    return root


def linked_in_groups(items: DataFrame, compare: Callable[[pa.Table], np.ndarray], block: int = 512) -> DataFrame:
    """Compare all items of each group; ``items`` has group, item (long), weight (long) and more.

    ``compare`` gets up to two blocks as one table and returns the matrix of
    links.  Returns item, links (summed weight of the items it is linked with)
    and root (an item it is connected with), a row per item and pair of blocks.
    """
    ship_package(items.sparkSession)
    sizes = items.groupBy(F.col("group").alias("of")).agg(F.ceil(F.count("*") / F.lit(float(block))).cast("int").alias("blocks"))
    placed = (
        items.join(sizes, F.col("group") == F.col("of")).drop("of")
        .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .drop("blocks", "other")
    )

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        side = table.column("block").to_numpy()
        linked = compare(table)
        np.fill_diagonal(linked, False)
        if table.column("first")[0].as_py() != table.column("second")[0].as_py():
            linked &= side[:, None] != side
        item = table.column("item").to_numpy()
        return pa.table({"item": item, "links": linked @ table.column("weight").to_numpy(), "root": item[local_roots(linked)]})

    return placed.groupBy("group", "first", "second").applyInArrow(work, "item long, links long, root long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest item that each linked item can reach: item, component.

    ``edges`` has item and root (long).  In each round every item moves to its
    first neighbour in an order that changes by round, and the edges follow;
    they shrink by a constant factor, so the rounds grow with the logarithm of
    the largest component.  Nothing but one row count reaches the driver.
    """
    spark = edges.sparkSession
    edges = saved(spark, edges.where("item != root").select(F.col("item").alias("a"), F.col("root").alias("b")).distinct(), "edges")
    names = edges.select(F.col("a").alias("item")).union(edges.select("b")).distinct().withColumn("at", F.col("item"))
    step = 0
    while not edges.isEmpty():
        # Stars around their smallest item, the usual case, collapse in the first round.
        order = (lambda c: F.struct(c)) if not step else (lambda c, step=step: F.struct(F.xxhash64(c, F.lit(step)), c))
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy("a").agg(F.min_by("b", order(F.col("b"))).alias("to"))
        moves = saved(spark, moves.select("a", F.when(order(F.col("to")) < order(F.col("a")), F.col("to")).otherwise(F.col("a")).alias("to")), "moves")
        names = saved(spark, names.join(moves, F.col("at") == F.col("a"), "left").select("item", F.coalesce("to", "at").alias("at")), "names")
        ends = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = saved(spark, edges.join(moves, "a").join(ends, "b").where("to != to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
        step += 1
    least = names.groupBy("at").agg(F.min("item").alias("component"))
    return names.join(least, "at").select("item", "component")


def keyed_classes(rows: DataFrame, members: DataFrame, items: DataFrame, linked: DataFrame) -> DataFrame:
    """Classes of keys from links between the distinct contents under them: doc, class_id, n_links, kept.

    ``rows`` has doc, the key of every row (long or null); ``members`` the doc
    and item (content) of those that can be linked; ``items`` each item with
    its first doc and weight, the number of its rows; ``linked`` is what
    :func:`linked_in_groups` returns for them.  Contents under one key are in
    one class.
    """
    several = members.groupBy("doc").agg(F.min("item").alias("root"), F.max("item").alias("last")).where("root != last").select("doc", "root")
    edges = linked.select("item", "root").union(members.join(several, "doc").select("item", "root"))
    found = saved(rows.sparkSession, components(edges).join(items.select("item", "first"), "item"), "components")
    smallest = found.groupBy("component").agg(F.min("first").alias("class_id"))
    classes = items.join(found.join(smallest, "component").select("item", "class_id"), "item", "left").join(linked.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
    classes = classes.select("item", F.coalesce("class_id", "first").alias("class_id"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = members.join(classes, "item").groupBy("doc").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    class_id = F.coalesce("class_id", "doc")
    return rows.join(found, "doc", "left").select(
        "doc", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce(class_id == F.col("doc"), F.lit(True)).alias("kept"))
