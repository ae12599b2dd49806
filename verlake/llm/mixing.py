"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents then all have the
same expected number of copies, target / size of the source.  These are added
up along the source, starting from one random offset, and a document is taken
once for each whole number that its stretch crosses.  So a source's total
stays within a few documents of its target, whatever its size.

DataFrame functions only.  The running sum is taken within buckets of bounded
size and shifted by the totals of the buckets before, so a source with a large
share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verlake.llm.batches import saved

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: source, source_size.  Sources in code
    point order, null last, weigh ``weights`` in turn and share ``share``
    times all words; no target exceeds ``most`` times its source's size, and
    what is above goes to the others by weight until none is above.

    That end point has a closed form: with the sources ordered by limit /
    weight, a first stretch is held at its limits and the rest share what is
    left by weight.  The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below = level.rowsBetween(Window.unboundedPreceding, -1)
    rest = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(below), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, bucket_rows: int = 20_000) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns
    doc_id, size, source_size, target and copies for every row.  A null text
    has size 0; null is a source of its own; rows that repeat a doc_id are
    documents of their own.  An empty table gives no rows.  The same rows and
    seed give the same mix.

    Within a bucket documents go by size, so long ones are taken in proportion.
    """
    spark = docs.sparkSession
    rows = saved(spark, docs.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size")), "mix-sizes")
    buckets = max(1, -(-rows.count() // bucket_rows))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)))
    totals = rows.groupBy("source", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).withColumnRenamed("source", "s")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    plan = shifts.join(targets.withColumnRenamed("s", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    place = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("size", F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id"))
    # A multiple of 1/1024, so that whole rates add up without rounding.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / F.lit(1024.0)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda k: F.floor(F.col("offset") + F.col("rate") * k)
    return (
        rows.withColumn("place", place)
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumns({"offset": offset, "rate": rate, "place": F.col("place") + F.col("shift")})
        .select("doc_id", "source", "size", "source_size", "target", F.least(crossed(F.col("place")) - crossed(F.col("place") - 1), F.ceil(F.lit(float(most)))).cast("int").alias("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, columns unchanged.

    Rows that share a doc_id, or have none, are each taken as often as the one
    among them that the mix takes most.
    """
    copies = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("taken")).agg(F.max("copies").alias("copies"))
    # The row as one column keeps its names apart from those added here.
    rows = docs.select(docs["doc_id"].alias("id"), F.struct("*").alias("row"))
    taken = rows.join(copies, F.col("id").eqNullSafe(F.col("taken")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
