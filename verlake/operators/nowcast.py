"""Counts of recent days, corrected for incidents not yet reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P


def recent_count_estimate(lake: DataFrame, days: int = 28) -> DataFrame:
    """Reported and estimated incidents for each of the last ``days`` days the lake covers.

    Incidents reach the lake some days after they happen.  How many do so
    within a given delay is learned from those whose first ``days`` days lie
    within the lake's loads.  An incident happened on the day its newest
    version says (ties to the earliest load); later delays, loads before the
    incident, missing dates and missing ids (0) are ignored.  Returns day,
    reported, reported_share and estimated; the last two are NULL where
    nothing is known of the share.
    """
    usable = F.col(S.KEY).isNotNull() & (F.col(S.KEY) != 0)
    state = F.struct(F.col(S.VERSION).alias("version"), (-P.epoch_micros(S.LOAD_TIME)).alias("early"), F.to_date("date").alias("day"))
    # Ignored rows still tell which days the lake covers.
    incidents = lake.groupBy(F.when(usable, F.col(S.KEY)).alias("id")).agg(F.max(F.when(usable, state)).alias("state"), F.min(S.LOAD_TIME).alias("first"), F.max(S.LOAD_TIME).alias("last"))
    day, delay = F.col("state.day"), F.datediff(F.to_date("first"), "state.day")
    kept = delay.between(0, days)
    counts = incidents.groupBy(F.when(kept, day).alias("day"), F.when(kept, delay).alias("delay")).agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))

    # One row for each day and delay is left, however many incidents.
    everything = Window.partitionBy()
    counts = counts.withColumns({"first": F.to_date(F.min("first").over(everything)), "last": F.to_date(F.max("last").over(everything))})
    complete = (F.col("day") >= F.col("first")) & (F.date_add("day", days) <= F.col("last"))
    ages = counts.where("last is not null").withColumns({"complete": complete, "age": F.explode(F.sequence(F.lit(0), F.lit(days - 1)))})
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    found = ages.groupBy(F.date_sub("last", F.col("age")).alias("day_of_age")).agg(
        total(F.datediff("last", "day") == F.col("age")).alias("reported"),
        F.try_divide(total(F.col("complete") & (F.col("delay") <= F.col("age"))), total(F.col("complete"))).alias("reported_share"),
    )
    return found.select(F.col("day_of_age").alias("day"), "reported", "reported_share", F.try_divide("reported", "reported_share").alias("estimated"))
