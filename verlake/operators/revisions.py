"""How counts of a past week changed as later versions of its records arrived.

A week's first report is the state of every record as of the week's end; its
latest is the state as of now.  One state per week and record would repeat
most states many times.  Here a record has one row for each week in which
something of it was loaded: its state from that week's end until the next
such week.  A state dated in a week of that span is what the week's first
report counted, so one pass over the rows gives the reports of all weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P


def weekly_count_revisions(lake: DataFrame) -> DataFrame:
    """First and latest counts of incidents and arrests per week of occurrence and crime type.

    A week starts on Monday and is reported once it is over, so the weeks
    covered run from the first load's to the one before the last load's.  A
    record's state is its newest version, ties to the earliest load; versions
    without a time and records without an id (0) are ignored.  Returns week,
    primary_type, first_incidents, first_arrests, latest_incidents and
    latest_arrests, where either report has an incident.
    """
    week_of = lambda c: F.date_trunc("week", F.col(c).cast("timestamp_ntz")).cast("date")
    usable = F.col(S.VERSION).isNotNull() & F.col(S.KEY).isNotNull() & (F.col(S.KEY) != 0)
    state = F.struct(F.col(S.VERSION).alias("version"), (-P.epoch_micros(S.LOAD_TIME)).alias("early"), week_of("date").alias("week"), "primary_type", F.coalesce("arrest", F.lit(False)).alias("arrest"))
    # Ignored rows still tell which weeks the lake covers.
    loads = lake.select(F.when(usable, F.col(S.KEY)).alias("id"), week_of(S.LOAD_TIME).alias("loaded"), F.when(usable, state).alias("state"))
    loads = loads.groupBy("id", "loaded").agg(F.max("state").alias("state"))

    # A window holds one row for each week with a load.
    by_id = Window.partitionBy("id").orderBy("loaded")
    states = loads.select(
        "id", "loaded",
        F.max("state").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("state"),
        F.lead("loaded").over(by_id).alias("until"),
    )
    week, last = F.col("state.week"), F.col("until").isNull()
    first = (week >= F.col("loaded")) & (last | (week < F.col("until")))
    counted = states.select(
        week.alias("week"), F.col("state.primary_type").alias("primary_type"), "loaded",
        F.coalesce(first, F.lit(False)).alias("first"), last.alias("latest"), F.col("state.arrest").alias("arrest"),
    )
    counts = counted.groupBy("week", "primary_type").agg(
        F.count_if("first").alias("first_incidents"),
        F.count_if(F.col("first") & F.col("arrest")).alias("first_arrests"),
        F.count_if("latest").alias("latest_incidents"),
        F.count_if(F.col("latest") & F.col("arrest")).alias("latest_arrests"),
        F.min("loaded").alias("from"), F.max("loaded").alias("to"),
    )
    # One row for each week and type is left here.
    everything = Window.partitionBy()
    covered = (F.col("week") >= F.col("from")) & (F.col("week") < F.col("to")) & (F.col("first_incidents") + F.col("latest_incidents") > 0)
    return counts.withColumns({"from": F.min("from").over(everything), "to": F.max("to").over(everything)}).where(covered).drop("from", "to")
