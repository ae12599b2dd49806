"""How soon incidents are cleared by an arrest, counting open ones fairly.

Recent incidents have had little time to be cleared, so a plain share of
arrests understates them.  The Kaplan-Meier estimate counts an open incident
as at risk for as long as it was watched, and no longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake import schemas as S


def clearance_curves(history: DataFrame) -> DataFrame:
    """Share of incidents cleared within so many days, per crime type, from a flag-form history.

    An incident's type and date are those of its newest version; those without
    a date are skipped.  It is cleared on its earliest arrest date, or else
    open until the day of the newest version of all.  A clearance dated before
    the incident counts as day 0.  Returns primary_type, days, at_risk,
    arrests and cleared, for each number of days at which a type has arrests.
    """
    newest = F.max(F.struct(S.VERSION, "date", "primary_type")).alias("newest")
    incidents = history.groupBy(S.KEY).agg(newest, F.min(S.ARREST_DATE).alias("arrested"))
    start = F.to_date("newest.date")
    counts = incidents.groupBy(
        F.col("newest.primary_type").alias("primary_type"),
        F.datediff("arrested", start).alias("days"),
        F.when(F.col("arrested").isNull(), start).alias("open_since"),
    ).agg(F.count("*").alias("n"), F.max(f"newest.{S.VERSION}").alias("seen"))

    # From here on there is at most a row per type and day, however many incidents.
    until = F.to_date(F.max("seen").over(Window.partitionBy()))
    arrests = F.when(F.col("open_since").isNull(), F.col("n")).otherwise(0)
    known = counts.select("primary_type", F.greatest(F.coalesce("days", F.datediff(until, "open_since")), F.lit(0)).alias("days"), "n", arrests.alias("arrests"), (F.col("days").isNotNull() | F.col("open_since").isNotNull()).alias("dated"))
    steps = known.where("dated").groupBy("primary_type", "days").agg(F.sum("n").alias("n"), F.sum("arrests").alias("arrests"))
    by_type = Window.partitionBy("primary_type")
    steps = steps.withColumn("at_risk", F.sum("n").over(by_type.orderBy(F.desc("days")))).where("arrests > 0")
    still_open = F.product(1 - F.col("arrests") / F.col("at_risk")).over(by_type.orderBy("days"))
    return steps.select("primary_type", "days", "at_risk", "arrests", (1 - still_open).alias("cleared"))
