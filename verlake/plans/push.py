"""Push messages that trigger direct runs.

Each message is decoded and classified; empty and malformed ones are refused.
An accepted message triggers the direct run for its day: the date named by a
``backfill YYYY-MM-DD`` payload, else the latest pull landed at or before
the message arrived.  Redeliveries of a message id trigger nothing new, and
runs are applied in order of their run dates (a run date already applied
changes nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions.envelope import envelope_payload, envelope_status

BACKFILL_PATTERN = r"^backfill\s+(\d{4}-\d{2}-\d{2})$"


def trigger_plan(envelopes: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per delivery: status, payload, the run it triggers and why.

    ``action`` is ``run`` for the first accepted delivery of a message,
    ``duplicate`` for a later accepted one, ``refused`` for empty or malformed
    bodies and ``no_pull`` when no pull had landed yet.
    """
    e = envelopes.select(
        "delivery_id", "message_id", "received_at",
        envelope_status("body").alias("status"), envelope_payload("body").alias("payload"),
    )
    pulls = feed.select(F.to_date(S.PULL_TIME).alias("pull_date"), S.PULL_TIME).groupBy("pull_date").agg(
        F.max(S.PULL_TIME).alias("_landed")
    )
    named = F.regexp_extract("payload", BACKFILL_PATTERN, 1).try_cast("date")
    # The latest pull landed by the time of each delivery, however old: every
    # day from a pull up to the next one names that pull and the one before,
    # so days match by an equi-join.  The tables have one row per day.
    last_day = e.agg(F.greatest(F.max(F.to_date("received_at")), F.lit(pulls.agg(F.max("pull_date")).first()[0])).alias("d")).first()["d"]
    order = Window.orderBy("pull_date")
    days = (
        pulls.withColumns({"_before": F.lag("pull_date").over(order), "_next": F.lead("pull_date").over(order)})
        .withColumn("_day", F.explode(F.sequence("pull_date", F.coalesce(F.date_sub("_next", 1), F.lit(last_day)))))
    )
    latest = e.join(days, F.to_date("received_at") == F.col("_day")).select(
        "delivery_id", F.when(F.col("_landed") <= F.col("received_at"), F.col("pull_date")).otherwise(F.col("_before")).alias("_latest")
    )
    # The first delivery of each message id, as an aggregate (a message
    # redelivered very often is combined map-side, not windowed whole).
    firsts = (
        e.where(F.col("message_id").isNotNull() & (F.col("status") == "accepted"))
        .groupBy("message_id")
        .agg(F.min(F.struct("received_at", "delivery_id"))["delivery_id"].alias("_first"))
    )
    plan = e.join(latest, "delivery_id", "left").join(firsts, "message_id", "left").withColumn(
        "_n", F.when(F.col("message_id").isNotNull(), F.when(F.col("delivery_id") == F.col("_first"), 1).otherwise(2))
    )
    run_date = F.coalesce(named, F.col("_latest"))
    action = (
        F.when(F.col("status") != "accepted", F.lit("refused"))
        .when(F.col("_n") > 1, F.lit("duplicate"))
        .when(run_date.isNull(), F.lit("no_pull"))
        .otherwise(F.lit("run"))
    )
    return plan.select(
        "delivery_id", "message_id", "received_at", "status", "payload",
        F.when(action == "run", run_date).alias("run_date"), action.alias("action"),
    )


def run_triggers(plan: DataFrame, feed: DataFrame, history: DataFrame, days: int = 2) -> tuple[DataFrame, DataFrame]:
    """Apply the direct run of every distinct triggered date, in date order.

    Returns (new history, per-run outcome).  A run whose window holds a row
    without an integer id or year fails as a direct run does and is left
    out; the other runs are applied in one pass (``apply_batches``).
    """
    from verlake.operators.direct import apply_batches
    from verlake.operators.normalize import direct_columns, direct_problem
    from verlake.functions import parse as P

    runs = plan.where(F.col("action") == "run").select("run_date").distinct()
    f = feed.withColumn("_run", F.to_date(S.PULL_TIME)).join(
        runs.withColumnRenamed("run_date", "_run"), "_run", "left_semi"
    )
    f = f.where(P.to_timestamp("updated_on") >= F.date_sub(F.col("_run"), int(days)).cast("timestamp_ntz"))
    outcome = f.groupBy(F.col("_run").alias("run_date")).agg(
        (F.count_if(direct_problem().isNotNull()) == 0).alias("applied")
    )
    ok = outcome.where("applied").select(F.col("run_date").alias("_run"))
    batch = f.join(ok, "_run", "left_semi").select("_run", *direct_columns())
    per_run = newest_per_id_by_run(batch)
    return apply_batches(history.select(*S.DIRECT_HISTORY_COLUMNS), per_run), outcome


def newest_per_id_by_run(batch: DataFrame) -> DataFrame:
    from verlake.operators.keys import latest_per_key

    return latest_per_key(batch, [S.KEY, "_run"], S.VERSION)
