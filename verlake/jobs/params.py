"""Run parameters chosen from the data rather than the wall clock.

A daily job normally runs for today's pull.  When a job is run over stored
tables instead, its run date is taken from the tables: the latest landed
pull, or the latest pull whose window passes the flow's validation (a
fail-fast run over a pull with a bad row would only fail, and does if there
is no other pull).  Each helper is
one small aggregate whose single result row comes back to the Spark driver.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.operators.normalize import direct_problem, lake_problem


def latest_pull_date(feed: DataFrame) -> date:
    """Date of the latest landed pull."""
    d = feed.agg(F.max(F.to_date(S.PULL_TIME))).first()[0]
    if d is None:
        raise ValueError("no landed pulls")
    return d


def pull_dates(feed: DataFrame) -> DataFrame:
    """Distinct dates of landed pulls."""
    return feed.select(F.to_date(S.PULL_TIME).alias("pull_date")).distinct()


def _latest_without(feed: DataFrame, days: int, problem: Column) -> date | None:
    run = F.to_date(S.PULL_TIME)
    in_window = P.to_timestamp("updated_on") >= F.date_sub(run, int(days)).cast("timestamp_ntz")
    per_date = feed.groupBy(run.alias("pull_date")).agg(
        F.count_if(F.coalesce(in_window, F.lit(False)) & problem.isNotNull()).alias("bad")
    )
    return per_date.where(F.col("bad") == 0).agg(F.max("pull_date")).first()[0]


def latest_clean_pull(feed: DataFrame, days: int, problem: Column) -> date:
    """Latest pull date whose ``days``-day window has no row with a problem."""
    d = _latest_without(feed, days, problem)
    if d is None:
        raise ValueError("no pull passes validation")
    return d


def latest_clean_lake_pull(feed: DataFrame, days: int = 3) -> date:
    """Latest pull whose lake window (default three days) has no unconvertible row."""
    return latest_clean_pull(feed, days, lake_problem())


def latest_clean_direct_pull(feed: DataFrame, days: int = 2) -> date:
    """Latest pull whose direct window (default two days) has only rows with integer id and year."""
    return latest_clean_pull(feed, days, direct_problem())


def latest_direct_pull(feed: DataFrame, days: int = 2) -> date:
    """As ``latest_clean_direct_pull``, or the latest pull of all if every pull has a bad row.

    For jobs that leave bad rows out.  A large feed has a bad row in every pull.
    """
    return _latest_without(feed, days, direct_problem()) or latest_pull_date(feed)


def run_time(as_of: date, hour: int = 21, minute: int = 30) -> datetime:
    """The run date at the given time of day (21:30 by default)."""
    return datetime.combine(as_of, datetime.min.time()).replace(hour=hour, minute=minute)


def latest_version(df: DataFrame, column: str = S.VERSION) -> datetime:
    """Greatest value of the version column."""
    return df.agg(F.max(column)).first()[0]


def snapshot_moment(history: DataFrame, days_back: int = 10) -> datetime:
    """A moment inside the history: ``days_back`` days before its newest version."""
    return latest_version(history) - timedelta(days=days_back)


def trailing_clean_pulls(feed: DataFrame, days: int, problem: Column) -> tuple[date, date]:
    """First and last pull date after the latest bad pull that a clean one follows.

    The per-date check is one aggregate; only one row comes back.
    """
    run = F.to_date(S.PULL_TIME)
    in_window = P.to_timestamp("updated_on") >= F.date_sub(run, int(days)).cast("timestamp_ntz")
    per_date = feed.groupBy(run.alias("d")).agg(F.max(F.coalesce(in_window, F.lit(False)) & problem.isNotNull()).alias("bad"))
    # Clean dates between two bad ones share the number of bad dates before them; the window runs over one row per date.
    so_far = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretch = per_date.withColumn("stretch", F.count_if("bad").over(so_far)).where(~F.col("bad")).groupBy("stretch")
    found = stretch.agg(F.min("d").alias("first"), F.max("d").alias("last")).orderBy(F.desc("last")).first()
    if found is None:
        raise ValueError("no pull passes validation")
    return found["first"], found["last"]
