"""The warehouse flow: lake → current table (SCD1) → history table (SCD2).

One refresh merges the whole lake into the current table (latest wins per
id), then closes superseded history versions and adds the new ones.  The
new current table is written first and read back, so the history step
starts from a materialised table instead of recomputing the merge; both
tables are then published in one commit.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.operators.merge import refresh_history, require_not_null, upsert_current
from verlake.plans.publish import SnapshotStore


def checked_lake(lake: DataFrame) -> DataFrame:
    """The lake, failing the consuming job on a NULL id or updated_on."""
    return require_not_null(lake, [S.KEY, S.VERSION], "lake row")


def warehouse_refresh(
    lake: DataFrame, current: DataFrame, history: DataFrame, scope: str = "all"
) -> tuple[DataFrame, DataFrame]:
    """New current and history tables after merging the lake (lazy plans)."""
    new_current = upsert_current(current, checked_lake(lake))
    new_history = refresh_history(history, new_current, scope)
    return new_current, new_history.select(*S.HISTORY_COLUMNS)


def run_warehouse_refresh(
    spark: SparkSession,
    store: SnapshotStore,
    lake: DataFrame,
    current: DataFrame,
    history: DataFrame,
    tag: str,
    scope: str = "all",
    seq: int | None = None,
) -> dict[str, str]:
    """Compute, write and publish both tables; returns their version paths.

    Nothing becomes visible unless both writes succeed.  A tag that is already
    committed is not run again.
    """
    if tag in store.committed_tags():
        return store.paths_of(tag)
    new_current = upsert_current(current, checked_lake(lake))
    cur_path = store.write("current", new_current, tag)
    written_current = spark.read.schema(S.CURRENT).parquet(cur_path)
    new_history = refresh_history(history, written_current, scope).select(*S.HISTORY_COLUMNS)
    hist_path = store.write("history", new_history, tag)
    paths = {"current": cur_path, "history": hist_path}
    store.commit(tag, paths, seq)
    return paths


def run_load_refresh(
    spark: SparkSession, store: SnapshotStore, lake: DataFrame, current: DataFrame, history: DataFrame, load_date: date, scope: str = "all"
) -> dict[str, str]:
    """Refresh from the lake rows loaded on one date; each date is published once.

    The date becomes a range on the load time, which the scan of the lake can skip files by.
    """
    start = datetime.combine(load_date, time())
    loaded = F.col(S.LOAD_TIME)
    load = lake.where((loaded >= F.lit(start).cast("timestamp_ntz")) & (loaded < F.lit(start + timedelta(days=1)).cast("timestamp_ntz")))
    return run_warehouse_refresh(spark, store, load, current, history, f"load-{load_date}", scope)
