"""Latest-wins merges and history (SCD type 2) maintenance.

A row-level MERGE is expressed as joins on the key that produce the whole new
table; the caller writes it once.  Every join is an equi-join on the key.
The summary side of each join is one row per key, so a key with many history
rows only inflates the probe side; adaptive execution splits such skewed
partitions and broadcasts a side that turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.operators.keys import _names, columns_of, latest_per_key


def merge_latest(target: DataFrame, source: DataFrame, keys, version: str, source_is_unique: bool = False) -> DataFrame:
    """Schema-driven latest-wins merge (slowly changing dimension type 1).

    The output has exactly ``target``'s columns, in its order; ``source`` must
    have them too and its other columns are ignored.  Each target row whose
    key has a source row with a strictly greater ``version`` is replaced by
    that source row (every column, NULLs included); other target rows stay,
    repeated keys included.  Source keys absent from the target are added
    once.  A NULL version on either side never counts as greater.  The source
    is first reduced to its newest row per key, unless the caller states it
    already holds one row per key.
    """
    keys = _names(keys)
    cols = target.columns
    missing = [c for c in cols if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    src = columns_of(source, cols)
    if not source_is_unique:
        src = latest_per_key(src, keys, version)
    t = target.select(*keys, F.struct("*").alias("_t"))
    s = src.select(*keys, F.struct("*").alias("_s"))
    j = t.join(s, keys, "full_outer")
    take_source = F.col("_t").isNull() | (
        F.col("_s").isNotNull() & (F.col("_s")[version] > F.col("_t")[version])
    )
    return j.select(F.when(take_source, F.col("_s")).otherwise(F.col("_t")).alias("_r")).select("_r.*")


def upsert_current(current: DataFrame, lake: DataFrame) -> DataFrame:
    """Merge the lake into the current table, latest wins.

    The lake is reduced to one row per id (greatest ``updated_on``, ties to
    the earliest load) before the merge.
    """
    earliest = [S.LOAD_TIME] if S.LOAD_TIME in lake.columns else []
    src = latest_per_key(lake, S.KEY, S.VERSION, earliest_first=earliest)
    return merge_latest(columns_of(current, S.BUSINESS_COLUMNS), src, S.KEY, S.VERSION, source_is_unique=True)


def open_version(current: DataFrame, open_end: str | None = None) -> DataFrame:
    """Current rows as open history versions: active, expiring at the open end."""
    return columns_of(current.withColumns({S.ACTIVE: F.lit(True), S.EXPIRY: P.open_end(open_end)}), S.HISTORY_COLUMNS)


def newest_version_per_key(df: DataFrame, keys=S.KEY, version: str = S.VERSION) -> DataFrame:
    """One row per key with the greatest ``version`` as ``_newest``."""
    keys = _names(keys)
    return df.groupBy(*keys).agg(F.max(version).alias("_newest"))


def close_superseded(history: DataFrame, current: DataFrame, scope: str = "all", gap_seconds: float = 1.0) -> DataFrame:
    """Close history versions older than their key's current version.

    A history row whose id has a current row with a greater ``updated_on``
    (the greatest, if the id repeats) gets ``is_active = false`` and expires
    one second before that current version.  With ``scope='all'`` already
    closed rows are rewritten too; with ``scope='active'`` only open rows are
    closed, so closed intervals never overlap.  All other rows are unchanged.
    """
    if scope not in ("all", "active"):
        raise ValueError("scope must be 'all' or 'active'")
    cols = history.columns
    newest = newest_version_per_key(current)
    h = history.join(newest, S.KEY, "left")
    close = F.col("_newest") > F.col(S.VERSION)
    if scope == "active":
        close = close & F.col(S.ACTIVE)
    close = F.coalesce(close, F.lit(False))
    changed = {
        S.ACTIVE: ~close & F.col(S.ACTIVE),
        S.EXPIRY: F.when(close, P.one_second_before("_newest", gap_seconds)).otherwise(F.col(S.EXPIRY)),
    }
    return columns_of(h.withColumns(changed), cols)


def history_expire(history: DataFrame, current: DataFrame, scope: str = "all") -> DataFrame:
    """History stage one: close superseded versions and add unknown keys.

    Every history row, closed as ``close_superseded`` does, plus one open
    version per current row whose id the history does not have at all.
    """
    closed = close_superseded(history, current, scope)
    known = history.select(S.KEY).distinct()
    added = open_version(current.join(known, S.KEY, "left_anti"))
    return closed.unionByName(added)


def history_insert_versions(history: DataFrame, current: DataFrame, open_end: str | None = None) -> DataFrame:
    """History stage two: the current rows whose (id, updated_on) history lacks.

    Returned as open versions; a NULL ``updated_on`` never matches, and
    repeated current rows give repeated versions.
    """
    missing = current.join(
        history.select(S.KEY, S.VERSION).distinct(), [S.KEY, S.VERSION], "left_anti"
    )
    return open_version(missing, open_end)


def refresh_history(
    history: DataFrame,
    new_current: DataFrame,
    scope: str = "all",
    gap_seconds: float = 1.0,
    open_end: str | None = None,
) -> DataFrame:
    """Both history stages in one plan.

    Old rows closed against the new current table, plus an open version for
    every new-current row whose (id, updated_on) the old history lacks — which
    covers ids the history lacks entirely.
    """
    closed = close_superseded(history, new_current, scope, gap_seconds)
    return closed.unionByName(history_insert_versions(history, new_current, open_end))


def require_not_null(df: DataFrame, columns: Sequence[str], what: str) -> DataFrame:
    """Fail the job that consumes ``df`` if any of ``columns`` is NULL."""
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.col(c).isNull()
    first = columns[0]
    return df.withColumn(
        first,
        F.when(bad, F.raise_error(F.lit(f"{what}: null {' or '.join(columns)}"))).otherwise(F.col(first)),
    )
