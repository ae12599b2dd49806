"""First load of the direct history, from all landed pulls.

The daily direct run adds one pull to a history that exists.  This builds the
history to start from.  The versions are computed once and written in parts;
each part is then inserted at most once, in files of bounded size.  A load
that stopped goes on with the parts that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.operators.direct import arrest_turned
from verlake.operators.keys import latest_per_key, with_neighbors
from verlake.operators.normalize import direct_columns, direct_problem
from verlake.plans.publish import LOAD_COLUMN, SnapshotStore, append_load, path_exists, read_lake

_TAG = "first-load"


def all_versions(feed: DataFrame) -> DataFrame:
    """The direct history of every version in ``feed``.

    One row per id and version, from the earliest pull that has it.  The newest
    version of an id is active.  The arrest date is set where the flag turns
    true.  Rows that cannot be typed, or have no version, are left out.
    """
    good = feed.where(direct_problem(check_times=True).isNull() & F.col(S.VERSION).isNotNull())
    typed = good.select(*direct_columns(), S.PULL_TIME)
    first_seen = latest_per_key(typed, [S.KEY, S.VERSION], S.VERSION, earliest_first=[S.PULL_TIME])
    # Only the flag travels between versions, not whole rows.
    near = with_neighbors(first_seen, S.KEY, S.VERSION, ["arrest"])
    turned = F.when(arrest_turned(F.col("arrest"), F.col("prev_arrest")), F.to_date(S.VERSION))
    return near.select(*S.BUSINESS_COLUMNS, turned.alias(S.ARREST_DATE), (~F.col("has_next")).alias(S.ACTIVE))


def load_history(feed: DataFrame, root: str, parts: int = 16, batch_rows: int = 5000) -> DataFrame:
    """Load the history under ``root`` from all pulls in ``feed``; returns it.

    Rows that cannot be typed go to ``root``/quarantine with a reason.  A
    failing insert stops the load; calling this again inserts just what is
    missing, from the versions computed the first time.  A finished load is
    left as it is.  A part is one insert job; more parts mean less work repeated
    after a stop.
    """
    spark = feed.sparkSession
    store, history = SnapshotStore(spark, f"{root}/versions"), f"{root}/history"
    if _TAG not in store.committed_tags():
        bad = feed.select("id", "updated_on", S.PULL_TIME, direct_problem(check_times=True).alias("reason")).where("reason is not null")
        append_load(bad, f"{root}/quarantine", _TAG)
        part = F.pmod(F.xxhash64(S.KEY, S.VERSION), F.lit(parts)).cast("int")
        store.commit(_TAG, store.write_parts("versions", all_versions(feed), _TAG, part, range(parts)))
    # The number of parts is that of the first call, whatever this one asks for.
    for p in sorted(int(name.rsplit("/", 1)[1]) for name in store.paths_of(_TAG)):
        if not path_exists(spark, f"{history}/{LOAD_COLUMN}=part-{p}"):
            append_load(store.read_parts("versions", S.DIRECT_HISTORY, [p]), history, f"part-{p}", batch_rows)
    return read_lake(spark, history, S.DIRECT_HISTORY)
