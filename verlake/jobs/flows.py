"""The three pipelines and their building blocks, run over stored tables.

Each function takes a session and the folder holding the tables, runs the
job with parameters chosen from the data (see ``params``), and returns the
result as a DataFrame.  Jobs that publish tables write them to a new folder
under the session's work root and return what was written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import envelope as E
from verlake.functions import parse as P
from verlake.jobs import params
from verlake.operators import direct as D
from verlake.operators import merge as M
from verlake.operators import normalize as N
from verlake.operators import keys as K
from verlake.plans import direct as DP
from verlake.plans import history_load as HP
from verlake.plans import lake as LP
from verlake.plans import warehouse as WP
from verlake.plans.publish import SnapshotStore, read_lake
from verlake.session import fresh_dir
from verlake.sources.feed import read_feed, table
from verlake.sources.paged import read_pages

# Lookback of the lake flow and of the direct flow, in days.
LAKE_DAYS = 3
DIRECT_DAYS = 2


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, f"{tables_dir.rstrip('/')}/feed_records.parquet")


# ------------------------------------------------------------------- sources

def feed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record with the declared all-text schema."""
    return _feed(spark, tables_dir)


def feed_paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages read one partition per page, bound applied at the source.

    The bound is midnight eight days before the latest pull (the widest
    lookback the flows use).
    """
    feed = _feed(spark, tables_dir)
    as_of = params.latest_pull_date(feed)
    bound = P.midnight_days_before(as_of, 8)
    since = spark.range(1).select(bound.cast("string")).first()[0]
    return read_pages(spark, f"{tables_dir.rstrip('/')}/feed_records.parquet", since=since)


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows updated since midnight three days before the latest pull."""
    feed = _feed(spark, tables_dir)
    return N.lookback(feed, params.latest_pull_date(feed), LAKE_DAYS)


# ------------------------------------------------------------------- typing

def lake_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed records typed the lake way, stamped with the latest run's load time."""
    feed = _feed(spark, tables_dir)
    return N.lake_normalize(feed, params.run_time(params.latest_pull_date(feed)))


def direct_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed records typed the direct way."""
    return N.direct_normalize(_feed(spark, tables_dir))


def parse_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed record: the address fields parsed from its location's JSON text, and whether it had a
    location and a readable address.
    """
    return N.parse_nested_json(_feed(spark, tables_dir))


def schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows that break the declared lake schema's key rules."""
    lake = table(spark, tables_dir, "lake_incidents")
    return N.schema_violations(lake, S.struct_from_fields(S.LAKE_FIELD_LIST))


# ------------------------------------------------------------------- merges

def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest lake row per id, ties to the earliest load."""
    lake = table(spark, tables_dir, "lake_incidents")
    return K.latest_per_key(lake, S.KEY, S.VERSION, earliest_first=[S.LOAD_TIME])


def upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table after merging the whole lake, published once."""
    lake = table(spark, tables_dir, "lake_incidents")
    current = table(spark, tables_dir, "incident_current")
    store = SnapshotStore(spark, fresh_dir(spark, "upsert_current"))
    path = store.publish("upsert", {"current": M.upsert_current(current, lake)})["current"]
    return spark.read.schema(S.CURRENT).parquet(path)


def open_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table as open history versions (active, expiring at the open end)."""
    return M.open_version(table(spark, tables_dir, "incident_current"))


def history_expire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History stage one: versions older than their id's current row closed, ids the history lacks
    added as open versions.
    """
    return M.history_expire(
        table(spark, tables_dir, "incident_history"), table(spark, tables_dir, "incident_current")
    ).select(*S.HISTORY_COLUMNS)


def history_insert_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History stage two: current rows whose (id, updated_on) the history lacks, as open versions."""
    return M.history_insert_versions(
        table(spark, tables_dir, "incident_history"), table(spark, tables_dir, "incident_current")
    ).select(*S.HISTORY_COLUMNS)


# ---------------------------------------------------------------- warehouse

def _warehouse(spark: SparkSession, tables_dir: str, scope: str) -> DataFrame:
    store = SnapshotStore(spark, fresh_dir(spark, f"warehouse_{scope}"))
    paths = WP.run_warehouse_refresh(
        spark,
        store,
        table(spark, tables_dir, "lake_incidents"),
        table(spark, tables_dir, "incident_current"),
        table(spark, tables_dir, "incident_history"),
        tag="refresh",
        scope=scope,
    )
    return spark.read.schema(S.HISTORY).parquet(paths["history"])


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History after merging the lake into current and history (closing all older versions)."""
    return _warehouse(spark, tables_dir, "all")


def warehouse_refresh_active_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``warehouse_refresh`` but closing only open versions."""
    return _warehouse(spark, tables_dir, "active")


def warehouse_refresh_from_load(spark: SparkSession, tables_dir: str, load_date: date | None = None) -> DataFrame:
    """History after merging one load of the lake (by default the latest) into current and history.

    Equals ``warehouse_refresh`` if the current table already holds every other load.
    """
    lake = table(spark, tables_dir, "lake_incidents")
    load_date = load_date or params.latest_version(lake, S.LOAD_TIME).date()
    paths = WP.run_load_refresh(
        spark,
        SnapshotStore(spark, fresh_dir(spark, "warehouse")),
        lake,
        table(spark, tables_dir, "incident_current"),
        table(spark, tables_dir, "incident_history"),
        load_date,
    )
    return spark.read.schema(S.HISTORY).parquet(paths["history"])


# --------------------------------------------------------------------- lake

def lake_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows appended by the run for the latest pull that passes validation."""
    feed = _feed(spark, tables_dir)
    as_of = params.latest_clean_lake_pull(feed, LAKE_DAYS)
    lake_path = fresh_dir(spark, "lake")
    LP.run_lake_ingest(feed, lake_path, as_of, LAKE_DAYS, params.run_time(as_of))
    return read_lake(spark, lake_path, S.LAKE)


def lake_ingest_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows of the lake run for the latest pull (good rows are appended)."""
    feed = _feed(spark, tables_dir)
    as_of = params.latest_pull_date(feed)
    root = fresh_dir(spark, "lake_q")
    LP.run_lake_ingest_with_quarantine(
        feed, f"{root}/lake", f"{root}/quarantine", as_of, LAKE_DAYS, params.run_time(as_of)
    )
    return read_lake(spark, f"{root}/quarantine", S.QUARANTINE)


# ------------------------------------------------------------------- direct

def _direct_inputs(spark: SparkSession, tables_dir: str):
    feed = _feed(spark, tables_dir)
    history = table(spark, tables_dir, "arrest_history")
    as_of = params.latest_clean_direct_pull(feed, DIRECT_DAYS)
    return feed, history, as_of


#: The trigger message of a scheduled run.
SCHEDULED = '{"message": {}}'


def direct_refresh(spark: SparkSession, tables_dir: str, trigger_body: str = SCHEDULED) -> DataFrame:
    """Direct history after the run for the latest pull that passes validation.

    An empty or malformed ``trigger_body`` is refused before anything runs.
    """
    feed, history, as_of = _direct_inputs(spark, tables_dir)
    store = SnapshotStore(spark, fresh_dir(spark, "direct"))
    path = DP.run_direct_refresh(spark, store, feed, history, as_of, DIRECT_DAYS, trigger_body)
    return spark.read.schema(S.DIRECT_HISTORY).parquet(path)


def direct_refresh_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows of the direct run for the latest pull (history is written)."""
    feed = _feed(spark, tables_dir)
    history = table(spark, tables_dir, "arrest_history")
    as_of = params.latest_pull_date(feed)
    root = fresh_dir(spark, "direct_q")
    store = SnapshotStore(spark, f"{root}/store")
    DP.run_direct_refresh_with_quarantine(spark, store, f"{root}/quarantine", feed, history, as_of, DIRECT_DAYS)
    return read_lake(spark, f"{root}/quarantine", S.QUARANTINE)


def direct_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The direct history loaded for the first time, from every landed pull."""
    return HP.load_history(_feed(spark, tables_dir), fresh_dir(spark, "direct_load"))


def _batch(spark: SparkSession, tables_dir: str):
    """The direct history, and the typable rows of the latest pull, if possible one without bad rows."""
    feed = _feed(spark, tables_dir)
    as_of = params.latest_direct_pull(feed, DIRECT_DAYS)
    return table(spark, tables_dir, "arrest_history"), D.newest_per_id(DP.direct_batch(feed, as_of, DIRECT_DAYS, strict=False))


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest direct batch whose id has no active history row."""
    history, batch = _batch(spark, tables_dir)
    return D.new_rows(batch, history).select(S.KEY, S.VERSION, "arrest")


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest direct batch newer than every active version of their id, with that
    version's arrest flag.
    """
    history, batch = _batch(spark, tables_dir)
    return D.changed_rows(batch, history).select(S.KEY, S.VERSION, "arrest", "prev_arrest")


def deactivate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct history with every row of the run's changed ids closed."""
    history, batch = _batch(spark, tables_dir)
    keys = D.changed_rows(batch, history).select(S.KEY)
    return D.deactivate_keys(history, keys).select(*S.DIRECT_HISTORY_COLUMNS)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report of the latest direct run: rows pulled, active rows, ids to close, rows to insert."""
    feed, history = _feed(spark, tables_dir), table(spark, tables_dir, "arrest_history")
    as_of = params.latest_direct_pull(feed, DIRECT_DAYS)
    pulled = DP.direct_window(feed, as_of, DIRECT_DAYS)
    batch = DP.direct_batch(feed, as_of, DIRECT_DAYS, strict=False)
    return D.run_counts(pulled, history, batch)


def active_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, arrest, updated_on and is_active of the active rows of the direct history."""
    return D.active_snapshot(table(spark, tables_dir, "arrest_history"))


def transition_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per direct-history row, the date its id's arrest flag turned true at that version (else NULL)."""
    return D.transition_date(table(spark, tables_dir, "arrest_history"))


# ---------------------------------------------------------------- envelopes

def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per push message: empty, malformed or accepted, and its decoded payload."""
    return E.decode_envelopes(table(spark, tables_dir, "envelopes"))



def lake_backfill(spark: SparkSession, tables_dir: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Lake rows of a rerun from the first to the last pull date given.

    Without dates, all pulls since the latest bad one that a clean one follows.

    Every date's window is appended in one job, keyed by load; loads already
    present are not appended again.
    """
    feed = _feed(spark, tables_dir)
    if first is None or last is None:
        clean = params.trailing_clean_pulls(feed, LAKE_DAYS, N.lake_problem())
        first, last = first or clean[0], last or clean[1]
    lake_path = fresh_dir(spark, "backfill")
    LP.run_lake_backfill(feed, lake_path, first, last, LAKE_DAYS)
    return read_lake(spark, lake_path, S.LAKE)


def lake_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows added for incident versions that landed in some pull but never reached the lake."""
    feed = _feed(spark, tables_dir)
    ingested_at = params.run_time(params.latest_pull_date(feed))
    root = fresh_dir(spark, "gap_fill")
    LP.run_lake_gap_fill(feed, table(spark, tables_dir, "lake_incidents"), f"{root}/lake", f"{root}/quarantine", ingested_at)
    return read_lake(spark, f"{root}/lake", S.LAKE)


def table_version_cleanup(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """The versions of the current table that weekly merges of the lake publish, and which a cleanup keeps."""
    lake = table(spark, tables_dir, "lake_incidents")
    store = SnapshotStore(spark, fresh_dir(spark, "versions"))
    week = F.date_trunc("week", F.col(S.LOAD_TIME)).cast("timestamp_ntz")
    weeks = sorted(r[0] for r in lake.select(week).distinct().collect())
    versions, current = [], K.columns_of(table(spark, tables_dir, "incident_current"), S.BUSINESS_COLUMNS)
    for number, start in enumerate([None, *weeks]):
        if start:
            current = M.upsert_current(current, lake.where(week == P.ts_literal(start)))
        path = store.publish(f"{number}", {"current": current}, seq=number)["current"]
        current = spark.read.schema(S.CURRENT).parquet(path)
        held = current.agg(F.count("*"), F.count_distinct(S.KEY), F.max(S.VERSION)).first()
        versions.append((number, path, *held))
    store.remove_old_versions("current", keep)
    kept = store.versions("current")
    return spark.createDataFrame(
        [(number, rows, ids, newest, path in kept) for number, path, rows, ids, newest in versions],
        "version int, row_count bigint, ids bigint, newest timestamp_ntz, kept boolean",
    )


def push_triggered_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide the run each push message triggers, apply the runs, report per delivery.

    Returns the trigger plan with, per triggered run, whether it was applied
    (a run over a pull that fails validation is not).  The direct history
    after all runs is published once under the work root.
    """
    from verlake.plans import push

    feed = _feed(spark, tables_dir)
    plan = push.trigger_plan(table(spark, tables_dir, "envelopes"), feed)
    new_history, outcome = push.run_triggers(plan, feed, table(spark, tables_dir, "arrest_history"), DIRECT_DAYS)
    store = SnapshotStore(spark, fresh_dir(spark, "push"))
    store.publish("push", {"history": new_history, "runs": outcome})
    runs = spark.read.parquet(store.current_paths()["runs"])
    out = plan.join(runs, "run_date", "left")
    applied = F.when(F.col("action") == "run", F.coalesce(F.col("applied"), F.lit(False)))
    return out.select(*[c for c in plan.columns], applied.alias("applied"))
