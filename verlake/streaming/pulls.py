"""Structured Streaming over landed pulls.

A pull may land as any number of files.  Once all of them are written,
``finish_pull`` announces the pull in one small file; the streams read these
announcements and then the whole folder each one names, so no pull is ever
applied in part.  Each micro-batch is handed to ``foreachBatch``, which
applies the pulls it announces in pull-date order.  State between batches lives in published tables, not in the stream:

* every applied pull publishes its tables under a tag naming the pull date,
  and a pull whose tag is already committed is skipped — so a batch replayed
  after a failure, or a restart from the checkpoint, applies nothing twice;
* lake appends are keyed by load and replace their own partition.

Envelope decoding uses the stream's own aggregation state instead, because
its dedup state is per message id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.functions.envelope import envelope_payload, envelope_status
from verlake.operators.merge import merge_latest, refresh_history, upsert_current
from verlake.operators.normalize import direct_problem, pulled_on
from verlake.plans import direct as DP
from verlake.plans import lake as LP
from verlake.plans.publish import LOAD_COLUMN, PROBLEM_COLUMN, SnapshotStore, append_checked, append_load, path_exists, read_lake, write_record
from verlake.plans.warehouse import checked_lake

FAILURES = "failed_pulls"
_FAILURE_SCHEMA = "pull_date date, error string"


_FINISHED = "pull_date date, path string"


def finish_pull(spark: SparkSession, landing: str, pull_date: date, path: str) -> None:
    """Announce, once, a pull whose files are all written under ``path``."""
    write_record(spark, f"{landing}/finished/{pull_date}-{uuid.uuid4().hex[:12]}.json", [{"pull_date": pull_date, "path": path}])


def pull_stream(spark: SparkSession, landing: str, pulls_per_batch: int = 1) -> DataFrame:
    """Finished pulls as a stream of pull_date and path, in the order of their announcement."""
    return (
        spark.readStream.schema(_FINISHED)
        .option("maxFilesPerTrigger", pulls_per_batch)
        .json(f"{landing}/finished")
    )


def landed_rows(finished: DataFrame) -> DataFrame:
    """All landed rows of the pulls in ``finished``."""
    paths = [r["path"] for r in finished.select("path").distinct().collect()]
    return finished.sparkSession.read.schema(S.LANDED_RECORD).parquet(*paths)


def _run(stream: DataFrame, handler: Callable, checkpoint: str, stop_after: int | None = None) -> None:
    """Drain the stream with ``handler`` per micro-batch, then stop.

    ``stop_after`` processes at most that many micro-batches in this run (used
    to show that a restart resumes where the checkpoint left off).
    """
    seen = {"n": 0}

    def each(df: DataFrame, batch_id: int) -> None:
        if stop_after is not None and seen["n"] >= stop_after:
            seen["stopped"] = True
            raise _Stop()
        handler(df, batch_id)
        seen["n"] += 1

    q = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    except Exception:
        if not seen.get("stopped"):
            raise
    finally:
        if q.isActive:
            q.stop()


class _Stop(Exception):
    """Raised inside a batch to stop a run early; the batch is not committed."""


def _record_failure(spark: SparkSession, root: str, d: date, bad_rows: int) -> None:
    rows = spark.createDataFrame([(d, f"{bad_rows} unconvertible rows")], _FAILURE_SCHEMA)
    append_load(rows, f"{root}/{FAILURES}", f"{d}")


def read_failures(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("pull_date", T.DateType()), T.StructField("error", T.StringType())])
    return read_lake(spark, f"{root}/{FAILURES}", schema)


def _per_pull(df: DataFrame, apply: Callable[[DataFrame, date], None]) -> None:
    for r in sorted(df.distinct().collect()):
        apply(df.sparkSession.read.schema(S.LANDED_RECORD).parquet(r["path"]), r["pull_date"])


# ------------------------------------------------------------------ lake

def stream_lake_ingest(
    spark: SparkSession, landing: str, root: str, days: int = 3, pulls_per_batch: int = 32, stop_after=None
) -> str:
    """Append each landed pull to the lake once; pulls with a bad row are reported.

    All pulls of a micro-batch are checked in one aggregation and the clean
    ones appended in one job, each into its own load partition (so a
    replayed batch replaces rather than repeats).  Returns the lake path;
    failed pulls are listed by ``read_failures``.
    """
    lake = f"{root}/lake"

    def handler(finished: DataFrame, batch_id: int) -> None:
        df = landed_rows(finished)
        run = F.to_date(S.PULL_TIME)
        in_window = P.to_timestamp("updated_on") >= F.date_sub(run, int(days)).cast("timestamp_ntz")
        checked = df.groupBy(run.alias("pull_date")).agg(
            F.count_if(F.coalesce(in_window, F.lit(False)) & LP.lake_problem().isNotNull()).alias("bad")
        ).collect()
        clean = [r["pull_date"] for r in checked if r["bad"] == 0]
        for r in checked:
            if r["bad"]:
                _record_failure(spark, root, r["pull_date"], r["bad"])
        if clean:
            rows = LP.backfill_rows(df.where(run.isin(clean)), min(clean), max(clean), days)
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(LP.LOAD_COLUMN)
                .parquet(lake)
            )

    _run(pull_stream(spark, landing, pulls_per_batch), handler, f"{root}/_checkpoint", stop_after)
    return lake


# ------------------------------------------------------------- warehouse

def incremental_refresh(
    spark: SparkSession,
    landing: str,
    root: str,
    current: DataFrame,
    history: DataFrame,
    days: int = 3,
    scope: str = "all",
    stop_after=None,
    parts: int = 4,
) -> SnapshotStore:
    """Lake ingest then warehouse refresh, one pull at a time.

    The lake starts empty; ``current`` and ``history`` are the tables before
    the first pull.  Each pull publishes what it changed under its date; a pull
    whose lake run fails is reported and changes nothing.

    Both tables are kept in ``parts`` parts by a hash of the id.  After the
    first pull, which goes over everything, a pull reads and rewrites only the
    parts its ids are in; read the tables with :func:`warehouse_tables`.  Choose
    as many parts as a pull has ids, or more, where most parts should be left
    alone.
    """
    lake = f"{root}/lake"
    store = SnapshotStore(spark, f"{root}/tables")
    part = F.pmod(F.hash(S.KEY), F.lit(parts))
    # Built once: the run date and load time come from the rows, so every pull has the same plan.
    run = F.to_date(S.PULL_TIME)
    in_window = P.to_timestamp(S.VERSION) >= F.date_sub(run, int(days)).cast("timestamp_ntz")
    typed = [*LP.lake_columns(LP.default_load_time(run)), LP.lake_problem().alias(PROBLEM_COLUMN)]
    check = {"bad": F.count(PROBLEM_COLUMN), "parts": F.collect_set(part)}
    # Rows without a version are added to the history by every refresh, wherever they are.
    unversioned = [r[0] for r in current.where(F.col(S.VERSION).isNull()).select(part).distinct().collect()]

    def apply(pull: DataFrame, d: date) -> None:
        tag = f"{d}"
        if tag in store.committed_tags():
            return
        lid = LP.load_id(d, LP.default_ingested_at(d))
        found = append_checked(pulled_on(pull, d).where(in_window).select(*typed), lake, lid, check)
        if found["bad"]:
            _record_failure(spark, root, d, found["bad"])
            return
        # The current table already holds every earlier load of this lake (ties
        # go to the earlier load), so merging just this load equals merging the
        # whole lake, and a run reads only its own partition.
        load = spark.read.schema(S.LAKE).parquet(f"{lake}/{LOAD_COLUMN}={lid}")
        if store.committed_tags():
            touched = sorted({*found["parts"], *unversioned})
            old = store.read_parts("current", S.CURRENT, touched), store.read_parts("history", S.HISTORY, touched)
        else:
            touched, old = range(parts), (current, history)
        paths = store.write_parts("current", upsert_current(old[0], checked_lake(load)), tag, part, touched)
        new_current = store.spark.read.schema(S.CURRENT).parquet(*[p for p in paths.values() if path_exists(spark, p)])
        paths |= store.write_parts("history", refresh_history(old[1], new_current, scope), tag, part, touched)
        store.commit(tag, paths, seq=int(d.strftime("%Y%m%d")))

    _run(pull_stream(spark, landing), lambda df, _: _per_pull(df, apply), f"{root}/_checkpoint", stop_after)
    return store


def warehouse_tables(store: SnapshotStore, current: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current and history tables as the last pull left them; the given ones if none was applied."""
    parts = {name.split("/")[1] for name in store.current_paths()}
    if not parts:
        return current, history
    return store.read_parts("current", S.CURRENT, parts), store.read_parts("history", S.HISTORY, parts)


# ---------------------------------------------------------------- direct

def incremental_direct_refresh(
    spark: SparkSession, landing: str, root: str, history: DataFrame, days: int = 2, stop_after=None
) -> SnapshotStore:
    """The direct run, one pull at a time, against the history the previous pull left.

    A pull whose run fails (a kept row without an integer id or year) is
    reported and changes nothing.
    """
    store = SnapshotStore(spark, f"{root}/tables")

    def apply(pull: DataFrame, d: date) -> None:
        tag = f"{d}"
        if tag in store.committed_tags():
            return
        paths = store.current_paths()
        hist = spark.read.schema(S.DIRECT_HISTORY).parquet(paths["history"]) if "history" in paths else history
        if bad := DP.direct_window(pull, d, days).where(direct_problem().isNotNull()).count():
            _record_failure(spark, root, d, bad)
            return
        path = store.write("history", DP.direct_refresh(pull, hist, d, days), tag)
        store.commit(tag, {"history": path}, seq=int(d.strftime("%Y%m%d")))

    _run(pull_stream(spark, landing), lambda df, _: _per_pull(df, apply), f"{root}/_checkpoint", stop_after)
    return store


def latest(store: SnapshotStore, table: str, schema, fallback: DataFrame) -> DataFrame:
    """The latest published version of a table, or ``fallback`` if none."""
    df = store.read(table, schema)
    return fallback if df is None else df


# ---------------------------------------------------------- run counts

def run_counts_for(pulls: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-pull counts for a set of pulls, given the per-id maxima seen before them.

    Returns (counts, new seen).  Each id's maximum per pull is compared with
    the running maximum over the earlier pulls of the set and ``seen``; the
    window is per id over at most one row per pull.
    """
    from pyspark.sql import Window

    v = P.to_timestamp("updated_on")
    run = F.to_date(S.PULL_TIME)
    rows = pulls.groupBy(run.alias("pull_date")).agg(F.count(F.lit(1)).alias("rows"))
    per = pulls.where(F.col("id").isNotNull() & v.isNotNull()).groupBy("id", run.alias("pull_date")).agg(F.max(v).alias("_v"))
    per = per.join(seen, "id", "left")
    w = Window.partitionBy("id").orderBy("pull_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.col("_max"), F.max("_v").over(w))
    flagged = per.select("id", "pull_date", "_v", before.alias("_before"))
    counts = flagged.groupBy("pull_date").agg(
        F.count_if(F.col("_before").isNull()).alias("new_ids"),
        F.count_if(F.col("_v") > F.col("_before")).alias("changed_ids"),
    )
    out = rows.join(counts, "pull_date", "left").select(
        "pull_date", "rows",
        F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
        F.coalesce("changed_ids", F.lit(0)).cast("long").alias("changed_ids"),
    )
    latest_seen = per.groupBy("id").agg(F.max("_v").alias("_max"))
    new_seen = merge_latest(seen, latest_seen, "id", "_max")
    return out, new_seen


def stream_run_counts(spark: SparkSession, landing: str, root: str, pulls_per_batch: int = 32, stop_after=None) -> DataFrame:
    """Per pull date: rows landed, ids never seen before, ids with a newer version.

    The per-id greatest version seen so far is a published table; each
    micro-batch (any number of pulls, in date order) is counted against it in
    one pass and publishes the new maxima with its counts.
    """
    store = SnapshotStore(spark, f"{root}/tables")
    seen_schema = "id string, _max timestamp_ntz"
    counts_schema = "pull_date date, rows bigint, new_ids bigint, changed_ids bigint"

    def handler(df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags():
            return
        paths = store.current_paths()
        seen = spark.read.schema(seen_schema).parquet(paths["seen"]) if "seen" in paths else spark.createDataFrame([], seen_schema)
        counts, new_seen = run_counts_for(landed_rows(df), seen)
        store.publish(tag, {"seen": new_seen, f"counts_{batch_id:08d}": counts}, seq=batch_id)

    _run(pull_stream(spark, landing, pulls_per_batch), handler, f"{root}/_checkpoint", stop_after)
    paths = [p for name, p in store.current_paths().items() if name.startswith("counts_")]
    if not paths:
        return spark.createDataFrame([], counts_schema)
    return spark.read.schema(counts_schema).parquet(*paths)


# -------------------------------------------------------- current upsert

def stream_current_upsert(
    spark: SparkSession, lake_path: str, root: str, current: DataFrame, files_per_batch: int = 1000, stop_after=None
) -> DataFrame:
    """Keep the current table up to date from the lake read as a stream.

    Each micro-batch is merged latest-wins into the published current table
    (starting from ``current``).  The merge is order-insensitive for rows
    arriving in load order, so the result does not depend on how the lake is
    cut into micro-batches.
    """
    store = SnapshotStore(spark, f"{root}/tables")
    stream = spark.readStream.schema(S.LAKE).option("maxFilesPerTrigger", files_per_batch).parquet(lake_path)

    def handler(df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags():
            return
        cur = latest(store, "current", S.CURRENT, current)
        store.publish(tag, {"current": upsert_current(cur, df)}, seq=batch_id)

    _run(stream, handler, f"{root}/_checkpoint", stop_after)
    return latest(store, "current", S.CURRENT, current)


# ------------------------------------------------------------- envelopes

def stream_envelope_decode(spark: SparkSession, envelopes_path: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """One trigger per accepted message id, deduplicated across batches and restarts.

    The stream's aggregation state holds, per message id, the first receipt,
    the delivery count and the payload of the earliest delivery; each batch's
    updated rows replace their ids in the published result.
    """
    store = SnapshotStore(spark, f"{root}/tables")
    schema = "message_id string, first_received timestamp_ntz, deliveries bigint, payload string"
    src = spark.readStream.schema(S.ENVELOPES).option("maxFilesPerTrigger", files_per_batch).parquet(envelopes_path)
    accepted = src.where(F.col("message_id").isNotNull() & (envelope_status("body") == "accepted"))
    agg = accepted.groupBy("message_id").agg(
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(envelope_payload("body"), F.col("received_at")).alias("payload"),
    )

    def handler(df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags():
            return
        prev = store.read("triggers", None)
        prev = prev if prev is not None else spark.createDataFrame([], schema)
        upd = df.select("message_id", "first_received", "deliveries", "payload")
        merged = prev.join(upd.select("message_id"), "message_id", "left_anti").unionByName(upd)
        store.publish(tag, {"triggers": merged}, seq=batch_id)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = store.read("triggers", None)
    return out if out is not None else spark.createDataFrame([], schema)

