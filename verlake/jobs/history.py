"""History and current-table jobs over stored tables.

Each function takes a session and the folder holding the tables and returns
the job's result; repair jobs publish the repaired table once and return
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.jobs import params
from verlake.operators import history as H
from verlake.plans.lake import lake_compaction as compact_lake
from verlake.plans.publish import SnapshotStore
from verlake.session import fresh_dir
from verlake.sources.feed import table


def _history(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "incident_history")


def _publish(spark: SparkSession, name: str, df: DataFrame, schema) -> DataFrame:
    store = SnapshotStore(spark, fresh_dir(spark, name))
    path = store.publish(name, {name: df})[name]
    return spark.read.schema(schema).parquet(path)


def point_in_time_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident's state ten days before the newest stored version."""
    h = _history(spark, tables_dir)
    return H.point_in_time(h, params.snapshot_moment(h)).select(*S.HISTORY_COLUMNS)


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-level change log: each business field that changed between consecutive versions of an
    incident.
    """
    return H.version_changes(_history(spark, tables_dir))


def version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident: distinct versions, rows, first and last version, active rows."""
    return H.version_counts(_history(spark, tables_dir))


def history_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident, each broken law of the history (active rows, repeated or null versions, stale
    actives, open/closed mismatches).
    """
    return H.integrity_report(_history(spark, tables_dir))


def current_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents where the current table and the active history rows disagree, with the kind of
    disagreement.
    """
    return H.reconcile_current(table(spark, tables_dir, "incident_current"), _history(spark, tables_dir))


def orphan_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with orphaned keys reopened, published as one new version."""
    return _publish(spark, "history", H.reopen_orphans(_history(spark, tables_dir)), S.HISTORY)


def expiry_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with each closed version expiring one second before the next version, so intervals
    no longer overlap.
    """
    return H.repair_expiry(_history(spark, tables_dir)).select(*S.HISTORY_COLUMNS)


def history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history rebuilt from the lake in one pass, each version closing at the next."""
    return H.rebuild_from_lake(table(spark, tables_dir, "lake_incidents"))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without versions whose payload repeats the previous version's, re-linked."""
    return H.compact(_history(spark, tables_dir))


def history_form_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flag-form direct history converted to the expiry form of the warehouse history."""
    return H.flag_form_to_expiry_form(table(spark, tables_dir, "arrest_history"))


def current_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table recovered from the history: each incident's newest active row (else newest row)."""
    return H.current_from_history(_history(spark, tables_dir))


def warehouse_direct_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions on which the warehouse and direct histories disagree (missing on one side, active
    state, arrest flag).
    """
    return H.reconcile_histories(_history(spark, tables_dir), table(spark, tables_dir, "arrest_history"))


def arrest_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive versions where an incident's arrest flag went from true back to false."""
    return H.arrest_reversals(_history(spark, tables_dir))


def updates_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, incidents, first versions and mean incident age per update day."""
    h = _history(spark, tables_dir).where(F.col(S.VERSION).isNotNull())
    pairs = h.groupBy(S.KEY, S.VERSION).agg(F.min("date").alias("_date"))
    first = pairs.groupBy(S.KEY).agg(F.min(S.VERSION).alias("_first"))
    p = pairs.join(first, S.KEY, "left")
    age = F.when(F.col("_date").isNotNull(), P.days_between(F.col(S.VERSION), F.col("_date")))
    return p.groupBy(F.to_date(S.VERSION).alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(S.KEY).cast("long").alias("incidents"),
        F.count_if(F.col(S.VERSION) == F.col("_first")).alias("first_versions"),
        F.avg(age).alias("mean_age_days"),
    )


def arrest_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident with an arrest date: incident date, first arrest date, days between."""
    h = table(spark, tables_dir, "arrest_history").where(F.col(S.ARREST_DATE).isNotNull())
    order = F.struct(F.col(S.ARREST_DATE), F.col(S.VERSION).isNull(), F.col(S.VERSION))
    g = h.groupBy(S.KEY).agg(
        F.min(S.ARREST_DATE).alias("first_arrest_date"),
        F.min_by(F.to_date("date"), order).alias("incident_date"),
    )
    return g.select(
        S.KEY, "incident_date", "first_arrest_date",
        F.datediff("first_arrest_date", "incident_date").cast("int").alias("days"),
    )


def arrests_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest flags recorded per day they turned true and per district: incidents and rows."""
    h = table(spark, tables_dir, "arrest_history").where(F.col(S.ARREST_DATE).isNotNull())
    return h.groupBy(S.ARREST_DATE, "district").agg(
        F.count_distinct(S.KEY).cast("long").alias("arrests"), F.count(F.lit(1)).alias("rows")
    )


def lake_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake with one row per incident version, published as one new version."""
    return _publish(spark, "lake", compact_lake(table(spark, tables_dir, "lake_incidents")), S.LAKE)



def arrest_turn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents scored by a model of whether the arrest flag later turns true."""
    from verlake.operators.classify import train_and_score

    return train_and_score(_history(spark, tables_dir))


def versions_in_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions in effect during the week ending three days before the newest version."""
    from datetime import timedelta

    h = _history(spark, tables_dir)
    newest = params.latest_version(h)
    return H.versions_in_effect(h, newest - timedelta(days=10), newest - timedelta(days=3))


def refresh_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level changes the warehouse refresh of the stored lake makes to the history."""
    from verlake.operators.merge import upsert_current
    from verlake.plans.warehouse import checked_lake

    lake = table(spark, tables_dir, "lake_incidents")
    new_current = upsert_current(table(spark, tables_dir, "incident_current"), checked_lake(lake))
    return H.refresh_changes(_history(spark, tables_dir), new_current)
