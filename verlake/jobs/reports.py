"""Report jobs over landed pulls, the lake and the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verlake import schemas as S
from verlake.operators import clearance, hotspots, near_repeat, nowcast, revisions
from verlake.operators import reports as R
from verlake.operators.keys import latest_per_key
from verlake.sources.feed import read_feed, table

# Share of all landed rows above which an id counts as hot.
HOT_SHARE = 0.01
# Blocks reported by the top-blocks job.
TOP_BLOCKS = 20
# Lookback of the lake runs, in days.
LAKE_DAYS = 3


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, f"{tables_dir.rstrip('/')}/feed_records.parquet")


def pull_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed pull: rows, distinct incidents, versions carried from the previous day, oldest and
    newest version, rows without id.
    """
    return R.pull_profile(_feed(spark, tables_dir))


def null_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull and business field: share of absent values, to spot feed regressions."""
    return R.null_rate_profile(_feed(spark, tables_dir))


def bad_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull, field and problem: raw values that neither typing preset can convert."""
    return R.bad_value_report(_feed(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than once in the same pull, identical in every column."""
    return R.exact_duplicate_rows(_feed(spark, tables_dir))


def same_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions published twice with the same timestamp but different payloads, which latest-wins
    merges ignore.
    """
    return R.same_version_conflicts(_feed(spark, tables_dir))


def stale_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows: landed rows older than a version of the same incident landed earlier."""
    return R.stale_rows(_feed(spark, tables_dir))


def hot_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents holding more than 1% of all landed rows: rows, versions and pulls."""
    return R.hot_keys(_feed(spark, tables_dir), HOT_SHARE)


def feed_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of first delivery: versions first seen, mean and max hours from update to delivery."""
    return R.feed_latency(_feed(spark, tables_dir))


def text_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values that differ only by case or surrounding white space."""
    return R.text_variants(_feed(spark, tables_dir))


def lookback_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between lake runs longer than the lookback, with the incidents updated in the uncovered days."""
    return R.lookback_gaps(table(spark, tables_dir, "lake_incidents"), LAKE_DAYS)


def feed_lake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions a lake run should have loaded from its pull but did not, and lake versions no pull
    explains.
    """
    return R.feed_lake_reconcile(_feed(spark, tables_dir), table(spark, tables_dir, "lake_incidents"), LAKE_DAYS)


def daily_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and domestic incidents per day of occurrence and crime type (one row per
    incident).
    """
    return R.daily_incident_counts(table(spark, tables_dir, "incident_current"))


def arrest_rate_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of incidents with an arrest per district and year, unknown flags excluded from the rate."""
    return R.arrest_rate_by_district(table(spark, tables_dir, "incident_current"))


def approx_top_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 blocks with the most incidents (bounded-memory top-k)."""
    return R.top_blocks(table(spark, tables_dir, "incident_current"), TOP_BLOCKS)


def approx_distinct_ids_per_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct incidents per pull (HyperLogLog++), for cheap monitoring."""
    return R.distinct_ids_per_pull(_feed(spark, tables_dir))


def approx_update_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of hours from incident to each version's update, per crime type."""
    return R.update_delay_quantiles(table(spark, tables_dir, "incident_history"))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest row of each incident whose place is known, with the columns that maps need."""
    current = table(spark, tables_dir, "incident_current").select(S.KEY, S.VERSION, "primary_type", "date", "x_coordinate", "y_coordinate")
    return latest_per_key(current, S.KEY, S.VERSION).where("x_coordinate != 0 and y_coordinate != 0")


def near_repeat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of incidents of one crime type close in place and time, against the number expected by chance."""
    return near_repeat.near_repeat_pairs(_located(spark, tables_dir), S.KEY, "primary_type", "x_coordinate", "y_coordinate", "date")


def weekly_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident and arrest counts per week and crime type as first reported and as known now."""
    return revisions.weekly_count_revisions(table(spark, tables_dir, "lake_incidents"))


def clearance_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of incidents cleared by an arrest within so many days, per crime type (Kaplan-Meier)."""
    return clearance.clearance_curves(table(spark, tables_dir, "arrest_history"))


def incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells where incidents of a crime type cluster, with their Getis-Ord scores."""
    return hotspots.hotspots(_located(spark, tables_dir), "primary_type", "x_coordinate", "y_coordinate")


def recent_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of each of the last 28 days: reported so far, and estimated in the end."""
    return nowcast.recent_count_estimate(table(spark, tables_dir, "lake_incidents"))
