"""Laws the history jobs promise, checked on the stored tables."""

from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.jobs import flows, history
from verlake.operators import history as H
from verlake.operators import normalize as N
from verlake.sources.feed import table


def test_lookback_is_monotonic(spark, tables_dir):
    feed = flows.feed_read(spark, tables_dir)
    small = N.lookback(feed, "2024-04-01", 2)
    large = N.lookback(feed, "2024-04-01", 8)
    assert small.exceptAll(large).count() == 0


def test_point_in_time_after_everything_is_newest(spark, tables_dir):
    h = table(spark, tables_dir, "incident_history")
    snap = H.point_in_time(h, "2100-01-01 00:00:00")
    newest = h.where(F.col(S.VERSION).isNotNull()).groupBy(S.KEY).agg(F.max(S.VERSION).alias(S.VERSION))
    assert snap.count() == newest.count()
    assert snap.select(S.KEY, S.VERSION).exceptAll(newest).count() == 0


def test_expiry_repair_removes_overlaps(spark, tables_dir):
    rep = history.expiry_repair(spark, tables_dir).where(F.col(S.VERSION).isNotNull())
    v = rep.select(S.KEY, S.VERSION, S.EXPIRY).distinct()
    a, b = v.alias("a"), v.alias("b")
    overlaps = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.updated_on") < F.col("b.updated_on"))).where(
        F.col("a.record_expr_date") >= F.col("b.updated_on")
    )
    assert overlaps.count() == 0


def test_orphan_repair_leaves_no_orphans(spark, tables_dir):
    rep = history.orphan_key_repair(spark, tables_dir)
    orphans = rep.where(F.col(S.VERSION).isNotNull()).groupBy(S.KEY).agg(F.bool_or(S.ACTIVE).alias("a")).where(~F.col("a"))
    assert orphans.count() == 0


def test_refresh_twice_changes_nothing(spark, tables_dir):
    from verlake.plans.warehouse import warehouse_refresh

    lake = table(spark, tables_dir, "lake_incidents")
    cur, hist = warehouse_refresh(lake, table(spark, tables_dir, "incident_current"), table(spark, tables_dir, "incident_history"))
    cur = spark.createDataFrame(cur.collect(), S.CURRENT)
    hist = spark.createDataFrame(hist.collect(), S.HISTORY)
    cur2, hist2 = warehouse_refresh(lake, cur, hist)
    nulls = cur.where(F.col(S.VERSION).isNull()).count()
    assert hist2.count() == hist.count() + nulls
    assert cur2.exceptAll(cur).count() == 0
