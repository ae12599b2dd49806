"""Runs publish whole tables once, refuse bad triggers, and replay safely."""

import pytest
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.operators.merge import upsert_current
from verlake.operators.normalize import lake_problem
from verlake.plans import warehouse as W
from verlake.plans.publish import SnapshotStore
from verlake.sources.feed import read_feed, table
from verlake.testing import compare as C


def _feed(spark, tables_dir):
    return read_feed(spark, f"{tables_dir}/feed_records.parquet")


def _bad_lake_pull(spark, feed):
    run = F.to_date(S.PULL_TIME)
    bad = feed.where(lake_problem().isNotNull()).select(run.alias("d")).distinct().collect()
    return sorted(r["d"] for r in bad)


def test_warehouse_publishes_both_or_neither(spark, tables_dir, tmp_path):
    lake = table(spark, tables_dir, "lake_incidents")
    cur = table(spark, tables_dir, "incident_current")
    hist = table(spark, tables_dir, "incident_history")
    store = SnapshotStore(spark, str(tmp_path / "wh"))
    bad_lake = lake.withColumn(S.VERSION, F.when(F.col(S.KEY) % 7 == 0, F.lit(None)).otherwise(F.col(S.VERSION)))
    with pytest.raises(Exception):
        W.run_warehouse_refresh(spark, store, bad_lake, cur, hist, tag="bad")
    assert SnapshotStore(spark, str(tmp_path / "wh")).current_paths() == {}
    paths = W.run_warehouse_refresh(spark, store, lake, cur, hist, tag="good")
    assert set(SnapshotStore(spark, str(tmp_path / "wh")).current_paths()) == {"current", "history"}
    assert spark.read.parquet(paths["history"]).count() > 0


def test_trigger_plan_invariants(spark, tables_dir):
    from collections import Counter

    from verlake.plans.push import trigger_plan

    plan = trigger_plan(table(spark, tables_dir, "envelopes"), _feed(spark, tables_dir)).collect()
    assert len(plan) == table(spark, tables_dir, "envelopes").count()
    for r in plan:
        assert (r["action"] == "refused") == (r["status"] != "accepted")
        assert (r["run_date"] is not None) == (r["action"] == "run")
    firsts = Counter(r["message_id"] for r in plan if r["message_id"] is not None and r["action"] != "duplicate")
    assert all(n == 1 for n in firsts.values())


def test_repeated_runs_change_nothing(spark, tables_dir, tmp_path):
    from verlake import schemas as S
    from verlake.plans.publish import SnapshotStore
    from verlake.plans.warehouse import run_warehouse_refresh

    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    store = SnapshotStore(spark, str(tmp_path / "store"))
    args = (read("lake_incidents"), read("incident_current"), read("incident_history"))
    run_warehouse_refresh(spark, store, *args, tag="one")
    n = store.read("history", S.HISTORY).count()
    again = (read("lake_incidents"), store.read("current", S.CURRENT), store.read("history", S.HISTORY))
    run_warehouse_refresh(spark, store, *again, tag="one")
    assert n > 0 and store.read("history", S.HISTORY).count() == n


def test_only_a_missing_path_counts_as_empty(spark, tmp_path):
    import pytest

    from verlake.plans.publish import read_or_empty

    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made up for the test: not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "broken"), "a int").count()


def test_refresh_from_one_load_equals_refresh_from_the_lake(spark, tables_dir, tmp_path):
    lake, current, history = (table(spark, tables_dir, t) for t in ("lake_incidents", "incident_current", "incident_history"))
    last = lake.agg(F.max("db_updated")).first()[0].date()
    merged = upsert_current(current, lake.where(F.to_date("db_updated") < F.lit(last)))
    store = SnapshotStore(spark, str(tmp_path / "warehouse"))
    paths = W.run_load_refresh(spark, store, lake, merged, history, last)
    whole = W.warehouse_refresh(lake, merged, history)
    for name, want in zip(("current", "history"), whole):
        assert C.spark_rows(spark.read.schema(want.schema).parquet(paths[name])) == C.spark_rows(want)
    assert W.run_load_refresh(spark, store, lake, merged, history, last) == paths
