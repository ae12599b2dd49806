"""Erased ids leave every table and version, and do not come back with a later load."""

import os

import pytest
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.plans import erasure
from verlake.plans.publish import SnapshotStore
from verlake.testing.compare import spark_rows


def test_erased_ids_stay_away(spark, tmp_path):
    # Made-up records: a feed with ids as text and a typed table.
    feed = spark.createDataFrame([("1", "a"), ("+1", "b"), ("2", "c"), ("2", "c"), ("1x", "d"), (None, "e")], "id string, note string")
    current = spark.createDataFrame([(1, "a", 0), (2, "c", 0), (3, "f", 0), (None, "g", 0)], "id long, note string, erased_at int")
    store = SnapshotStore(spark, str(tmp_path))
    store.publish("day-1", {"feed": feed, "current": current})
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "id long")
    stored = lambda: {name: store.read(name) for name in ("feed", "current")}

    report = erasure.erase(store, stored(), ids(1, 1, 9, None), "request-1")
    assert {tuple(r) for r in report.collect()} == {("feed", 6, 2, 1), ("current", 4, 1, 1)}
    assert sorted(r["note"] for r in store.read("feed").collect()) == ["c", "c", "d", "e"]
    assert store.read("current").columns == current.columns and sorted(r["note"] for r in store.read("current").collect()) == ["c", "f", "g"]
    # No version with the id is left on disk.
    for name in ("feed", "current"):
        assert len(store.versions(name)) == 1 and len(os.listdir(tmp_path / name)) == 1

    # The same list again removes nothing; the same request again is not even run.
    assert {tuple(r)[2:] for r in erasure.erase(store, stored(), ids(1, 9), "request-2").collect()} == {(0, 0)}
    assert spark_rows(erasure.erase(store, stored(), ids(2), "request-1")) == spark_rows(report)
    # A new list adds to the old one, and a pull landed again is loaded without both.
    erasure.erase(store, stored(), ids(2), "request-3")
    again = erasure.without_erased(feed, SnapshotStore(spark, str(tmp_path)))
    assert sorted(r["note"] for r in again.collect()) == ["d", "e"]
    assert spark_rows(erasure.without_erased(feed, SnapshotStore(spark, str(tmp_path / "other")))) == spark_rows(feed)


def test_failed_erasure_changes_no_table(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    good = spark.range(5).withColumn(S.VERSION, F.lit(1))
    store.publish("day-1", {"a": good, "b": good})
    broken = store.read("b").withColumn(S.VERSION, F.raise_error(F.lit("unreadable")).cast("int"))
    with pytest.raises(Exception, match="unreadable"):
        erasure.erase(store, {"a": store.read("a"), "b": broken}, spark.range(2), "request-1")
    assert store.read("a").count() == 5 and store.read("b").count() == 5 and store.read(erasure.ERASED) is None
