"""Clearance curves, hotspots, recent counts and the first history load on small rows with known results."""

import math
import os
from datetime import date, datetime, timedelta

import pytest

from verlake import schemas as S
from verlake.operators.clearance import clearance_curves
from verlake.operators.hotspots import hotspots
from verlake.operators.nowcast import recent_count_estimate
from verlake.plans import history_load as HL
from verlake.plans.publish import read_lake
from verlake.testing.compare import spark_rows

DAY = datetime(2024, 3, 1, 12)


def test_open_incidents_count_while_watched(spark):
    on = lambda n: DAY + timedelta(days=n)
    arrested = lambda n: on(n).date()
    rows = [
        (1, "theft", on(0), on(2), arrested(2)), (1, "theft", on(0), on(5), None),  # cleared on day 2, in an older version
        (2, "theft", on(0), on(1), None),  # open for all ten days
        (3, "theft", on(7), on(8), None),  # open for three days
        (4, "theft", on(0), on(5), arrested(5)),
        (5, "theft", on(9), on(9), None),  # open for one day: not at risk on day 2
        (6, None, on(5), on(6), arrested(4)),  # dated before the incident: day 0
        (7, "theft", None, on(10), arrested(1)),  # no date; its version still ends the watch
        (8, "fraud", on(1), None, None),
    ]
    history = spark.createDataFrame(rows, "id long, primary_type string, date timestamp_ntz, updated_on timestamp_ntz, arrest_date date")
    found = {tuple(r)[:4]: r["cleared"] for r in clearance_curves(history.union(history)).collect()}
    assert found == {("theft", 2, 4, 1): pytest.approx(1 / 4), ("theft", 5, 2, 1): pytest.approx(1 - 3 / 4 * 1 / 2), (None, 0, 1, 1): 1.0}
    assert clearance_curves(history.where("false")).count() == 0


def test_hotspot_scores_by_hand(spark):
    rows = [("a", 50, 50)] * 4 + [("a", 1050, 50), ("a", 3999, 50), ("b", -1, 950), ("b", 10, 2000), (None, 90_000, 1), ("a", None, 1)]
    table = spark.createDataFrame(rows, "kind string, x long, y long")
    found = {(r["kind"], r["cell_x"], r["cell_y"]): (r["incidents"], r["nearby"], r["score"]) for r in hotspots(table, "kind", "x", "y").collect()}
    # Cells -1 to 3 by 0 to 2: 15 cells, of which "a" fills three.
    mean, deviation = 6 / 15, math.sqrt((16 + 1 + 1) / 15 - (6 / 15) ** 2)
    score = lambda nearby, w: pytest.approx((nearby - w * mean) / (deviation * math.sqrt((15 * w - w * w) / 14)))
    assert {k: v for k, v in found.items() if k[0] == "a"} == {("a", 0, 0): (4, 5, score(5, 6)), ("a", 1, 0): (1, 5, score(5, 6)), ("a", 3, 0): (1, 1, score(1, 4))}
    assert set(found) - {("a", 0, 0), ("a", 1, 0), ("a", 3, 0)} == {("b", -1, 0), ("b", 0, 2)}
    # One cell is the whole area: no score.
    assert [tuple(r) for r in hotspots(table.where("x = 50"), "kind", "x", "y").collect()] == [("a", 0, 0, 4, 4, None)]


def test_recent_counts_allow_for_late_reports(spark):
    on = lambda n: DAY + timedelta(days=n)
    # Of the old incidents half are reported the same day, half two days later.
    rows = [(k, on(k), on(k), on(k + 2 * (k % 2))) for k in range(1, 11)]
    rows += [(100, on(60), on(60), on(60)), (101, on(59), on(59), on(59)), (101, on(58), on(60), on(60))]  # 101 was moved to day 58
    rows += [(0, on(60), on(60), on(60)), (102, None, on(60), on(60)), (103, on(60), on(60), on(59)), (104, on(10), on(60), on(60)), (105, on(0), None, on(0))]
    lake = spark.createDataFrame(rows, "id long, date timestamp_ntz, updated_on timestamp_ntz, db_updated timestamp_ntz")
    found = {r["day"]: tuple(r)[1:] for r in recent_count_estimate(lake.union(lake)).collect()}
    assert set(found) == {on(n).date() for n in range(33, 61)}
    share = pytest.approx(6 / 11)
    assert found[on(60).date()] == (1, share, pytest.approx(11 / 6)) and found[on(59).date()] == (0, share, 0)
    assert found[on(58).date()] == (1, 1.0, 1.0)
    assert recent_count_estimate(lake.where("false")).count() == 0
    assert {tuple(r)[1:] for r in recent_count_estimate(lake.where("id = 0")).collect()} == {(0, None, None)}


def _feed(spark):
    record = lambda id, version, arrest, pulled, year="2024", **more: {"id": id, "updated_on": version, "arrest": arrest, "year": year, S.PULL_TIME: datetime(2024, 3, pulled)} | more
    rows = [
        record("1", "2024-03-01T10:00:00", "false", 2), record("1", "2024-03-03T10:00:00", "true", 4), record("1", "2024-03-05T10:00:00", "true", 6),
        record("1", "2024-03-03T10:00:00", "false", 5),  # the same version again, changed: the first pull counts
        record("2", "2024-03-01T10:00:00", "true", 2), record("2", "2024-03-02T10:00:00", None, 3), record("2", "2024-03-04T10:00:00", "true", 5),
        record("3", None, "true", 2), record("x", "2024-03-01T10:00:00", "true", 2), record("4", "2024-03-01T10:00:00", "true", 2, year=None), record("5", "soon", "true", 2),
    ]
    return spark.createDataFrame(rows, S.LANDED_RECORD)


def test_first_load_keeps_every_version_once(spark, tmp_path):
    feed, root = _feed(spark), str(tmp_path)
    loaded = HL.load_history(feed.union(feed), root, parts=3)
    want = {
        (1, 1, False, None, False), (1, 3, True, date(2024, 3, 3), False), (1, 5, True, None, True),
        (2, 1, True, date(2024, 3, 1), False), (2, 2, None, None, False), (2, 4, True, date(2024, 3, 4), True),
    }
    rows = [(r["id"], r["updated_on"].day, r["arrest"], r["arrest_date"], r["is_active"]) for r in loaded.collect()]
    assert len(rows) == len(want) and set(rows) == want
    aside = read_lake(spark, f"{root}/quarantine", S.QUARANTINE)
    assert {(r["id"], r["reason"]) for r in aside.collect()} == {("x", "missing_key"), ("4", "bad_year"), ("5", "bad_time")}


def test_stopped_load_goes_on(spark, tmp_path, monkeypatch):
    feed, root, insert, done = _feed(spark), str(tmp_path), HL.append_load, []

    def failing(df, path, load, *rows):
        if load == "part-2":
            raise OSError("disk full")
        done.append(load)
        insert(df, path, load, *rows)

    monkeypatch.setattr(HL, "append_load", failing)
    with pytest.raises(OSError, match="disk full"):
        HL.load_history(feed, root, parts=4, batch_rows=1)
    assert done == ["first-load", "part-0", "part-1"]
    monkeypatch.setattr(HL, "append_load", insert)
    # The restart keeps to the parts of the first call.
    whole = spark_rows(HL.load_history(feed, root, parts=7, batch_rows=1))
    assert whole == spark_rows(HL.all_versions(feed)) and len(whole) == 6
    assert spark_rows(HL.load_history(feed, root)) == whole
    for folder, _, files in os.walk(f"{root}/history"):
        for name in files:
            if name.endswith(".parquet"):
                assert spark.read.parquet(f"{folder}/{name}").count() <= 1
