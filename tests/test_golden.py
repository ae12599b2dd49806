"""Hand-worked cases: typing presets, envelopes and a three-pull history."""

import datetime as dt

import pytest

from verlake import schemas as S
from verlake.operators import normalize as N
from verlake.plans import warehouse as W

# Made-up incident record for the tests.
BASE = {
    "id": "101", "case_number": "ZZ000101", "date": "2023-12-30T22:15:00.000", "block": "001XX W EXAMPLE ST",
    "iucr": "0820", "primary_type": "THEFT", "description": "SAMPLE", "location_description": "STREET",
    "arrest": "false", "domestic": "false", "beat": "0111", "district": "001", "ward": "42",
    "community_area": "32", "fbi_code": "06", "x_coordinate": "1176000", "y_coordinate": "1901000",
    "year": "2023", "updated_on": "2024-01-01T10:00:00.000", "latitude": "41.88", "longitude": "-87.63",
    "location": ("41.88", "-87.63", '{"address": "", "city": "", "state": "", "zip": ""}'),
}


def raw(spark, **changes):
    rec = dict(BASE, **changes)
    row = tuple(rec[c] for c in S.BUSINESS_COLUMNS) + (dt.datetime(2024, 1, 1, 21, 0),)
    return spark.createDataFrame([row], S.LANDED_RECORD)


def test_lake_preset_complete_record(spark):
    r = N.lake_normalize(raw(spark), "2024-01-01 21:30:00").first()
    assert r["beat"] == "0111" and r["district"] == "001"
    assert r["location"]["human_address"]["city"] == ""
    assert r["x_coordinate"] == 1176000 and r["db_updated"] == dt.datetime(2024, 1, 1, 21, 30)


def test_lake_preset_defaults_and_nan(spark):
    r = N.lake_normalize(raw(spark, x_coordinate=None, y_coordinate=None, latitude=None, longitude=None, location=None, id=None), "2024-01-01").first()
    assert (r["id"], r["x_coordinate"], r["y_coordinate"], r["latitude"], r["longitude"]) == (0, 0, 0, 0.0, 0.0)
    assert r["location"] is not None and r["location"]["latitude"] is None
    nan = N.lake_normalize(raw(spark, latitude="NaN"), "2024-01-01").first()["latitude"]
    assert nan != nan


def test_lake_preset_drops_and_fails_bad_rows(spark):
    assert N.lake_normalize(raw(spark, x_coordinate="1.5"), "2024-01-01").count() == 0
    # Deliberately corrupted address text.
    assert N.lake_normalize(raw(spark, location=("1", "2", "{bad")), "2024-01-01").count() == 0
    no_addr = N.lake_normalize(raw(spark, location=("1", "2", None)), "2024-01-01").first()
    assert no_addr["location"]["human_address"] is None


def test_direct_preset(spark):
    r = N.direct_normalize(raw(spark, x_coordinate="1.5", latitude="NaN", arrest=None, location=None)).first()
    assert r["x_coordinate"] == 1.5 and r["latitude"] is None and r["arrest"] is None and r["location"] is None
    assert N.direct_normalize(raw(spark, id=None)).count() == 0
    t = N.direct_normalize(raw(spark, arrest="True")).first()["arrest"]
    assert t is True


def test_lookback_bounds(spark):
    at = raw(spark, updated_on="2023-12-30T00:00:00.000")
    before = raw(spark, updated_on="2023-12-29T23:59:59.999")
    assert N.lookback(at, "2024-01-01", 2).count() == 1
    assert N.lookback(before, "2024-01-01", 2).count() == 0


def _typed(spark, rows, schema):
    out = []
    for r in rows:
        full = {f.name: None for f in schema.fields}
        full.update(r)
        out.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def _ts(s):
    return dt.datetime.fromisoformat(s)


PULLS = [
    [(1, "2024-01-01 10:00:00", False), (2, "2024-01-01 11:00:00", True), (3, "2024-01-01 12:00:00", False)],
    [(1, "2024-01-02 10:00:00", True), (2, "2024-01-01 11:00:00", True), (3, "2023-12-31 12:00:00", True),
     (4, "2024-01-02 13:00:00", False)],
    [(1, "2024-01-03 10:00:00", True), (2, "2024-01-03 11:00:00", False), (4, "2024-01-02 13:00:00", True)],
]


def test_three_pull_warehouse_history(spark):
    current = spark.createDataFrame([], S.CURRENT)
    history = spark.createDataFrame([], S.HISTORY)
    lake_rows = []
    results = {}
    for scope in ("all", "active"):
        current = spark.createDataFrame([], S.CURRENT)
        history = spark.createDataFrame([], S.HISTORY)
        lake_rows = []
        for i, pull in enumerate(PULLS):
            lake_rows += [{"id": k, "updated_on": _ts(v), "arrest": a, "db_updated": dt.datetime(2024, 1, 1 + i, 21, 30)} for k, v, a in pull]
            lake = _typed(spark, lake_rows, S.LAKE)
            cur, hist = W.warehouse_refresh(lake, current, history, scope)
            current = spark.createDataFrame(cur.collect(), S.CURRENT)
            history = spark.createDataFrame(hist.collect(), S.HISTORY)
        results[scope] = {(r["id"], r["updated_on"]): (r["arrest"], r["is_active"], r["record_expr_date"]) for r in history.collect()}
    end = _ts("2099-12-31 00:00:00")
    assert results["all"] == {
        (1, _ts("2024-01-01 10:00:00")): (False, False, _ts("2024-01-03 09:59:59")),
        (1, _ts("2024-01-02 10:00:00")): (True, False, _ts("2024-01-03 09:59:59")),
        (1, _ts("2024-01-03 10:00:00")): (True, True, end),
        (2, _ts("2024-01-01 11:00:00")): (True, False, _ts("2024-01-03 10:59:59")),
        (2, _ts("2024-01-03 11:00:00")): (False, True, end),
        (3, _ts("2024-01-01 12:00:00")): (False, True, end),
        (4, _ts("2024-01-02 13:00:00")): (False, True, end),
    }
    assert results["active"][(1, _ts("2024-01-01 10:00:00"))][2] == _ts("2024-01-02 09:59:59")
    assert current.count() == 4


def test_lookback_gap_counts_uncovered_ids(spark):
    from verlake.operators.reports import lookback_gaps

    # Made-up lake: runs on Jan 1, Jan 2 and Jan 9 (a 7-day gap, lookback 3).
    rows = [
        {"id": 1, "updated_on": _ts("2024-01-03 10:00:00"), "db_updated": _ts("2024-01-01 21:30:00")},
        {"id": 2, "updated_on": _ts("2024-01-05 10:00:00"), "db_updated": _ts("2024-01-02 21:30:00")},
        {"id": 3, "updated_on": _ts("2024-01-05 23:59:59"), "db_updated": _ts("2024-01-09 21:30:00")},
        {"id": 4, "updated_on": _ts("2024-01-06 00:00:00"), "db_updated": _ts("2024-01-09 21:30:00")},
        {"id": 2, "updated_on": _ts("2024-01-04 00:00:00"), "db_updated": _ts("2024-01-09 21:30:00")},
    ]
    lake = _typed(spark, rows, S.LAKE)
    got = [r.asDict() for r in lookback_gaps(lake, 3).collect()]
    # Uncovered days are [Jan 3, Jan 6): ids 1, 2 and 3 were updated then; id 4 was not.
    assert got == [{"previous_run": dt.date(2024, 1, 2), "next_run": dt.date(2024, 1, 9), "gap_days": 7, "at_risk": 3}]


def test_whole_text_must_be_one_json_object(spark):
    from verlake.functions.parse import is_integer_text, is_json_object

    rows = [('{"a":1}', True), ('{"a":1} junk', False), ("[1]", False), ("{}", True), ('{"a":1}{', False)]
    assert [tuple(r) for r in spark.createDataFrame(rows, "t string, want boolean").select("t", is_json_object("t")).collect()] == rows
    rows = [("12", True), ("99999999999999999999", False), ("x", False)]
    assert [tuple(r) for r in spark.createDataFrame(rows, "t string, want boolean").select("t", is_integer_text("t")).collect()] == rows


def test_version_before_the_range_end_closes_at_its_successor(spark):
    """A version superseded after the range keeps its end, and is not shown as current."""
    from datetime import datetime

    from verlake import schemas as S
    from verlake.operators.history import versions_in_effect

    day = lambda n: datetime(2024, 3, n)
    rows = [{S.KEY: 1, S.VERSION: day(n), S.ACTIVE: n == 20} for n in (1, 20)]
    history = spark.createDataFrame([tuple(r.get(f.name) for f in S.HISTORY.fields) for r in rows], S.HISTORY)
    got = versions_in_effect(history, day(5), day(10)).select(S.VERSION, "valid_to").collect()
    assert [tuple(r) for r in got] == [(day(1), day(20))]


def test_triggers_take_the_latest_pull_and_the_first_accepted_delivery(spark):
    from datetime import date, datetime

    from verlake import schemas as S
    from verlake.plans.push import trigger_plan

    # Push messages and pulls made up for the test; the last message comes days after the last pull.
    ok = '{"message": {}}'
    sent = [("d0", "m0", datetime(2024, 3, 1, 8), ok), ("d1", "m1", datetime(2024, 3, 5, 8), "not json"), ("d2", "m1", datetime(2024, 3, 5, 9), ok),
            ("d3", "m1", datetime(2024, 3, 5, 22), ok), ("d4", "m2", datetime(2024, 3, 9, 8), ok)]
    envelopes = spark.createDataFrame(sent, "delivery_id string, message_id string, received_at timestamp_ntz, body string")
    feed = spark.createDataFrame([(datetime(2024, 3, d, 21),) for d in (1, 2, 5)], f"{S.PULL_TIME} timestamp_ntz")
    got = {r["delivery_id"]: (r["action"], r["run_date"]) for r in trigger_plan(envelopes, feed).collect()}
    assert got == {"d0": ("no_pull", None), "d1": ("refused", None), "d2": ("run", date(2024, 3, 2)), "d3": ("duplicate", None), "d4": ("run", date(2024, 3, 5))}
