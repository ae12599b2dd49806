"""Laws of the warehouse refresh over random pull sequences (starting empty)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from verlake import schemas as S
from verlake.plans.warehouse import warehouse_refresh

BASE = dt.datetime(2024, 1, 1)

# Random pulls of made-up versions: (id, minutes after BASE, arrest flag).
version = st.tuples(st.integers(1, 6), st.integers(0, 600), st.booleans())
pulls = st.lists(st.lists(version, min_size=0, max_size=6), min_size=1, max_size=3)


def _lake_rows(spark, rows):
    out = []
    for i, (k, m, a, load) in enumerate(rows):
        r = {f.name: None for f in S.LAKE.fields}
        r.update(id=k, updated_on=BASE + dt.timedelta(minutes=m), arrest=a, db_updated=BASE + dt.timedelta(days=load))
        out.append(tuple(r[f.name] for f in S.LAKE.fields))
    return spark.createDataFrame(out, S.LAKE)


def _run(spark, pull_list, scope, shuffle=False):
    cur = spark.createDataFrame([], S.CURRENT)
    hist = spark.createDataFrame([], S.HISTORY)
    rows = []
    for load, p in enumerate(pull_list):
        batch = [(k, m, a, load) for k, m, a in p]
        rows += list(reversed(batch)) if shuffle else batch
        c, h = warehouse_refresh(_lake_rows(spark, rows), cur, hist, scope)
        cur = spark.createDataFrame(c.collect(), S.CURRENT)
        hist = spark.createDataFrame(h.collect(), S.HISTORY)
    return cur.collect(), hist.collect(), rows


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pulls)
def test_refresh_laws(spark, pull_list):
    cur, hist, rows = _run(spark, pull_list, "all")
    ids = {k for k, _, _, _ in rows}
    active = [r for r in hist if r["is_active"]]
    # Exactly one active row per key, and it equals the current row.
    assert sorted(r["id"] for r in active) == sorted(ids)
    assert {(r["id"], r["updated_on"]) for r in active} == {(r["id"], r["updated_on"]) for r in cur}
    # (id, updated_on) is unique in the history.
    pairs = [(r["id"], r["updated_on"]) for r in hist]
    assert len(pairs) == len(set(pairs))
    # The current version of each key is its newest version in the lake.
    newest = {}
    for k, m, _, _ in rows:
        newest[k] = max(newest.get(k, m), m)
    assert {r["id"]: r["updated_on"] for r in cur} == {k: BASE + dt.timedelta(minutes=m) for k, m in newest.items()}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(pulls)
def test_row_order_and_replay_do_not_matter(spark, pull_list):
    _, hist_a, _ = _run(spark, pull_list, "all")
    _, hist_b, _ = _run(spark, pull_list, "all", shuffle=True)
    def key(r):
        return (r["id"], r["updated_on"], r["is_active"], r["record_expr_date"])

    assert sorted(map(key, hist_a)) == sorted(map(key, hist_b))
    _, hist_c, _ = _run(spark, pull_list + [pull_list[-1]], "all")
    assert sorted(map(key, hist_a)) == sorted(map(key, hist_c))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(pulls)
def test_active_scope_intervals_do_not_overlap(spark, pull_list):
    _, hist, _ = _run(spark, pull_list, "active")
    by_id = {}
    for r in hist:
        by_id.setdefault(r["id"], []).append((r["updated_on"], r["record_expr_date"]))
    for spans in by_id.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 < s2
