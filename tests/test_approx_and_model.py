"""Approximate monitors within their stated error, the change log against a
brute-force model, and the arrest-turn model against a trivial baseline."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.jobs import history, reports
from verlake.operators.classify import train_and_score
from verlake.sources.feed import table


def test_distinct_ids_per_pull_within_error(spark, tables_dir):
    got = {r["pull_date"]: r["approx_ids"] for r in reports.approx_distinct_ids_per_pull(spark, tables_dir).collect()}
    feed = spark.read.parquet(f"{tables_dir}/feed_records.parquet")
    exact = {
        r[0]: r[1]
        for r in feed.groupBy(F.to_date("pulled_at")).agg(F.count_distinct("id")).collect()
    }
    assert got.keys() == exact.keys()
    within = sum(1 for d, n in exact.items() if (got[d] == n if n <= 100 else abs(got[d] - n) <= 0.05 * n))
    assert within >= 0.95 * len(exact)


def test_top_blocks_within_error(spark, tables_dir):
    got = {r["block"]: r["approx_incidents"] for r in reports.approx_top_blocks(spark, tables_dir).collect()}
    cur = table(spark, tables_dir, "incident_current").where(F.col("block").isNotNull())
    exact = {r[0]: r[1] for r in cur.groupBy("block").agg(F.count_distinct("id")).collect()}
    total = cur.select("id").distinct().count()
    assert len(got) <= 20
    for b, n in got.items():
        assert abs(n - exact[b]) <= 0.01 * total
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for b, n in exact.items():
        if n > kth + 0.01 * total:
            assert b in got


def test_delay_quantiles_rank_error(spark, tables_dir):
    got = {r["primary_type"]: (r["p50"], r["p90"], r["p99"]) for r in reports.approx_update_delay_quantiles(spark, tables_dir).collect()}
    h = table(spark, tables_dir, "incident_history").where("updated_on is not null and date is not null")
    pairs = h.groupBy("id", "updated_on").agg(F.first("date").alias("date"), F.first("primary_type").alias("pt"))
    delays = defaultdict(list)
    for r in pairs.collect():
        delays[r["pt"]].append((r["updated_on"] - r["date"]).total_seconds() / 3600.0)
    for pt, vals in delays.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[pt]):
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= max(0.01 * n, 1) + 1


def test_version_changes_brute_force(spark, tables_dir):
    h = table(spark, tables_dir, "incident_history").where("updated_on is not null")
    rows = defaultdict(dict)
    for r in h.collect():
        key = (r["id"], r["updated_on"])
        if key not in rows[r["id"]] or (r["is_active"] and not rows[r["id"]][key]["is_active"]):
            rows[r["id"]][key] = r.asDict(recursive=True)
    cols = [c for c in S.NON_KEY_COLUMNS if c != S.VERSION]
    want = set()
    for ident, versions in rows.items():
        ordered = [versions[k] for k in sorted(versions)]
        for a, b in zip(ordered, ordered[1:]):
            for c in cols:
                if a[c] != b[c] and not (a[c] != a[c] and b[c] != b[c]):
                    want.add((ident, a["updated_on"], b["updated_on"], c))
    got = {(r["id"], r["from_version"], r["to_version"], r["column_name"]) for r in history.version_changes(spark, tables_dir).collect()}
    assert got == want


def test_arrest_turn_model_holds_majority_accuracy(spark, tables_dir):
    scored = history.arrest_turn_classifier(spark, tables_dir).where("held_out").collect()
    assert scored
    acc = sum(1 for r in scored if r["predicted"] == r["turned_true"]) / len(scored)
    pos = sum(1 for r in scored if r["turned_true"]) / len(scored)
    base = max(pos, 1 - pos)
    se = (base * (1 - base) / len(scored)) ** 0.5
    assert acc >= base - 2 * se
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)


def test_arrest_turn_model_learns_a_planted_rule_and_scores_every_id(spark):
    # Made-up history: the flag turns true later for thefts only.
    days = [datetime(2024, 3, 1), datetime(2024, 3, 2)]
    rows = [
        {S.KEY: i, S.VERSION: day, S.ACTIVE: later, "date": datetime(2024, 2, 28), "primary_type": kind, "arrest": bool(later and kind == "THEFT")}
        for i in range(300)
        for kind in [("THEFT", "ASSAULT", "BURGLARY")[i % 3]]
        for later, day in enumerate(days)
    ]
    h = spark.createDataFrame([tuple(bool(r[S.ACTIVE]) if c == S.ACTIVE else r.get(c) for c in S.HISTORY.names) for r in rows], S.HISTORY)
    scored = train_and_score(h).collect()
    assert sorted(r["id"] for r in scored) == list(range(300))
    assert any(r["held_out"] for r in scored)
    assert all(r["predicted"] == r["turned_true"] == (r["id"] % 3 == 0) for r in scored)
