"""Near repeats, count revisions, gap filling and version cleanup on small rows with known results."""

import math
import os
import random
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from verlake.jobs import flows
from verlake.operators.near_repeat import near_repeat_pairs
from verlake.operators.revisions import weekly_count_revisions
from verlake.plans.publish import SnapshotStore
from verlake.testing.compare import spark_rows


def test_near_repeats_equal_brute_force(spark):
    random.seed(12)
    start = datetime(2024, 3, 9, 23)
    # Scattered events, a crowded block, and pairs exactly on the limits and on cell borders.
    rows = [(k, random.choice("ab"), random.randint(-4000, 4000), random.randint(-4000, 4000), start + timedelta(minutes=random.randint(0, 90_000))) for k in range(250)]
    rows += [(k, "a", 10, 10, start + timedelta(hours=k)) for k in range(300, 420)]
    rows += [(500, "c", 0, 0, start), (501, "c", 300, 400, start + timedelta(days=7)), (502, "c", -1500, 0, start - timedelta(days=28)), (503, "c", 1501, 0, start)]
    odd = [(600, None, 1, 1, start), (601, "a", None, 1, start), (602, "a", 1, 1, None)]
    table = spark.createDataFrame(rows + odd, "id long, kind string, x long, y long, at timestamp_ntz")
    pairs = Counter()
    for i, (_, kind, x, y, t) in enumerate(rows):
        for _, other, ox, oy, ot in rows[:i]:
            distance, gap = math.hypot(x - ox, y - oy), abs(t - ot)
            if kind == other and distance <= 1500 and gap <= timedelta(days=28):
                pairs[kind, next(d for d in (500, 1000, 1500) if distance <= d), next(d for d in (7, 14, 21, 28) if gap <= timedelta(days=d))] += 1
    some = lambda kind, **by: sum(n for (k, d, g), n in pairs.items() if k == kind and by.get("d", d) == d and by.get("g", g) == g)
    want = {(k, d, g, n, some(k, d=d) * some(k, g=g) / some(k)) for (k, d, g), n in pairs.items()}
    found = near_repeat_pairs(table, "id", "kind", "x", "y", "at", share_rows=25)
    assert {tuple(r) for r in found.collect()} == want and ("c", 500, 7, 1, 2 / 3) in want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_weekly_counts_are_revised(spark):
    at = lambda day, hour=12: datetime(2024, 3, day, hour)
    rows = [
        # Seen in the week of 4 March; its arrest came a week later.
        (1, "theft", at(5), False, at(6), at(6, 21)), (1, "theft", at(5), True, at(12), at(12, 21)), (1, "theft", at(5), True, at(12), at(13, 21)),
        # Reported late: missing from the first report.
        (2, "theft", at(5), False, at(12), at(12, 21)),
        # Moved from one type and week to another.
        (3, "fraud", at(7), True, at(8), at(8, 21)), (3, None, at(13), None, at(14), at(14, 21)),
        # Ignored: no id, no version; the last load ends the covered weeks.
        (0, "theft", at(5), True, at(6), at(6, 21)), (4, "theft", at(5), True, None, at(6, 21)), (5, "theft", at(19), True, at(19), at(20, 21)),
    ]
    lake = spark.createDataFrame(rows, "id long, primary_type string, date timestamp_ntz, arrest boolean, updated_on timestamp_ntz, db_updated timestamp_ntz")
    want = {
        (date(2024, 3, 4), "theft", 1, 0, 2, 1),
        (date(2024, 3, 4), "fraud", 1, 1, 0, 0),
        (date(2024, 3, 11), None, 1, 0, 1, 0),
    }
    columns = ["week", "primary_type", "first_incidents", "first_arrests", "latest_incidents", "latest_arrests"]
    assert {tuple(r) for r in weekly_count_revisions(lake.union(lake)).select(columns).collect()} == want
    assert weekly_count_revisions(lake.where("false")).count() == 0


def test_cleanup_keeps_the_newest_versions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    paths = [store.publish(str(k), {"t": spark.range(k + 1), "other": spark.range(1)}, seq=k)["t"] for k in range(4)]
    unfinished = store.write("t", spark.range(9), "failed")
    earlier = SnapshotStore(spark, str(tmp_path))
    assert earlier.remove_old_versions("t", 1) == []  # not its own folders
    assert set(store.remove_old_versions("t", 2)) == {*paths[:2], unfinished}
    assert [os.path.exists(p) for p in [*paths, unfinished]] == [False, False, True, True, False]
    assert store.versions("t") == paths[2:] and store.remove_old_versions("t", 2) == []
    assert [spark.read.parquet(p).count() for p in paths[2:]] == [3, 4] and len(store.versions("other")) == 4
    assert store.remove_old_versions("t", 0) == paths[2:3] and store.read("t").count() == 4


def test_weekly_versions_end_in_the_merged_table(spark, tables_dir):
    rows = flows.table_version_cleanup(spark, tables_dir, keep=2).orderBy("version").collect()
    assert [r["version"] for r in rows] == list(range(len(rows))) and [r["kept"] for r in rows] == [False] * (len(rows) - 2) + [True] * 2
    merged = flows.upsert_current(spark, tables_dir)
    assert (rows[-1]["row_count"], rows[-1]["ids"], rows[-1]["newest"]) == tuple(merged.agg(F.count("*"), F.count_distinct("id"), F.max("updated_on")).first())
    assert spark_rows(spark.createDataFrame(rows[:1]).select("row_count")) == [(spark.read.parquet(f"{tables_dir}/incident_current.parquet").count(),)]
