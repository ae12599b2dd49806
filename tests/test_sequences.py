"""Skew-safe sequence helpers agree with plain windows (brute force)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from verlake.operators.keys import latest_per_key, with_neighbors


def _versions(spark, n_keys=30, hot=400, seed=7):
    rnd = random.Random(seed)
    rows = set()
    base = dt.datetime(2024, 3, 1)
    # One hot key with many versions milliseconds to days apart, plus ordinary keys.
    for i in range(hot):
        rows.add((1, base + dt.timedelta(milliseconds=rnd.randrange(0, 5 * 86_400_000)), rnd.random() < 0.5))
    for k in range(2, n_keys):
        for _ in range(rnd.randrange(1, 6)):
            rows.add((k, base + dt.timedelta(seconds=rnd.randrange(0, 9 * 86_400)), rnd.random() < 0.5))
    seen, out = set(), []
    for k, v, a in rows:
        if (k, v) not in seen:
            seen.add((k, v))
            out.append((k, v, a if k % 5 else None))
    return spark.createDataFrame(out, "id long, updated_on timestamp_ntz, arrest boolean")


def test_neighbors_match_window(spark):
    df = _versions(spark)
    got = with_neighbors(df, "id", "updated_on", ["arrest"]).select(
        "id", "updated_on", "prev_arrest", "has_prev", "next_updated_on"
    )
    w = Window.partitionBy("id").orderBy("updated_on")
    want = df.select(
        "id", "updated_on",
        F.lag("arrest").over(w).alias("prev_arrest"),
        F.lag("updated_on").over(w).isNotNull().alias("has_prev"),
        F.lead("updated_on").over(w).alias("next_updated_on"),
    )
    from verlake.testing.compare import spark_rows

    assert spark_rows(got) == spark_rows(want)


def test_latest_per_key_ties_and_nulls(spark):
    rows = [
        (1, None, dt.datetime(2024, 1, 1), "a"),
        (1, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), "b"),
        (1, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), "c"),
        (2, None, dt.datetime(2024, 1, 1), "d"),
    ]
    df = spark.createDataFrame(rows, "id long, updated_on timestamp_ntz, db_updated timestamp_ntz, tag string")
    got = {r["id"]: r["tag"] for r in latest_per_key(df, "id", "updated_on", earliest_first=["db_updated"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_sizing_conf_scales_with_input():
    from verlake.session import sizing_conf

    small = sizing_conf(10 * 1024**2, cores=8)
    big = sizing_conf(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
