"""Reports over landed pulls, the lake and the current table.

Every report aggregates first and reshapes afterwards: per-pull counts for
all fields are one aggregation whose single row per pull is then unpivoted,
so the shuffle carries partial counts rather than exploded rows.  Per-id
questions on the feed (where one hot id may hold a large share of the
rows) are answered per (id, time bucket) first and per id second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.operators.keys import latest_per_key

PULL_DATE = "pull_date"


def _pull_date(df: DataFrame) -> DataFrame:
    return df.withColumn(PULL_DATE, F.to_date(S.PULL_TIME))


def _unpivot(df: DataFrame, keys: list[str], entries: list[tuple]) -> DataFrame:
    """Turn named aggregate columns into rows: entries are (label..., column)."""
    n = len(entries[0]) - 1
    names = [f"_l{i}" for i in range(n)]
    arr = F.array(*[
        F.struct(*[F.lit(e[i]).alias(names[i]) for i in range(n)], F.col(e[-1]).alias("_v")) for e in entries
    ])
    return df.select(*keys, F.explode(arr).alias("_e")).select(*keys, *[F.col(f"_e.{x}").alias(x) for x in names], "_e._v")


# ------------------------------------------------------------ feed profiles

def pull_profile(feed: DataFrame) -> DataFrame:
    """Per pull date: rows, distinct ids, versions carried from the previous
    day's pull, oldest and newest version, rows without id.

    One aggregation to (pull date, id, version text) feeds both the per-pull
    counts and the carried versions, so the feed is read once.  "Carried" is
    a window per version over the pulls that delivered it, which a version
    only reaches a handful of times.
    """
    f = _pull_date(feed)
    g = f.groupBy(PULL_DATE, "id", "updated_on").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("id", "updated_on").orderBy(PULL_DATE)
    both = F.col("id").isNotNull() & F.col("updated_on").isNotNull()
    carried = both & (F.lag(PULL_DATE).over(w) == F.date_sub(PULL_DATE, 1))
    g = g.withColumn("_carried", F.coalesce(carried, F.lit(False)))
    v = P.to_timestamp("updated_on")
    return g.groupBy(PULL_DATE).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count_distinct("id").cast("long").alias("ids"),
        F.count_if(F.col("_carried")).cast("long").alias("carried"),
        F.min(v).alias("oldest"),
        F.max(v).alias("newest"),
        F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_ids"),
    )


def null_rate_profile(feed: DataFrame) -> DataFrame:
    """Per pull date and business field: rows, absent values, their share."""
    f = _pull_date(feed)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in S.BUSINESS_COLUMNS
    ]
    per = f.groupBy(PULL_DATE).agg(*aggs)
    long = _unpivot(per, [PULL_DATE, "rows"], [(c, f"_n_{c}") for c in S.BUSINESS_COLUMNS])
    return long.select(
        PULL_DATE,
        F.col("_l0").alias("column_name"),
        "rows",
        F.col("_v").alias("absent"),
        (F.col("_v") / F.col("rows")).cast("double").alias("rate"),
    )


def _value_problems() -> list[tuple[str, str, F.Column]]:
    """(column, problem, condition) for every check of ``bad_value_report``."""
    out = []
    for c in ("id", "x_coordinate", "y_coordinate", "year"):
        out.append((c, "not_integer", F.col(c).isNotNull() & ~P.is_integer_text(c)))
    for c in ("latitude", "longitude", "x_coordinate", "y_coordinate"):
        out.append((c, "not_number", F.col(c).isNotNull() & ~P.is_number_text(c)))
        out.append((c, "nan", P.is_nan_text(c)))
    for c in ("date", "updated_on"):
        out.append((c, "bad_time", F.col(c).isNotNull() & ~P.is_timestamp_text(c)))
    ha = F.col("location.human_address")
    out.append(("human_address", "bad_json", ha.isNotNull() & ~P.is_json_object(ha)))
    for c in ("arrest", "domestic"):
        out.append((c, "bad_boolean", F.col(c).isNotNull() & ~P.is_flag_text(c)))
    return out


def bad_value_report(feed: DataFrame) -> DataFrame:
    """Per pull date, field and problem: rows whose raw text cannot be typed."""
    checks = _value_problems()
    f = _pull_date(feed)
    per = f.groupBy(PULL_DATE).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_b{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    long = _unpivot(per, [PULL_DATE], [(c, p, f"_b{i}") for i, (c, p, _) in enumerate(checks)])
    return long.where(F.col("_v") > 0).select(
        PULL_DATE, F.col("_l0").alias("column_name"), F.col("_l1").alias("problem"), F.col("_v").alias("rows")
    )


def exact_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (landing time included)."""
    cols = feed.columns
    g = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select("id", "updated_on", S.PULL_TIME, "copies")


def same_version_conflicts(feed: DataFrame) -> DataFrame:
    """Versions (id, updated_on text) landed with more than one payload."""
    f = feed.where(F.col("id").isNotNull() & F.col("updated_on").isNotNull())
    payload = F.struct(*[F.col(c) for c in S.BUSINESS_COLUMNS])
    per_payload = f.groupBy("id", "updated_on", payload.alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(S.PULL_TIME).alias("_first"), F.max(S.PULL_TIME).alias("_last")
    )
    g = per_payload.groupBy("id", "updated_on").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("_n").alias("rows"),
        F.min("_first").alias("first_pulled"),
        F.max("_last").alias("last_pulled"),
    )
    return g.where(F.col("payloads") >= 2).select(
        "id", "updated_on", "payloads", F.col("rows").cast("long").alias("rows"), "first_pulled", "last_pulled"
    )


def stale_rows(feed: DataFrame) -> DataFrame:
    """Rows older than a version of the same id landed at a strictly earlier time.

    The running maximum is taken per (id, landing second) and then across
    each id's seconds, so a hot id is split into as many tasks as the
    seconds its rows landed in, rather than processed whole.
    """
    v = P.to_timestamp("updated_on")
    t = P.epoch_micros(S.PULL_TIME)
    f = feed.where(F.col("id").isNotNull() & v.isNotNull()).select(
        "id", v.alias("_v"), S.PULL_TIME, t.alias("_t"), F.floor(t / F.lit(1_000_000)).alias("_sec"),
    )
    w_in = Window.partitionBy("id", "_sec").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("_in_sec", F.max("_v").over(w_in))
    per_sec = f.groupBy("id", "_sec").agg(F.max("_v").alias("_sec_max"))
    w_secs = Window.partitionBy("id").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    per_sec = per_sec.select("id", "_sec", F.max("_sec_max").over(w_secs).alias("_before"))
    j = f.join(per_sec, ["id", "_sec"], "left")
    newest_seen = F.greatest(F.col("_in_sec"), F.col("_before"))
    return j.where(F.col("_v") < newest_seen).select(
        "id", F.col("_v").alias("updated_on"), S.PULL_TIME, newest_seen.alias("newest_seen")
    )


def hot_keys(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids holding more than ``share`` of all landed rows."""
    total = feed.count()
    if total == 0:
        return feed.sparkSession.createDataFrame([], "id string, rows bigint, versions bigint, pulls bigint, share double")
    g = feed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("updated_on").cast("long").alias("versions"),
        F.count_distinct(F.to_date(S.PULL_TIME)).cast("long").alias("pulls"),
    )
    g = g.withColumn("share", (F.col("rows") / F.lit(float(total))).cast("double"))
    return g.where(F.col("share") > F.lit(float(share)))


def feed_latency(feed: DataFrame) -> DataFrame:
    """Per date of first delivery: versions first seen, mean and max latency in hours."""
    v = P.to_timestamp("updated_on")
    first = (
        feed.where(F.col("id").isNotNull() & v.isNotNull())
        .groupBy("id", "updated_on")
        .agg(F.min(S.PULL_TIME).alias("_first"))
        .withColumn("_lat", P.hours_between(F.col("_first"), P.to_timestamp("updated_on")))
    )
    return first.groupBy(F.to_date("_first").alias(PULL_DATE)).agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg("_lat").alias("mean_hours"),
        F.max("_lat").alias("max_hours"),
    )


def text_variants(feed: DataFrame, columns=("primary_type", "description", "location_description", "block")) -> DataFrame:
    """Category values that differ only by case or surrounding white space."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
    long = feed.select(F.explode(arr).alias("_e")).select("_e.column_name", "_e.raw").where(F.col("raw").isNotNull())
    per_raw = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("_n"))
    normal = F.upper(F.regexp_replace("raw", r"(?U)^\s+|\s+$", ""))
    g = per_raw.groupBy("column_name", normal.alias("normal_form")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("rows")
    )
    return g.where(F.col("variants") >= 2)


# --------------------------------------------------------------- lake checks

def lookback_gaps(lake: DataFrame, days: int = 3) -> DataFrame:
    """Stretches between consecutive lake runs longer than the lookback.

    ``at_risk`` counts the distinct ids updated in the uncovered days
    [previous_run + 1, next_run - days).  The gap days are few (bounded by
    the calendar), so they are matched to lake rows by an equi-join on the
    update date.
    """
    runs = lake.select(F.to_date(S.LOAD_TIME).alias("run")).distinct()
    w = Window.orderBy("run")
    gaps = runs.select(F.lag("run").over(w).alias("previous_run"), F.col("run").alias("next_run"))
    gaps = gaps.where(F.col("previous_run").isNotNull()).withColumn(
        "gap_days", F.datediff("next_run", "previous_run")
    ).where(F.col("gap_days") > int(days))
    first_day = F.date_add("previous_run", 1)
    last_day = F.date_sub("next_run", int(days) + 1)
    gap_days = gaps.select(
        "previous_run",
        F.explode(F.when(last_day >= first_day, F.sequence(first_day, last_day))).alias("_day"),
    )
    ids = lake.select(S.KEY, F.to_date(S.VERSION).alias("_day")).where(F.col("_day").isNotNull())
    at_risk = ids.join(F.broadcast(gap_days), "_day").groupBy("previous_run").agg(
        F.count_distinct(S.KEY).cast("long").alias("at_risk")
    )
    return gaps.join(at_risk, "previous_run", "left").select(
        "previous_run", "next_run", F.col("gap_days").cast("int"), F.coalesce("at_risk", F.lit(0)).cast("long").alias("at_risk")
    )


def feed_lake_reconcile(feed: DataFrame, lake: DataFrame, days: int = 3) -> DataFrame:
    """Versions a lake run should have loaded but did not, and the reverse."""
    run = F.to_date(S.PULL_TIME)
    v = P.to_timestamp("updated_on")
    id_val = F.when(F.col("id").isNull(), F.lit(0).cast("long")).otherwise(P.to_long("id"))
    expected = (
        feed.where(v >= F.date_sub(run, int(days)).cast("timestamp_ntz"))
        .select(run.alias("run_date"), id_val.alias(S.KEY), v.alias(S.VERSION))
        .where(F.col(S.KEY).isNotNull())
        .distinct()
    )
    loaded = lake.select(F.to_date(S.LOAD_TIME).alias("run_date"), S.KEY, S.VERSION).distinct()
    runs = loaded.select("run_date").distinct()
    expected = expected.join(F.broadcast(runs), "run_date", "left_semi").withColumn("_e", F.lit(True))
    loaded = loaded.withColumn("_l", F.lit(True))
    j = expected.join(loaded, ["run_date", S.KEY, S.VERSION], "full_outer")
    status = F.when(F.col("_l").isNull(), F.lit("missing")).when(F.col("_e").isNull(), F.lit("unexpected"))
    return j.select("run_date", S.KEY, S.VERSION, status.alias("status")).where(F.col("status").isNotNull())


# ----------------------------------------------------- current-table reports

def one_per_id(current: DataFrame) -> DataFrame:
    return latest_per_key(current, S.KEY, S.VERSION)


def daily_incident_counts(current: DataFrame) -> DataFrame:
    c = one_per_id(current)
    return c.groupBy(F.to_date("date").alias("day"), "primary_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.count_if(F.col("domestic")).alias("domestic"),
    )


def arrest_rate_by_district(current: DataFrame) -> DataFrame:
    c = one_per_id(current)
    g = c.groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.count_if(F.col("arrest").isNull()).alias("unknown"),
    )
    known = F.col("incidents") - F.col("unknown")
    return g.withColumn("rate", F.when(known > 0, F.col("arrests") / known).cast("double"))


def top_blocks(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` blocks with the most distinct incidents, estimated.

    Each block keeps one sketch of bounded size, so no (block, id) pair is
    shuffled.  Counts up to about 2,000 are all but exact, larger ones within about 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(S.KEY, 14))
    counts = current.where(F.col("block").isNotNull()).groupBy("block").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("approx_incidents"))
    return counts.orderBy(F.desc("approx_incidents"), "block").limit(int(k))


def distinct_ids_per_pull(feed: DataFrame, log_cells: int = 14) -> DataFrame:
    """Estimated distinct ids per pull date (one sketch of fixed size per group; small counts are exact)."""
    f = _pull_date(feed)
    return f.groupBy(PULL_DATE).agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", log_cells)), F.lit(0)).cast("long").alias("approx_ids"))


def update_delay_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of (updated_on - date) in hours, per crime type."""
    pairs = (
        history.where(F.col(S.KEY).isNotNull() & F.col(S.VERSION).isNotNull() & F.col("date").isNotNull())
        .groupBy(S.KEY, S.VERSION)
        .agg(F.any_value("date").alias("date"), F.any_value("primary_type").alias("primary_type"))
    )
    delay = P.hours_between(F.col(S.VERSION), F.col("date"))
    q = pairs.groupBy("primary_type").agg(F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("primary_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
