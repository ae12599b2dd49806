"""Streams over landed pulls equal the batch jobs, also after a stop and restart."""

from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.streaming import pulls as ST


def _land(spark, feed, landing, dates, files=3):
    """Land each pull as several files, then announce it."""
    for d in dates:
        feed.where(F.to_date(S.PULL_TIME) == F.lit(d)).repartition(files).write.parquet(f"{landing}/pulls/{d}")
        ST.finish_pull(spark, landing, d, f"{landing}/pulls/{d}")
    return landing


def _feed_dates(spark, tables_dir, n):
    feed = spark.read.schema(S.LANDED_RECORD).parquet(f"{tables_dir}/feed_records.parquet")
    dates = sorted(r[0] for r in feed.select(F.to_date(S.PULL_TIME)).distinct().collect())[:n]
    return feed, dates


def test_envelope_stream_dedups(spark, tables_dir, tmp_path):
    out = ST.stream_envelope_decode(spark, f"{tables_dir}/envelopes*.parquet", str(tmp_path / "env"))
    ids = [r["message_id"] for r in out.collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def test_current_upsert_stream_ignores_batch_cuts(spark, tables_dir, tmp_path):
    from verlake.operators.merge import upsert_current
    from verlake.testing.compare import spark_rows

    lake = spark.read.schema(S.LAKE).parquet(f"{tables_dir}/lake_incidents.parquet")
    dates = sorted(r[0] for r in lake.select(F.to_date(S.LOAD_TIME)).distinct().collect())[:8]
    landing = str(tmp_path / "lake_landing")
    for d in dates:
        lake.where(F.to_date(S.LOAD_TIME) == F.lit(d)).coalesce(1).write.parquet(f"{landing}/{d}")
    part = lake.where(F.to_date(S.LOAD_TIME).isin(dates))
    current = spark.read.parquet(f"{tables_dir}/incident_current.parquet")
    want = spark_rows(upsert_current(current, part))
    one = ST.stream_current_upsert(spark, f"{landing}/*", str(tmp_path / "one"), current, files_per_batch=1)
    many = ST.stream_current_upsert(spark, f"{landing}/*", str(tmp_path / "many"), current, files_per_batch=100)
    assert spark_rows(one.select(*S.BUSINESS_COLUMNS)) == want
    assert spark_rows(many.select(*S.BUSINESS_COLUMNS)) == want
