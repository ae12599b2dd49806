"""Feed reads with the declared schema, the paged source, chunked appends."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.plans.publish import append_load, read_lake
from verlake.sources.feed import read_feed
from verlake.sources.paged import _pages, read_pages


def _record(i, **extra):
    # Made-up feed records for the test.
    r = {"id": str(i), "case_number": f"ZZ{i:06d}", "updated_on": "2024-01-01T10:00:00.000", "beat": "0111",
         "location": {"latitude": "41.88", "longitude": "-87.63", "human_address": '{"address": "", "city": ""}'}}
    r.update(extra)
    return r


def test_json_lines_and_arrays(spark, tmp_path):
    lines = tmp_path / "lines"
    lines.mkdir()
    with open(lines / "pull1.json", "w") as f:
        f.write(json.dumps(_record(1, unknown_field="x")) + "\n")
        f.write(json.dumps({"id": "2"}) + "\n")
    df = read_feed(spark, str(lines), fmt="json")
    assert df.columns == [f.name for f in S.LANDED_RECORD.fields]
    rows = {r["id"]: r for r in df.collect()}
    assert rows["1"]["beat"] == "0111" and rows["2"]["beat"] is None and rows["2"]["location"] is None
    assert rows["1"]["pulled_at"] is not None

    arrays = tmp_path / "arrays"
    arrays.mkdir()
    with open(arrays / "pull2.json", "w") as f:
        json.dump([_record(3), _record(4)], f)
    assert read_feed(spark, str(arrays), fmt="json", multiline=True).count() == 2

    empty = tmp_path / "empty"
    empty.mkdir()
    with open(empty / "pull3.json", "w") as f:
        f.write("")
    assert read_feed(spark, str(empty), fmt="json").count() == 0


def test_a_page_is_a_row_group_and_old_ones_are_skipped(spark, tables_dir, tmp_path):
    since = "2024-04-20 00:00:00"
    table = pq.read_table(os.path.join(tables_dir, "feed_records.parquet")).sort_by("updated_on")
    files = [str(tmp_path / f"{size}.parquet") for size in (50, 300, 100_000)]
    for path, size in zip(files, (50, 300, 100_000), strict=True):
        pq.write_table(table, path, row_group_size=size)
        rows = spark.read.schema(S.LANDED_RECORD).parquet(path)
        want = rows.where(F.col("updated_on").try_cast("timestamp_ntz") >= F.lit(since).cast("timestamp_ntz"))
        for where in (path, f"file://{path}"):
            got = read_pages(spark, where, since=since)
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pages = [len(_pages(path, bound)) for path in files for bound in (None, since)]
    assert pages[0] == -(-table.num_rows // 50) > 2 * pages[1] and pages[4:] == [1, 1]
    assert read_pages(spark, files[0]).rdd.getNumPartitions() == pages[0]
    assert read_pages(spark, files[0], since="2999-01-01").count() == 0


def test_append_load_chunks_and_replays(spark, tmp_path):
    df = spark.range(12000).select(F.col("id").cast("string").alias("x"))
    lake = str(tmp_path / "lake")
    append_load(df, lake, "load1", max_rows_per_file=5000)
    files = [f for f in os.listdir(os.path.join(lake, "load_id=load1")) if f.endswith(".parquet")]
    assert len(files) >= 3
    append_load(df, lake, "load1", max_rows_per_file=5000)
    from pyspark.sql import types as T

    assert read_lake(spark, lake, T.StructType([T.StructField("x", T.StringType())])).count() == 12000


def test_paged_source_takes_pushed_text_filters(spark, tables_dir):
    from verlake.sources.paged import register

    path = os.path.join(tables_dir, "feed_records.parquet")
    register(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = spark.read.format("feed_pages").option("path", path).option("pushdown", "true").load()
        got = df.where(F.col("updated_on") >= "2024-04-20")
        want = spark.read.parquet(path).where(F.col("updated_on") >= "2024-04-20")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        plan = got._jdf.queryExecution().executedPlan().toString()
        remaining = [line for line in plan.splitlines() if "Filter" in line]
        assert not any("2024-04-20" in line for line in remaining)
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")
