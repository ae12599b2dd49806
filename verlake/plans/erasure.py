"""Erasing records that must no longer be kept, such as sealed cases.

An erasure writes every table anew without the listed ids and publishes all
of them together with the grown list, so readers see either none of it or all.
The list stays: :func:`without_erased` keeps its ids out of later runs, which
would otherwise load them again from a landed pull.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.plans.publish import SnapshotStore

ERASED = "erased_ids"
REPORT = "erasure_report"
_LIST = T.StructType([T.StructField("erased", T.LongType())])


def _id(df: DataFrame) -> Column:
    """The id as an integer; text that is none never matches a listed id."""
    return P.to_long(S.KEY) if df.schema[S.KEY].dataType == T.StringType() else F.col(S.KEY).cast("long")


def _marked(df: DataFrame, listed: DataFrame) -> DataFrame:
    """``df`` with the listed id of each row in ``erased``, NULL for rows that stay."""
    return df.join(listed, _id(df) == F.col("erased"), "left")


def without_erased(df: DataFrame, store: SnapshotStore) -> DataFrame:
    """``df`` (a landed pull, the lake or any table with ids) without the ids erased from ``store``.

    Give a run this instead of the table itself, and no erased id comes back.
    """
    listed = store.read(ERASED, _LIST)
    return df if listed is None else _marked(df, listed).where("erased is null").select(*df.columns)


def erase(store: SnapshotStore, tables: dict[str, DataFrame], ids: DataFrame, tag: str) -> DataFrame:
    """Publish ``tables`` without the ids in ``ids``, and without those erased before.

    ``ids`` has an integer ``id``; repeats and NULLs do not matter.  Returns
    one row per table: table_name, rows_before, rows_removed and ids_removed.
    A repeated ``tag`` changes nothing and returns its first report.

    Older versions written through ``store`` are deleted, as they still hold
    the ids.  Versions from earlier runs and the files ``tables`` were read from
    are not this run's to delete: ``store.versions`` lists the former.
    """
    spark = store.spark
    if tag not in store.committed_tags():
        new = ids.select(F.col(S.KEY).cast("long").alias("erased")).dropna()
        before = store.read(ERASED, _LIST)
        paths = {ERASED: store.write(ERASED, (new if before is None else new.union(before)).distinct(), tag)}
        listed = spark.read.schema(_LIST).parquet(paths[ERASED])
        counts = [
            _marked(df.select(S.KEY), listed).agg(F.count("*").alias("rows_before"), F.count("erased").alias("rows_removed"), F.count_distinct("erased").alias("ids_removed"))
            .select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
        paths[REPORT] = store.write(REPORT, reduce(DataFrame.union, counts), tag)
        for name, df in tables.items():
            paths[name] = store.write(name, _marked(df, listed).where("erased is null").select(*df.columns), tag)
        store.commit(tag, paths)
        for name in tables:
            store.remove_old_versions(name, keep=1)
    return spark.read.parquet(store.paths_of(tag)[REPORT])
