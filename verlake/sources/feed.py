"""Reading landed feed pulls and the stored tables.

Landed pulls are read with the declared all-text record schema — never
inferred — so a field absent from a record is NULL and quoted numbers stay
text until the typing step decides what to do with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verlake import schemas as S


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool | None = None) -> DataFrame:
    """Read landed pulls with the explicit record schema.

    ``fmt='json'`` reads JSON files holding either one record per line or an
    array of records per file (``multiline=True``); extra fields are ignored
    and absent ones are NULL.  The landing time ``pulled_at`` is taken from
    the records when present, else from the file's modification time.
    ``fmt='parquet'`` reads a landed table that already has ``pulled_at``.
    """
    if fmt == "parquet":
        return spark.read.schema(S.LANDED_RECORD).parquet(path)
    if fmt != "json":
        raise ValueError(f"unsupported feed format {fmt!r}")
    r = spark.read.schema(S.LANDED_RECORD).option("mode", "FAILFAST")
    if multiline:
        r = r.option("multiLine", True)
    df = r.json(path)
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.select(
        *[F.col(c) for c in S.BUSINESS_COLUMNS],
        F.coalesce(F.col(S.PULL_TIME), landed).alias(S.PULL_TIME),
    )


def as_landed(df: DataFrame) -> DataFrame:
    """Project a landed table onto the declared record schema, by name."""
    from verlake.operators.normalize import conform

    return conform(df, S.LANDED_RECORD)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
