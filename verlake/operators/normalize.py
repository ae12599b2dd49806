"""Filtering and typing of raw feed records.

Two typing presets exist because the two pipelines type the same feed
differently:

* the **lake** preset defaults absent numbers to ``0``/``0.0``, keeps ``NaN``,
  and nests the address (``location.human_address`` parsed from JSON text);
* the **direct** preset keeps absent values NULL, turns ``NaN`` into NULL,
  reads coordinates as doubles and serialises ``location`` to JSON text.

Every function maps a DataFrame to a DataFrame with built-in expressions
only; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verlake import schemas as S
from verlake.functions import parse as P

def lookback(df: DataFrame, as_of, days: int, version: str = S.VERSION) -> DataFrame:
    """Keep rows whose ``version`` is at or after midnight ``days`` before ``as_of``.

    The bound is inclusive and there is no upper bound.  A text version is
    parsed first; NULL or unreadable versions are dropped.
    """
    v = F.col(version)
    if df.schema[version].dataType == T.StringType():
        v = P.to_timestamp(v)
    return df.where(v >= P.midnight_days_before(as_of, days))


def pulled_on(df: DataFrame, as_of, pull_time: str = S.PULL_TIME) -> DataFrame:
    """Rows of the pull landed on the date ``as_of``.

    Written as a range on the raw timestamp so the bound reaches the Parquet
    reader as a pushed filter.
    """
    start = F.lit(as_of).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(pull_time) >= start) & (F.col(pull_time) < end))


# ---------------------------------------------------------------- lake preset

def _present_not_integer(c: str) -> Column:
    return F.col(c).isNotNull() & ~P.is_integer_text(c)


def lake_problem() -> Column:
    """Why a raw record cannot be typed the lake way, or NULL when it can.

    ``bad_integer``: id, x/y coordinate or year present but not integer text.
    ``bad_address``: ``location.human_address`` present but not a JSON object.
    """
    bad_int = (
        _present_not_integer("x_coordinate")
        | _present_not_integer("y_coordinate")
        | _present_not_integer("id")
        | _present_not_integer("year")
    )
    addr = F.col("location.human_address")
    bad_addr = addr.isNotNull() & ~P.is_json_object(addr)
    return F.when(bad_int, F.lit("bad_integer")).when(bad_addr, F.lit("bad_address"))


def _lake_location() -> Column:
    loc = F.col("location")
    typed = F.struct(
        P.to_double(loc["latitude"]).alias("latitude"),
        P.to_double(loc["longitude"]).alias("longitude"),
        F.from_json(loc["human_address"], S.ADDRESS).alias("human_address"),
    )
    empty = F.struct(
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast(S.ADDRESS).alias("human_address"),
    )
    return F.when(loc.isNull(), empty).otherwise(typed)


def _default(c: str, parsed: Column, default) -> Column:
    return F.when(F.col(c).isNull(), F.lit(default)).otherwise(parsed)


def lake_columns(ingested_at, fail_on: Column | None = None) -> list[Column]:
    """Typed lake columns (22 business columns and ``db_updated``).

    With ``fail_on`` set, a row for which it is not NULL raises an error
    naming it, so the write that consumes the rows fails as a whole.
    """
    id_col = _default("id", P.to_long("id"), 0)
    if fail_on is not None:
        id_col = F.when(
            fail_on.isNotNull(),
            F.raise_error(F.concat(F.lit("unconvertible feed record ("), fail_on, F.lit("), id="),
                                   F.coalesce(F.col("id"), F.lit("<absent>")))),
        ).otherwise(id_col)
    typed = {
        "id": id_col,
        "date": P.to_timestamp("date"),
        "arrest": P.to_flag("arrest"),
        "domestic": P.to_flag("domestic"),
        "x_coordinate": _default("x_coordinate", P.to_long("x_coordinate"), 0),
        "y_coordinate": _default("y_coordinate", P.to_long("y_coordinate"), 0),
        "year": P.to_long("year"),
        "updated_on": P.to_timestamp("updated_on"),
        "latitude": _default("latitude", P.to_double("latitude"), 0.0),
        "longitude": _default("longitude", P.to_double("longitude"), 0.0),
        "location": _lake_location(),
    }
    out = [typed.get(c, F.col(c)).cast(S.LAKE[c].dataType).alias(c) for c in S.BUSINESS_COLUMNS]
    stamp = ingested_at if isinstance(ingested_at, Column) else P.ts_literal(ingested_at)
    out.append(stamp.cast("timestamp_ntz").alias(S.LOAD_TIME))
    return out


def lake_normalize(raw: DataFrame, ingested_at) -> DataFrame:
    """Type raw records the lake way, dropping rows that cannot be typed."""
    return raw.where(lake_problem().isNull()).select(*lake_columns(ingested_at))


# -------------------------------------------------------------- direct preset

def direct_problem(check_times: bool = False) -> Column:
    """Why a raw record cannot be typed the direct way, or NULL when it can.

    ``missing_key``: id absent or not integer text.  ``bad_year``: year absent
    or not integer text.  With ``check_times``, ``bad_time``: date or
    updated_on present but not a timestamp.
    """
    out = F.when(~P.is_integer_text("id") | F.col("id").isNull(), F.lit("missing_key")).when(
        ~P.is_integer_text("year") | F.col("year").isNull(), F.lit("bad_year")
    )
    if check_times:
        bad_time = (F.col("updated_on").isNotNull() & ~P.is_timestamp_text("updated_on")) | (
            F.col("date").isNotNull() & ~P.is_timestamp_text("date")
        )
        out = out.when(bad_time, F.lit("bad_time"))
    return out


def direct_columns(fail_on: Column | None = None) -> list[Column]:
    """Typed direct columns (the 22 business columns, direct preset)."""
    id_col = P.to_long("id")
    if fail_on is not None:
        id_col = F.when(
            fail_on.isNotNull(),
            F.raise_error(F.concat(F.lit("unconvertible feed record ("), fail_on, F.lit(")"))),
        ).otherwise(id_col)
    typed = {
        "id": id_col,
        "date": P.to_timestamp("date"),
        "arrest": P.to_flag("arrest"),
        "domestic": P.to_flag("domestic"),
        "x_coordinate": P.to_double_no_nan("x_coordinate"),
        "y_coordinate": P.to_double_no_nan("y_coordinate"),
        "year": P.to_long("year"),
        "updated_on": P.to_timestamp("updated_on"),
        "latitude": P.to_double_no_nan("latitude"),
        "longitude": P.to_double_no_nan("longitude"),
        "location": F.to_json(F.col("location")),
    }
    return [typed.get(c, F.col(c)).cast(S.DIRECT_HISTORY[c].dataType).alias(c) for c in S.BUSINESS_COLUMNS]


def direct_normalize(raw: DataFrame) -> DataFrame:
    """Type raw records the direct way, dropping rows without integer id and year."""
    return raw.where(direct_problem().isNull()).select(*direct_columns())


# ------------------------------------------------------------ nested address

def parse_nested_json(raw: DataFrame) -> DataFrame:
    """Parse ``location.human_address`` JSON text into address fields.

    ``has_location`` tells whether the record has a location; ``parsed``
    whether its address text is a JSON object.  Fields absent from the object
    are NULL; values are kept exactly.
    """
    loc = F.col("location")
    addr = loc["human_address"]
    ok = loc.isNotNull() & addr.isNotNull() & P.is_json_object(addr)
    parsed = F.when(ok, F.from_json(addr, S.ADDRESS))
    return raw.select(
        F.col("id"),
        F.col("updated_on"),
        loc.isNotNull().alias("has_location"),
        F.coalesce(ok, F.lit(False)).alias("parsed"),
        *[parsed[f].alias(f) for f in ("address", "city", "state", "zip")],
    )


# ----------------------------------------------------------- schema conform

def _conform(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[_conform(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(inner)
    return c.cast(dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: columns by name, in schema order.

    Nested structs are rebuilt field by field by name (Spark's struct cast is
    positional).  Columns missing from ``df`` are an error; extra columns are
    dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for schema: {missing}")
    return df.select(*[_conform(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def conform_strict(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``conform`` that fails the job on a NULL in a required field."""
    out = conform(df, schema)
    req = S.required_fields(schema)
    if not req:
        return out
    bad = F.lit(False)
    for r in req:
        bad = bad | F.col(r).isNull()
    first = req[0]
    return out.withColumn(
        first,
        F.when(bad, F.raise_error(F.lit(f"required field is null: {', '.join(req)}"))).otherwise(F.col(first)),
    )


def schema_violations(df: DataFrame, schema: T.StructType, key: str = S.KEY) -> DataFrame:
    """Rows of ``df`` that break ``schema``'s rules on the required key.

    ``missing_id`` for a NULL key, ``zero_id`` for key ``0`` (the default an
    absent key was given).  Reports id, updated_on, db_updated, violation.
    """
    typed = conform(df, schema)
    v = F.when(F.col(key).isNull(), F.lit("missing_id")).when(F.col(key) == 0, F.lit("zero_id"))
    return typed.select(
        F.col(key).alias("id"), F.col(S.VERSION), F.col(S.LOAD_TIME), v.alias("violation")
    ).where(F.col("violation").isNotNull())
