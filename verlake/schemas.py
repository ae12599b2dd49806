"""Declared schemas of the incident tables.

Every table is declared here once; nothing is inferred from data.  The column
names, their order and the nested ``location`` layout follow the public
incident feed that the pipelines track.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 business columns of an incident record, in feed order.
BUSINESS_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

KEY = "id"
VERSION = "updated_on"
LOAD_TIME = "db_updated"
PULL_TIME = "pulled_at"
ACTIVE = "is_active"
EXPIRY = "record_expr_date"
ARREST_DATE = "arrest_date"

# Expiry given to an open (current) history version.
OPEN_END = "2099-12-31 00:00:00"

# Business columns other than the key, in order; the history table puts
# ``is_active`` between the key and these.
NON_KEY_COLUMNS = BUSINESS_COLUMNS[1:]
HISTORY_COLUMNS = [KEY, ACTIVE] + NON_KEY_COLUMNS + [EXPIRY]
DIRECT_HISTORY_COLUMNS = BUSINESS_COLUMNS + [ARREST_DATE, ACTIVE]

_S = T.StringType()

RAW_LOCATION = T.StructType([
    T.StructField("latitude", _S),
    T.StructField("longitude", _S),
    T.StructField("human_address", _S),
])

ADDRESS = T.StructType([
    T.StructField("address", _S),
    T.StructField("city", _S),
    T.StructField("state", _S),
    T.StructField("zip", _S),
])

TYPED_LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("human_address", ADDRESS),
])

# A feed record as sent: every field is text, ``location`` is a struct of
# three texts whose ``human_address`` still holds JSON text.
RAW_RECORD = T.StructType(
    [T.StructField(c, RAW_LOCATION if c == "location" else _S) for c in BUSINESS_COLUMNS]
)

# A landed pull: the raw record plus the time the pull landed.
LANDED_RECORD = T.StructType(RAW_RECORD.fields + [T.StructField(PULL_TIME, T.TimestampNTZType())])

_LAKE_TYPES = {
    "id": T.LongType(),
    "date": T.TimestampNTZType(),
    "arrest": T.BooleanType(),
    "domestic": T.BooleanType(),
    "x_coordinate": T.LongType(),
    "y_coordinate": T.LongType(),
    "year": T.LongType(),
    "updated_on": T.TimestampNTZType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "location": TYPED_LOCATION,
}


def _business(types: dict, required=()) -> list[T.StructField]:
    return [T.StructField(c, types.get(c, _S), c not in required) for c in BUSINESS_COLUMNS]


# Current table: the typed business columns (lake preset).
CURRENT = T.StructType(_business(_LAKE_TYPES))

# Lake table: typed business columns plus the load time.  ``id`` is required.
LAKE = T.StructType(
    _business(_LAKE_TYPES, required=("id",)) + [T.StructField(LOAD_TIME, T.TimestampNTZType())]
)

# Warehouse history table (expiry form).
HISTORY = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(ACTIVE, T.BooleanType())]
    + [f for f in CURRENT.fields if f.name != KEY]
    + [T.StructField(EXPIRY, T.TimestampNTZType())]
)

_DIRECT_TYPES = dict(_LAKE_TYPES, x_coordinate=T.DoubleType(), y_coordinate=T.DoubleType(), location=_S)

# Direct history table (flag form): coordinates as doubles, location as JSON
# text, then the arrest date and the active flag.
DIRECT_HISTORY = T.StructType(
    _business(_DIRECT_TYPES)
    + [T.StructField(ARREST_DATE, T.DateType()), T.StructField(ACTIVE, T.BooleanType())]
)

# Rows set aside by a quarantining run: original id and version text, the
# landing time and the reason.
QUARANTINE = T.StructType([
    T.StructField("id", _S),
    T.StructField("updated_on", _S),
    T.StructField(PULL_TIME, T.TimestampNTZType()),
    T.StructField("reason", _S),
])

ENVELOPES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("message_id", _S),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", _S),
])


# The lake table declared as a warehouse-style field list, the form in which
# table schemas are usually kept next to a pipeline.  ``struct_from_fields``
# turns it into a Spark schema.
LAKE_FIELD_LIST = [
    {"name": "id", "type": "NUMERIC", "mode": "REQUIRED"},
    {"name": "case_number", "type": "STRING", "mode": "NULLABLE"},
    {"name": "date", "type": "DATETIME", "mode": "NULLABLE"},
    {"name": "block", "type": "STRING", "mode": "NULLABLE"},
    {"name": "iucr", "type": "STRING", "mode": "NULLABLE"},
    {"name": "primary_type", "type": "STRING", "mode": "NULLABLE"},
    {"name": "description", "type": "STRING", "mode": "NULLABLE"},
    {"name": "location_description", "type": "STRING", "mode": "NULLABLE"},
    {"name": "arrest", "type": "BOOLEAN", "mode": "NULLABLE"},
    {"name": "domestic", "type": "BOOLEAN", "mode": "NULLABLE"},
    {"name": "beat", "type": "STRING", "mode": "NULLABLE"},
    {"name": "district", "type": "STRING", "mode": "NULLABLE"},
    {"name": "ward", "type": "STRING", "mode": "NULLABLE"},
    {"name": "community_area", "type": "STRING", "mode": "NULLABLE"},
    {"name": "fbi_code", "type": "STRING", "mode": "NULLABLE"},
    {"name": "x_coordinate", "type": "NUMERIC", "mode": "NULLABLE"},
    {"name": "y_coordinate", "type": "NUMERIC", "mode": "NULLABLE"},
    {"name": "year", "type": "NUMERIC", "mode": "NULLABLE"},
    {"name": "updated_on", "type": "DATETIME", "mode": "NULLABLE"},
    {"name": "latitude", "type": "FLOAT", "mode": "NULLABLE"},
    {"name": "longitude", "type": "FLOAT", "mode": "NULLABLE"},
    {"name": "location", "type": "RECORD", "mode": "NULLABLE", "fields": [
        {"name": "latitude", "type": "FLOAT", "mode": "NULLABLE"},
        {"name": "longitude", "type": "FLOAT", "mode": "NULLABLE"},
        {"name": "human_address", "type": "RECORD", "mode": "NULLABLE", "fields": [
            {"name": "address", "type": "STRING", "mode": "NULLABLE"},
            {"name": "city", "type": "STRING", "mode": "NULLABLE"},
            {"name": "state", "type": "STRING", "mode": "NULLABLE"},
            {"name": "zip", "type": "STRING", "mode": "NULLABLE"},
        ]},
    ]},
    {"name": "db_updated", "type": "DATETIME", "mode": "NULLABLE"},
]

# Warehouse type names and the Spark types they map to.  NUMERIC columns hold
# whole numbers in these tables, so they map to 64-bit integers.
_FIELD_TYPES = {
    "NUMERIC": T.LongType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "DATETIME": T.TimestampNTZType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "DATE": T.DateType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
}


def struct_from_fields(fields: list[dict]) -> T.StructType:
    """Turn a warehouse-style field list into a Spark ``StructType``.

    ``RECORD`` fields recurse into their ``fields``; ``REQUIRED`` fields become
    non-nullable.  Repeated fields do not occur in these tables and are
    rejected.
    """
    out = []
    for f in fields:
        mode = f.get("mode", "NULLABLE").upper()
        if mode == "REPEATED":
            raise ValueError(f"repeated field {f['name']!r} is not supported")
        kind = f["type"].upper()
        if kind in ("RECORD", "STRUCT"):
            dtype = struct_from_fields(f["fields"])
        else:
            dtype = _FIELD_TYPES[kind]
        out.append(T.StructField(f["name"], dtype, mode != "REQUIRED"))
    return T.StructType(out)


def required_fields(schema: T.StructType) -> list[str]:
    """Top-level fields that the schema declares non-nullable."""
    return [f.name for f in schema.fields if not f.nullable]
