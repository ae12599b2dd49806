"""Column expressions that turn feed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Each parser returns NULL for text it cannot read, and each
``is_*`` test says whether a present value is readable, so callers can choose
between failing a run, setting a row aside and keeping NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True when the text is an optional sign and digits, and fits into 64 bits."""
    return col(c).rlike(INTEGER_PATTERN) & (col(c).isNull() | col(c).try_cast("long").isNotNull())


def is_nan_text(c) -> Column:
    return col(c) == F.lit("NaN")


def is_number_text(c) -> Column:
    """True for decimal text or the text ``NaN``."""
    return col(c).rlike(DECIMAL_PATTERN) | is_nan_text(c)


def to_long(c) -> Column:
    """Integer text to bigint; anything else (or overflow) gives NULL."""
    return F.when(col(c).rlike(INTEGER_PATTERN), col(c).try_cast("long"))


def to_double(c) -> Column:
    """Decimal text or ``NaN`` to double; anything else gives NULL."""
    return F.when(is_number_text(c), col(c).try_cast("double"))


def to_double_no_nan(c) -> Column:
    """As ``to_double`` but NaN becomes NULL."""
    return F.when(is_number_text(c) & ~is_nan_text(c), col(c).try_cast("double"))


def to_timestamp(c) -> Column:
    """Timestamp text (e.g. ``2024-03-05T14:02:11.123``) to timestamp_ntz."""
    return col(c).try_cast("timestamp_ntz")


def is_timestamp_text(c) -> Column:
    return to_timestamp(c).isNotNull()


def to_flag(c) -> Column:
    """``true``/``false`` in any case to boolean; anything else gives NULL."""
    low = F.lower(col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def is_flag_text(c) -> Column:
    return F.lower(col(c)).isin("true", "false")


def is_json_object(c) -> Column:
    """True when the whole text is one JSON object.

    Spark's JSON functions ignore what follows a value; inside an object and
    inside an array such a rest makes the text unreadable.  A text with one
    pair of braces around everything has no such rest and is parsed once.
    """
    inside = F.json_object_keys(F.concat(F.lit('{"x":'), col(c), F.lit("}")))
    listed = F.json_array_length(F.concat(F.lit("["), col(c), F.lit("]")))
    plain = F.coalesce(col(c).rlike(r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*$"), F.lit(False))
    rest = F.when(plain, F.lit(True)).otherwise(inside.isNotNull() & F.coalesce(listed == 1, F.lit(False)))
    return F.json_object_keys(col(c)).isNotNull() & rest


def midnight_days_before(as_of, days: int) -> Column:
    """``as_of`` minus ``days`` days, at 00:00, as timestamp_ntz."""
    return F.date_sub(F.lit(as_of).cast("date"), int(days)).cast("timestamp_ntz")


def ts_literal(value) -> Column:
    """A timestamp_ntz literal from a ``datetime``/``date`` or ISO text.

    Literals go through text so that no session time zone is applied.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def open_end(value: str | None = None) -> Column:
    """Expiry of an open version (``2099-12-31 00:00:00`` unless given)."""
    from verlake.schemas import OPEN_END

    return F.lit(value or OPEN_END).cast("timestamp_ntz")


def one_second_before(c, gap_seconds: float = 1.0) -> Column:
    """``c`` minus the expiry gap (one second unless given)."""
    if gap_seconds == 1.0:
        return col(c) - F.expr("INTERVAL 1 SECOND")
    return col(c) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(gap_seconds)))


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 of a timestamp_ntz, with no time zone.

    Built from the calendar date and the clock fields, which Spark reads
    from a timestamp_ntz as they are; ``timestamp_diff`` and ``unix_micros``
    go through the session time zone and shift across daylight-saving
    changes.
    """
    c = col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + clock + seconds


def micros_between(later, earlier) -> Column:
    """``later - earlier`` in microseconds, for timestamp_ntz values."""
    return epoch_micros(later) - epoch_micros(earlier)


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in hours, as double."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def days_between(later, earlier) -> Column:
    """``later - earlier`` in days, as double."""
    return micros_between(later, earlier) / F.lit(86_400_000_000.0)
