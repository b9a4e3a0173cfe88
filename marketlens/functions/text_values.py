"""Typed values from the text of exported files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# A zone at the end of a time: UTC, Z or an offset.
_ZONE = r"(?i)(\b(UTC|GMT)|Z|[+-]\d{2}:?\d{2})\s*$"
# A day, perhaps with a time of day, and no zone. Told from the start of the text, which is
# faster than looking for a zone at every place.
_NO_ZONE = r"^\s*[\d-]+([ T][\d:.]*)?\s*$"


def parse_whole(text: Column, dtype: T.DataType) -> Column:
    """A whole number, also when written as ``12.0``; null if it has a fraction or is out of range.

    Digits are never read as a double, so 64-bit ids stay exact.
    """
    exact = text.try_cast(T.DecimalType(38, 18))
    return F.coalesce(text.try_cast(dtype), F.when(exact == F.floor(exact), exact.try_cast(dtype)))


def parse_time(text: Column) -> Column:
    """A time with or without fraction and zone; one without a zone is UTC."""
    has_zone = text.endswith("UTC") | (~text.rlike(_NO_ZONE) & text.rlike(_ZONE))
    zoned = F.when(has_zone, text).otherwise(F.concat(F.trim(text), F.lit(" UTC")))
    midnight = F.concat(F.trim(text), F.lit(" 00:00:00 UTC"))
    return F.coalesce(zoned.try_cast("timestamp"), midnight.try_cast("timestamp"))


def parse_value(text: Column, dtype: T.DataType) -> Column:
    """``text`` as ``dtype``; null if it doesn't fit. Flags may be t or f, true or false, in any case. Text stays as it is."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, _WHOLE):
        return parse_whole(text, dtype)
    if isinstance(dtype, T.TimestampType):
        return parse_time(text)
    return text.try_cast(dtype)
