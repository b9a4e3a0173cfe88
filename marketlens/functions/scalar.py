"""Column expressions used across the jobs. All are built-in Spark functions, so
they run inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A message id exported as 19 word characters, a hyphen and 13 word characters
# (the 32 characters of a UUID, wrongly grouped).
MISGROUPED_UUID = r"^(\w{8})(\w{4})(\w{4})(\w{3})-(\w)(\w{12})$"
# The canonical grouping 8-4-4-4-12 of the same 32 characters.
REGROUPED_UUID = "$1-$2-$3-$4$5-$6"
# A canonical UUID: 8-4-4-4-12 hexadecimal digits, either case.
CANONICAL_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
# Search terms: maximal runs of Unicode letters and decimal digits.
TERM_PATTERN = r"([\p{L}\p{Nd}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_uuid(c: Column | str) -> Column:
    """Regroup a 19-13 message id as 8-4-4-4-12; any other value is unchanged.

    The repair is idempotent: a regrouped id no longer matches the 19-13 shape.
    """
    return F.regexp_replace(_col(c), MISGROUPED_UUID, REGROUPED_UUID)


def is_canonical_uuid(c: Column | str) -> Column:
    return _col(c).rlike(CANONICAL_UUID)


def user_from_client(c: Column | str) -> Column:
    """The user id embedded in a client id: decimal digits 10 to 18, as an int.

    Ids with fewer than 10 digits carry no user and give null; ids with 10 to 17
    digits give the digits that exist from position 10 on.
    """
    text = _col(c).cast("string")
    return F.when(F.length(text) >= 10, F.substring(text, 10, 9).try_cast("int"))


def canonical_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """The two ids of an unordered pair, smaller first."""
    return F.least(_col(a), _col(b)), F.greatest(_col(a), _col(b))


def flag_count(cols: list[str]) -> Column:
    """Number of true values among boolean columns; null counts as false."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("int"), F.lit(0))
    return total


def percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den as a double, 0 when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * n.cast("double") / d.cast("double")
    )


def terms(c: Column | str) -> Column:
    """The search terms of a text: lower-cased runs of letters and digits, in order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(TERM_PATTERN), 1), F.lower)


def not_true(c: Column) -> Column:
    """Null-safe negation helper: true unless the predicate is true."""
    return ~F.coalesce(c, F.lit(False))
