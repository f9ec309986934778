"""Tolerant typing rules for raw report values.

Raw extracts carry identifiers, flags and dates as text.  Cleaning types them
without ever failing a job: a value that does not follow the rule becomes
NULL.  Every rule is a native Spark expression, so it runs inside whole-stage
code generation and behaves the same whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as identifiers are written: an optional sign and digits with at most
# one point before, among or after them, maybe in white space.  Exponents, letters and
# inner dashes (ZIP+4) do not match.  The group is the integer part, empty if the point
# comes first.
DECIMAL_TEXT = r"^\s*(?:([+-]?[0-9]+)\.?[0-9]*|[+-]?\.[0-9]+)\s*$"
# A week as the publisher writes it: yyyy/MM/dd with two-digit month and day.
WEEK_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
WEEK_FORMAT = "yyyy/MM/dd"
# Plain decimal or scientific number text, as accepted for metric fields.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN = -2147483648.0
_INT_MAX_EXCLUSIVE = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_week(c: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy/MM/dd``."""
    c = _col(c)
    return F.coalesce(c.rlike(WEEK_TEXT) & F.try_to_date(c, WEEK_FORMAT).isNotNull(),
                      F.lit(False))


def week_date(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """Parse a ``yyyy/MM/dd`` week; anything else, impossible dates included, is NULL.

    A column that is already a date passes through unchanged.
    """
    c = _col(c)
    if isinstance(source_type, T.DateType):
        return c
    return F.when(c.rlike(WEEK_TEXT), F.try_to_date(c, WEEK_FORMAT))


def metro_flag(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """``true``/``false`` in any letter case to a boolean, anything else NULL."""
    c = _col(c)
    if isinstance(source_type, T.BooleanType):
        return c
    low = F.lower(c.cast("string"))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number, such as ``12``, ``12.``, ``-.5`` or `` 1.5 ``."""
    return _col(c).rlike(DECIMAL_TEXT)


def integer_identifier(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """Identifier to a 32-bit int: decimal numbers in int range, fraction truncated.

    Leading zeros are lost (``'00501'`` gives 501).  Alphanumeric ids, ZIP+4
    codes and values outside the int range give NULL.
    """
    c = _col(c)
    if isinstance(source_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("int")
    if isinstance(source_type, (T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        d = c.cast("double")
        return F.when((d >= _INT_MIN) & (d < _INT_MAX_EXCLUSIVE), d.try_cast("int"))
    text = c.cast("string")
    return F.when(is_decimal_text(text), _integer_part(text))


def _integer_part(text: Column) -> Column:
    """The integer part of a decimal number; NULL outside the int range."""
    digits = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))


def identifier_fails(c: Column | str) -> Column:
    """True for non-NULL identifier text that :func:`integer_identifier` turns into NULL."""
    c = _col(c)
    return c.isNotNull() & (~is_decimal_text(c) |
                            _integer_part(c).isNull())


def metric_float(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """A metric as a 32-bit float, widened back to double for storage.

    Numbers are rounded through ``float`` (10.1 becomes 10.100000381469727);
    text that is no number becomes NULL.
    """
    c = _col(c)
    if isinstance(source_type, T.StringType):
        return F.when(c.rlike(NUMBER_TEXT), c.try_cast("float").cast("double"))
    if source_type is None:
        return c.try_cast("float").cast("double")
    if isinstance(source_type, T.BooleanType):
        return c.cast("float").cast("double")
    return c.cast("float").cast("double")


def number_field(c: Column | str) -> Column:
    """Text field of a CSV extract to double; text that is no number is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
