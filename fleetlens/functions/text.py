"""Reading numbers and epoch times out of device text.

Devices send every value as text, and faulty ones send junk.  These column
functions turn text into typed values without ever raising (the session runs
with ANSI casts), so one bad message cannot fail a job.

Surrounding white space goes with ``btrim``.  A value is a plain decimal number
exactly when it uses no character outside ``0-9 + - . e E`` and Spark's cast reads it (the
cast follows Java's decimal grammar; the character check rules out NaN,
Infinity, hexadecimal and type-suffixed forms, and full-width digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space devices and gateways pad values with.
EDGE_SPACE = " \t\n\r\f\x0b"

# Characters a plain decimal number may use.
NUMBER_CHARS = "0123456789+-.eE"

MAX_DOUBLE = 1.7976931348623157e308


def strip_edges(text: Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(EDGE_SPACE))


def number_from_stripped(stripped: Column) -> Column:
    """A stripped text read as a double, null unless it is a plain decimal
    number.  May still be infinite on exponent overflow; see :func:`finite`."""
    return F.when(F.translate(stripped, NUMBER_CHARS, "") == "", stripped.try_cast("double"))


def finite(value: Column) -> Column:
    """Null for infinite values."""
    return F.when(F.abs(value) <= F.lit(MAX_DOUBLE), value)


def parse_number(text: Column) -> Column:
    """Text to double; absent, empty, malformed, NaN and infinite give null.

    ``0`` reads as 0.0.  Overflowing exponents (``1e999``) count as infinite.
    Jobs parsing many columns use the staged form in
    :mod:`fleetlens.operators.ingest`, which evaluates each step once.
    """
    return finite(number_from_stripped(strip_edges(text)))


def number_failed(text: Column) -> Column:
    """True where a value was sent (not null) but does not read as a number."""
    return text.isNotNull() & parse_number(text).isNull()


def integer_from_stripped(stripped: Column) -> Column:
    """A stripped text read as a long if it is digits in range, with or without a sign."""
    return F.when(stripped.rlike(r"^[+-]?[0-9]+\z"), stripped.try_cast("long"))


def parse_epoch_ms(text: Column) -> Column:
    """Text to a long epoch; null unless it is a sign and digits in long range."""
    return integer_from_stripped(strip_edges(text))


def parse_integer(text: Column) -> Column:
    """Same rule as :func:`parse_epoch_ms`, for battery levels and counters."""
    return parse_epoch_ms(text)
