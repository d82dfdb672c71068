"""Strict parsing of vendor text: ISO dates, plain decimals and plain integers.

Each helper returns NULL for text it does not accept instead of raising, so one
bad value never fails a job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A timestamp written exactly as YYYY-MM-DD HH:MM:SS.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A plain decimal number: optional sign, digits, optional fraction; no exponent,
# no thousands separator, no decimal comma.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A plain integer: optional sign and digits only.
PLAIN_INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """The date named by text written exactly YYYY-MM-DD, else NULL.

    Impossible days (2024-02-30), other layouts (2024/01/05, 20240105) and
    surrounding spaces all give NULL.
    """
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(ISO_DATE_PATTERN) & (F.year(parsed) >= 1), parsed)


def is_iso_date(c: Column | str) -> Column:
    """True when ``iso_date`` accepts the text; never NULL."""
    return iso_date(c).isNotNull()


def iso_timestamp_text(c: Column | str) -> Column:
    """Normalise a bar timestamp to 'YYYY-MM-DD HH:MM:SS', or NULL when it is not a real one.

    A 'T' between date and time counts as a space.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    parsed = F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(spaced.rlike(ISO_TIMESTAMP_PATTERN) & parsed.isNotNull(), spaced)


def strip_ws(c: Column | str) -> Column:
    """Remove white space around a value (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def plain_decimal(c: Column | str) -> Column:
    """Parse trimmed text as a double when it is a plain decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def plain_integer(c: Column | str) -> Column:
    """Parse trimmed text as a bigint when it is a plain integer, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_INTEGER_PATTERN), t.try_cast("bigint"))


def is_nan_safe(c: Column | str) -> Column:
    """NaN test that is false, not NULL, for NULL input."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))


def finite(c: Column | str) -> Column:
    """True when the value is a number other than NaN and +/- infinity; false for NULL."""
    c = _col(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def upper_trim(c: Column | str) -> Column:
    """Symbols compared without case or surrounding white space."""
    return F.upper(strip_ws(c))
