"""Column functions: array sizes, integral-text parsing and strict time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integral text after trimming spaces: digits, optionally '.' and only zeros.
INTEGRAL_TEXT_PATTERN = r"^[0-9]+(\.0*)?$"
# The log's event-time layout.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def array_length(column: str | Column) -> Column:
    """Number of elements, NULL elements included; a NULL array gives -1 in any ANSI mode."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.array_size(col), F.lit(-1))


def integral_text_valid(column: str | Column) -> Column:
    """True when the text is NULL or an integral number within 64 bits (see ``parse_integral_text``)."""
    col = F.col(column) if isinstance(column, str) else column
    return col.isNull() | parse_integral_text(col).isNotNull()


def parse_integral_text(column: str | Column) -> Column:
    """Parse trimmed text such as ``'12'``, ``' 12 '`` or ``'12.0'`` to a bigint.

    Fractions, signs, empty text, other characters and values beyond the
    64-bit range give NULL. Never raises, whatever the ANSI setting.
    """
    col = F.col(column) if isinstance(column, str) else column
    text = F.trim(col)
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(INTEGRAL_TEXT_PATTERN), digits.try_cast("bigint"))


def event_time(column: str | Column) -> Column:
    """Read ``'YYYY-MM-DD HH:MM:SS'`` text as a zone-less timestamp; anything else gives NULL."""
    col = F.col(column) if isinstance(column, str) else column

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).try_cast("int")

    return F.when(
        col.rlike(EVENT_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def hour_start(column: str) -> Column:
    """Start of a zone-less timestamp's hour, without passing through the session's time zone."""
    return F.concat(F.substring(F.col(column).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def date_prefix(column: str | Column) -> Column:
    """The first ten characters read as a ``YYYY-MM-DD`` date; NULL when unreadable."""
    col = F.col(column) if isinstance(column, str) else column
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
