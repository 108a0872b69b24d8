"""Column helpers that read dates and instants from the feeds' mixed text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import _col, strip_white_space

# English three-letter month names, January to December.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"

# Order timestamps: date with dashes or slashes, T or space, time with an optional
# fraction, then an optional Z or +HH:MM / -HH:MM offset.
ORDER_TS = (
    r"^(\d{4})([-/])(\d{2})\2(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?"
    r"(Z|([+-])(\d{2}):(\d{2}))?$"
)

_MICROS_PER_DAY = 86_400_000_000


# All five signup forms in one pattern.  Only one alternative can match a text, so the
# rewrite "year|month|month name|day" concatenates the groups of every alternative.
SIGNUP_FORMS = (
    rf"^(?:(\d{{4}})-(\d{{2}})-(\d{{2}})(?:[ T]{_TIME_OF_DAY})?"
    r"|(\d{4})/(\d{1,2})/(\d{1,2})"
    r"|(\d{1,2})/(\d{1,2})/(\d{4})"
    r"|(\d{4})(\d{2})(\d{2})"
    r"|([A-Za-z]{3}) (\d{1,2}), (\d{4}))$"
)
_SIGNUP_PARTS = "$1$4$9$10$15|$2$5$7$11|$13|$3$6$8$12$14"
_ORDER_TS_PARTS = "$1|$3|$4|$5|$6|$7|$8|$10|$11|$12"


def _split_parts(text: Column, pattern: str, replacement: str) -> Column:
    """One rewrite of the text into "a|b|c" and a split; a text that does not match is
    left unchanged, so callers guard the result with a match test."""
    return F.split(F.regexp_replace(text, pattern, replacement), r"\|")


def _int(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def parse_signup_date(c) -> Column:
    """Calendar date named by the text, or null when it is not one of the known forms.

    Forms: yyyy-MM-dd with an optional time that is ignored, yyyy/M/d, M/d/yyyy,
    yyyyMMdd and "MMM d, yyyy" with an English month name in any case.  Dates that do
    not exist are null.  One match test and one rewrite per value.
    """
    t = strip_white_space(c)
    parts = _split_parts(t, SIGNUP_FORMS, _SIGNUP_PARTS)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.get(parts, 2)))
    month = F.coalesce(_int(parts, 1), F.when(month_no > 0, month_no.cast("int")))
    year, day = _int(parts, 0), _int(parts, 3)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    readable = t.rlike(SIGNUP_FORMS) & year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(readable, F.try_to_date(text, "yyyy-MM-dd"))


def parse_order_ts_utc(c) -> Column:
    """The UTC instant named by the text, or null when unreadable.

    An offset is subtracted to reach UTC; text without a zone is taken as UTC whatever
    the session's time zone.  Fractions beyond the microsecond are cut off.  One match
    test and one rewrite per value.
    """
    t = strip_white_space(c)
    parts = _split_parts(t, ORDER_TS, _ORDER_TS_PARTS)
    year, month, day, hour, minute, second = (_int(parts, i) for i in range(6))
    fraction = F.rpad(F.substring(F.get(parts, 6), 1, 6), 6, "0")
    seconds = F.concat(F.get(parts, 5), F.lit("."), fraction).try_cast("decimal(8,6)")
    sign = F.get(parts, 7)
    off_hours, off_minutes = _int(parts, 8), _int(parts, 9)
    has_offset = F.coalesce(sign != "", F.lit(False))
    off_sign = F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(has_offset, off_sign * (off_hours * 60 + off_minutes)).otherwise(F.lit(0))
    fields_ok = (
        t.rlike(ORDER_TS)
        & F.coalesce((hour <= 23) & (minute <= 59) & (second <= 59), F.lit(False))
        & (~has_offset | F.coalesce((off_hours <= 23) & (off_minutes <= 59), F.lit(False)))
    )
    wall = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    micros = F.unix_micros(wall) - offset_minutes.cast("long") * F.lit(60_000_000)
    return F.when(fields_ok, F.timestamp_micros(micros))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
