"""Column helpers for customer text fields: emails, country codes and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII controls \t \n \v \f \r, the
# information separators \x1c-\x1f, space, and the Unicode spaces (next line, no-break,
# ogham, en quad through hair space, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic space).
WHITE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The address pattern the customers loader accepts, tested against the whole value.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Country-code text that means "no value" (compared after trimming, in any case).
COUNTRY_NULL_TOKENS = ("N/A",)

# Active-flag text that means false (compared after trimming, in any case).
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces and line breaks included."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", "")


def normalize_email(c) -> Column:
    """Lower-case by Unicode rules, then strip surrounding white space; null stays null."""
    return strip_white_space(F.lower(_col(c)))


def is_valid_email(normalized) -> Column:
    """True when the whole (already normalised) email matches the address pattern.

    A null email is invalid.  The pattern is anchored at the true end of the text, so a
    trailing line break never passes.
    """
    return F.coalesce(_col(normalized).rlike(EMAIL_PATTERN), F.lit(False))


def normalize_country_code(c) -> Column:
    """Null for missing-value markers; otherwise the trimmed text with its case kept.

    Empty text, white space only and N/A (any case) are missing.  NA is Namibia's code
    and is kept.
    """
    trimmed = strip_white_space(c)
    missing = (trimmed == "") | F.upper(trimmed).isin(*COUNTRY_NULL_TOKENS)
    return F.when(trimmed.isNotNull() & ~missing, trimmed)


def coerce_is_active(c) -> Column:
    """False only for false-like words; a missing or unknown value means active."""
    word = F.lower(strip_white_space(c))
    return ~F.coalesce(word.isin(*FALSE_WORDS), F.lit(False))


def is_blank(c) -> Column:
    """Null, empty or white space only."""
    return F.coalesce(strip_white_space(c) == "", F.lit(True))
