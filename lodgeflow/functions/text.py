"""Text cleansing expressions shared by the guest and feed jobs.

All are native Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping names, e-mails and phones:
# the ASCII controls TAB..CR and FS..US, space, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE (the Unicode white-space set).
WHITESPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (Unicode-aware) from both ends; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def remove_ws(c: Column | str) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(col_of(c), WHITESPACE_CLASS, "")


def lower_strip(c: Column | str) -> Column:
    """Strip white space from both ends and lower-case (Unicode-aware)."""
    return F.lower(strip_ws(c))


def clean_text(c: Column | str) -> Column:
    """Cleaned name text: stripped and lower-cased.

    NULL when the input is NULL, when fewer than two characters remain, or
    when the value contains ``tbc`` anywhere (a to-be-confirmed placeholder).
    """
    v = lower_strip(c)
    return F.when((F.length(v) >= 2) & ~v.contains("tbc"), v)


def join_names(first: Column | str, last: Column | str) -> Column:
    """Both names joined by one space, the non-NULL one alone, or NULL."""
    return F.nullif(F.concat_ws(" ", col_of(first), col_of(last)), F.lit(""))


def normalize_utc_string(c: Column | str) -> Column:
    """API time string as stored downstream: '' becomes NULL, 'T' a space."""
    v = col_of(c)
    return F.when(v != "", F.regexp_replace(v, "T", " "))


# ISO-8601 instants as the booking API writes them: date, 'T' or space, time
# with optional seconds and fraction, and an optional 'Z' or numeric offset.
_ISO_INSTANT = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    "(Z|[+-][0-9]{2}:?[0-9]{2})?\\z"
)


def parse_utc_instant(c: Column | str) -> Column:
    """Read an ISO-8601 string as a UTC instant; NULL when unparsable.

    A value without an explicit zone is read as UTC whatever the session
    time zone is.
    """
    v = col_of(c)
    zoned = F.when(v.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})\\z"), v).otherwise(F.concat(v, F.lit("Z")))
    return F.when(v.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))
