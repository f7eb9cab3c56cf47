"""E-mail, phone and consent expressions for guest records and web forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.text import clean_text, col_of, lower_strip, strip_ws

# --- e-mail ---------------------------------------------------------------

# A cleaned guest e-mail is valid if it starts with a local part (dotted runs
# or a quoted string), '@', and two or more dot-separated labels or a bracketed
# IPv4 address.  Possessive repetition ("*+", "++") never goes back, so values of
# any length are matched without recursion.
_ATOM = "[a-z0-9!#$%&'*+/=?^_`{|}~-]+"
# Anything between two quotes, where a backslash takes the next character with it.
_QUOTED = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'
_LABEL = "[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
GUEST_EMAIL_PATTERN = (
    f"^(?:{_ATOM}(?:\\.{_ATOM})*+|{_QUOTED})"
    f"@(?:{_LABEL}(?:\\.{_LABEL})++|\\[(?:{_OCTET}\\.){{3}}{_OCTET}\\])"
)

# Address pattern of the outbound feeds, tested on the raw value: local part
# and host of at least two characters each, '+' tags allowed, ASCII only.
CONTACTABLE_EMAIL_PATTERN = (
    "^[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9_-]@[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9]\\.[a-zA-Z]+\\z"
)

# Placeholder host of e-mails the booking system invents for walk-in guests.
PLACEHOLDER_EMAIL_MARKER = "@guest"


def normalize_email(c: Column | str) -> Column:
    """Lower-case, strip white space, then strip '.', ';', '*' and '#' from both ends, in that order."""
    v = lower_strip(c)
    for ch in (".", ";", "*", "#"):
        v = F.btrim(v, F.lit(ch))
    return v


def email_clean(c: Column | str) -> Column:
    """Cleaned e-mail; NULL for placeholder addresses (case-sensitive marker)."""
    e = col_of(c)
    return F.when(~e.contains(PLACEHOLDER_EMAIL_MARKER), clean_text(e))


def email_domain(c: Column | str) -> Column:
    """Text between the first and second '@' of the lower-cased raw e-mail, else ''."""
    e = col_of(c)
    return F.when(e.contains("@"), F.split_part(F.lower(e), F.lit("@"), F.lit(2))).otherwise(F.lit(""))


def email_tail(c: Column | str, n: int = 3) -> Column:
    """The last ``n`` characters (the whole value when shorter)."""
    return F.right(col_of(c), F.lit(n))


def email_tld(c: Column | str) -> Column:
    """Text after the last '.', or the whole value without one."""
    return F.substring_index(col_of(c), ".", -1)


def email_valid(c: Column | str) -> Column:
    return F.coalesce(col_of(c).rlike(GUEST_EMAIL_PATTERN), F.lit(False))


def contactable_email(c: Column | str) -> Column:
    """True for a non-blank raw e-mail that matches the feeds' address pattern."""
    e = col_of(c)
    return F.coalesce((e != "") & (e != " ") & e.rlike(CONTACTABLE_EMAIL_PATTERN), F.lit(False))


def email_uuid(c: Column | str) -> Column:
    """MD5 of the UTF-8 text as 32 lower-case hex digits laid out 8-4-4-4-12."""
    return F.regexp_replace(F.md5(col_of(c)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


# --- phone ----------------------------------------------------------------

# Characters a national or international phone number may be written with.
PHONE_WRITING_PATTERN = "^[0-9 +()/.-]*\\z"
PHONE_VALID_PATTERN = "^[+]?[0-9]{2,16}\\z"


def phone_raw(c: Column | str) -> Column:
    """The stored phone in double quotes, NULL for NULL."""
    return F.concat(F.lit('"'), col_of(c), F.lit('"'))


def phone_clean(c: Column | str) -> Column:
    """Stripped, lower-cased phone without '+ ( ) / - .'; inner spaces stay.

    NULL when shorter than two characters before or after the deletion.
    """
    v = lower_strip(c)
    deleted = F.translate(v, "+()/-.", "")
    return F.when((F.length(v) >= 2) & (F.length(deleted) >= 2), deleted)


def phone_valid(c: Column | str) -> Column:
    """An optional '+' then 2 to 16 ASCII digits; NULL is not valid."""
    return F.coalesce(col_of(c).rlike(PHONE_VALID_PATTERN), F.lit(False))


def phone_digits(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def us_phone_gate(c: Column | str) -> Column:
    """The phone when it starts with '+1' and has 12 characters, else ''."""
    p = col_of(c)
    return F.when(p.startswith("+1") & (F.length(p) == 12), p).otherwise(F.lit(""))


def stripped(c: Column | str) -> Column:
    return strip_ws(c)


# --- consent --------------------------------------------------------------

# Free-text consent answers read as yes and as no.
CONSENT_YES = ["true", "yes", "1"]
CONSENT_NO = ["false", "no", "0"]


def consent_flag(c: Column | str) -> Column:
    """'1' for a yes answer, '0' for a no answer, NULL otherwise (case and padding ignored)."""
    v = lower_strip(c)
    return F.when(v.isin(CONSENT_YES), F.lit("1")).when(v.isin(CONSENT_NO), F.lit("0"))


def opt_in_text(c: Column | str) -> Column:
    """'True' only for exactly '1', else 'False'."""
    return F.when(F.coalesce(col_of(c) == "1", F.lit(False)), F.lit("True")).otherwise(F.lit("False"))


def membership_flag(arr: Column | str, marker: str) -> Column:
    """1 when some element contains ``marker`` (case-sensitive substring), else 0."""
    hit = F.exists(col_of(arr), lambda x: x.contains(marker))
    return F.coalesce(hit, F.lit(False)).cast("int")
