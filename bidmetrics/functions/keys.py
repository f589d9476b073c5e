"""Row-key codecs.

A log row key is a 32-character request id followed by the event time in decimal epoch
milliseconds. Keys are dirty: junk rows start with U+0002, some suffixes are padded, signed, too large
or not numbers at all. Every function here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the request id at the start of every log row key.
KEY_ID_LENGTH = 32

# Event times at or after 9999-12-31 00:00 UTC cannot be represented as a date and are unusable.
MAX_EVENT_MS = 253402214400000

# The characters U+0000 to U+0020, which the stored reports strip from both ends of a field
# (the same set as Java's String.trim).
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

JUNK_PREFIX = "\x02"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def key_id(key: Column | str = "row_key") -> Column:
    """The request id: the first 32 characters of the key."""
    return F.substr(_col(key), F.lit(1), F.lit(KEY_ID_LENGTH))


def key_suffix(key: Column | str = "row_key") -> Column:
    """Everything after the 32-character id; empty for shorter keys."""
    return F.substr(_col(key), F.lit(KEY_ID_LENGTH + 1))


def _digits_to_ms(text: Column) -> Column:
    # One regex test and one cast per row: the cast appears twice in the tree, and code generation
    # evaluates the common subexpression once.
    value = text.try_cast("bigint")
    return F.when(text.rlike(_DIGITS) & (value < F.lit(MAX_EVENT_MS)), value)


def event_ms(key: Column | str = "row_key", strip: bool = False) -> Column:
    """Event time in epoch milliseconds from a log row key, NULL when the key carries none.

    The suffix must be non-empty ASCII digits that fit a long and lie below ``MAX_EVENT_MS``.
    With ``strip`` the suffix is first stripped of U+0000..U+0020 at both ends, which the daily request
    count allows and the device reports do not.
    """
    suffix = key_suffix(key)
    if strip:
        suffix = strip_control(suffix)
    return _digits_to_ms(suffix)


def _time_text(key: Column | str, strip: bool) -> Column:
    suffix = key_suffix(key)
    return strip_control(suffix) if strip else suffix


def has_event_time(key: Column | str = "row_key", strip: bool = False) -> Column:
    """True when the key carries a usable event time (see ``event_ms``)."""
    text = _time_text(key, strip)
    return text.rlike(_DIGITS) & (text.try_cast("bigint") < F.lit(MAX_EVENT_MS))


def checked_event_ms(key: Column | str = "row_key", strip: bool = False) -> Column:
    """The event time of a key already known to satisfy ``has_event_time``: just the cast.

    Filtering on ``has_event_time`` and then projecting this avoids evaluating the digit test twice
    per row, once in the filter and once in the projection.
    """
    return _time_text(key, strip).try_cast("bigint")


def key_class(key: Column | str = "row_key") -> Column:
    """Shape of a log key: 'junk', 'short', 'timed', 'padded' or 'bad'."""
    k = _col(key)
    return (
        F.when(k.startswith(JUNK_PREFIX), F.lit("junk"))
        .when(F.char_length(k) <= KEY_ID_LENGTH, F.lit("short"))
        .when(event_ms(k).isNotNull(), F.lit("timed"))
        .when(event_ms(k, strip=True).isNotNull(), F.lit("padded"))
        .otherwise(F.lit("bad"))
    )


def parse_long(text: Column | str) -> Column:
    """An optionally signed decimal integer that fits 64 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("bigint"))
