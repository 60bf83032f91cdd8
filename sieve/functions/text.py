"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that clerks typed for "not available"; they mean missing.
MISSING_TOKENS = ("n.a", "n.a.")

# Characters removed by strip(): space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``trim``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_sentinel(c, tokens=MISSING_TOKENS) -> Column:
    """True when the stripped text is one of the missing-value tokens (case-sensitive)."""
    return F.coalesce(strip(c).isin(*tokens), F.lit(False))


def null_sentinels(c, tokens=MISSING_TOKENS) -> Column:
    """The value, or NULL when its stripped text is a missing-value token."""
    c = _col(c)
    return F.when(~is_sentinel(c, tokens), c)


def is_digits(c) -> Column:
    """True when every character is numeric (any script); false for ``-1``, ``2.0``, empty and NULL."""
    return F.coalesce(_col(c).rlike(r"^\p{N}+$"), F.lit(False))


def is_json(c) -> Column:
    """True when the whole text is exactly one JSON value; repeated field names are allowed.

    The JSON functions stop reading after the first value. Wrapped as the only
    item of an array, and as the first of two, the text must give one and two
    items: text that goes on, or that closes the array itself, fails one of them.
    They also take single quotes and raw line breaks inside strings, which
    the strict parse of the same array refuses.
    """
    c = _col(c)
    wrapped = F.concat(F.lit("["), c, F.lit("]"))
    alone = F.json_array_length(wrapped) == 1
    first = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    strict = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(alone & first & strict, F.lit(False))
