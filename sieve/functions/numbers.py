"""Numeric expressions: safe casts, text-to-number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a value in Spark; in this library it means missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c, digits: int) -> Column:
    """Round on the scaled binary value, half to even: 0.125 -> 0.12, 1.015 -> 1.01.

    ``round`` rounds half up and ``bround`` works on the decimal text, so both
    differ from the usual array-library rounding that reports are checked
    against; scaling then ``rint`` matches it.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def whole_number(c) -> Column:
    """Trimmed text read as a whole number (optional sign, digits only), else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def strict_double(c) -> Column:
    """Text read as a number, NULL for anything else; a plain cast takes ``12d`` and ``5f`` for numbers."""
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return F.when(_col(c).rlike(number), _col(c).try_cast("double"))


def parse_decimal_comma(c) -> Column:
    """Amounts written with dotted thousands and a decimal comma: ``1.234,5`` -> 1234.5.

    Dots are removed and the comma becomes the decimal point, so ``12.5``
    reads as 125. Anything that is then not a number is NULL.
    """
    t = F.replace(F.replace(strip(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return strict_double(t)


def year_prefix_difference(later, earlier) -> Column:
    """First four characters of ``later`` minus those of ``earlier``, each read as a number.

    Rounded half to even to a whole number; 0 when either prefix is not a number.
    Used for register ages: the sentence year in the record id minus the birth year.
    """
    a = strict_double(F.substring(_col(later), 1, 4))
    b = strict_double(F.substring(_col(earlier), 1, 4))
    return F.coalesce(F.rint(a - b).cast("int"), F.lit(0))
