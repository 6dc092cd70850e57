"""Parsing of numbers held as text (heights and weights).

Accepted: white space around the text, an optional sign, digits with an
optional point, an optional exponent and an optional trailing ``d``/``D``/
``f``/``F``; also NaN, Inf and Infinity in any case with an optional sign.
Anything else is NULL.  The rule is stated as a regular expression so it does
not depend on the session's ANSI setting or on the cast's own leniency, and the
final conversion is ``try_cast``, which never fails a job on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
_NAN = r"^[+-]?nan$"
_POS_INF = r"^\+?inf(inity)?$"
_NEG_INF = r"^-inf(inity)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _parse(col: Column | str, type_name: str) -> Column:
    text = F.regexp_replace(_col(col), r"^\s+|\s+$", "")
    lower = F.lower(text)
    digits = F.regexp_replace(text, "[dDfF]$", "")
    return (
        F.when(text.rlike(_NUMBER), digits.try_cast(type_name))
        .when(lower.rlike(_NAN), F.lit("NaN").cast(type_name))
        .when(lower.rlike(_POS_INF), F.lit("Infinity").cast(type_name))
        .when(lower.rlike(_NEG_INF), F.lit("-Infinity").cast(type_name))
    )


def parse_double(col: Column | str) -> Column:
    """Text to double by the rule above; NULL when it does not parse."""
    return _parse(col, "double")


def parse_float(col: Column | str) -> Column:
    """Text to the nearest 32-bit float by the rule above; NULL when it does not parse."""
    return _parse(col, "float")


def is_finite(col: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
