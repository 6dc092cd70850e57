"""Text cleaning used by the silver layer.

Cleaning keeps only ASCII letters, digits, comma, full stop, single quote and
double quote.  Everything else (white space, hyphens, minus signs, accented
letters, emoji, backslashes) is removed.  It runs as one native
``regexp_replace`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: ASCII letters, digits, comma, full stop,
# single quote, double quote.  Each is listed: Java looks listed characters up in
# one table, and is several times slower with ranges like A-Z.
KEPT_CHARACTERS = f"{ascii_letters}{digits},.'\""

_DROP_PATTERN = f"[^{KEPT_CHARACTERS}]"


def clean_text(col: Column | str, null_literal: str | None = "None") -> Column:
    """Remove every character outside ``KEPT_CHARACTERS``.

    ``null_literal`` replaces NULL before cleaning (the silver layer uses the
    text ``None``); pass ``None`` to keep NULL as NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if null_literal is not None:
        c = F.coalesce(c, F.lit(null_literal))
    return F.regexp_replace(c, _DROP_PATTERN, "")
