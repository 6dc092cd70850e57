"""Height and weight held as text: filtering and casting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import is_finite, parse_double, parse_float

MEASURES = ("height", "weight")


def numeric_rows(
    df: DataFrame,
    columns: tuple[str, ...] = MEASURES,
    finite_only: bool = False,
    value_suffix: str | None = None,
) -> DataFrame:
    """Rows whose ``columns`` are all present and all parse as double.

    With ``finite_only`` NaN and infinity are excluded too.  The text columns
    are kept as they are; with ``value_suffix`` the parsed doubles are added as
    ``<column><suffix>``.
    """
    cond = F.lit(True)
    for c in columns:
        parsed = parse_double(F.col(c))
        cond = cond & F.col(c).isNotNull() & (is_finite(parsed) if finite_only else parsed.isNotNull())
    out = df.where(cond)
    if value_suffix is not None:
        out = out.withColumns({f"{c}{value_suffix}": parse_double(F.col(c)) for c in columns})
    return out


def cast_measures(df: DataFrame, columns: tuple[str, ...] = MEASURES, type_name: str = "float") -> DataFrame:
    """Replace ``columns`` by their parsed value (``float`` rounds to 32 bits).

    Text that does not parse becomes NULL; the job never fails on it.
    """
    parse = parse_float if type_name == "float" else parse_double
    return df.withColumns({c: parse(F.col(c)) for c in columns})
