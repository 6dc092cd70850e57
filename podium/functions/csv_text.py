"""Field counting for CSV lines held as text.

Commas separate fields except inside double quotes; a doubled quote inside a
quoted field stands for one quote.  Removing every balanced ``"..."`` span
(a doubled quote is just two adjacent spans) leaves only separating commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line (an empty line has one empty field)."""
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, '"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")
