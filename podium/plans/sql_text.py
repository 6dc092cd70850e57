"""SQL fragments (DuckDB dialect) stating the cleaning and parsing rules.

They build the reference SQL of the batch queries, used by the tests to check
the DataFrame jobs against an independent engine over the same tables.
"""

from __future__ import annotations


def clean_sql(column: str, null_literal: str | None = "None") -> str:
    """Text cleaning: keep ASCII letters, digits, comma, full stop, quotes."""
    source = f"coalesce({column}, '{null_literal}')" if null_literal is not None else column
    return f"""regexp_replace({source}, '[^A-Za-z0-9,.''"]', '', 'g')"""


def parse_sql(column: str, type_name: str = "DOUBLE") -> str:
    """Number parsing: trimmed sign/digits/point/exponent/d-f suffix, or NaN/Inf."""
    s = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$') "
        f"THEN TRY_CAST(regexp_replace({s}, '[dDfF]$', '') AS {type_name}) "
        f"WHEN regexp_matches(lower({s}), '^[+-]?nan$') THEN CAST('nan' AS {type_name}) "
        f"WHEN regexp_matches(lower({s}), '^\\+?inf(inity)?$') THEN CAST('inf' AS {type_name}) "
        f"WHEN regexp_matches(lower({s}), '^-inf(inity)?$') THEN CAST('-inf' AS {type_name}) END"
    )


BIO_COLUMNS = (
    "athlete_id", "name", "sex", "born", "height", "weight",
    "country", "country_noc", "description", "special_notes",
)
RESULT_COLUMNS = (
    "edition", "edition_id", "country_noc", "sport", "event", "result_id",
    "athlete", "athlete_id", "pos", "medal", "is_team_sport",
)
RESULT_TEXT = ("edition", "country_noc", "sport", "event", "athlete", "pos", "medal")


def silver_sql(table: str, columns: tuple[str, ...], null_literal: str | None = "None") -> str:
    """SELECT DISTINCT of a table with its text columns cleaned."""
    numeric = {"athlete_id", "edition_id", "result_id", "is_team_sport"}
    exprs = ", ".join(c if c in numeric else f"{clean_sql(c, null_literal)} AS {c}" for c in columns)
    return f"SELECT DISTINCT {exprs} FROM {table}"


RESULT_TYPES = {"edition_id": "BIGINT", "result_id": "BIGINT", "athlete_id": "BIGINT", "is_team_sport": "BOOLEAN"}


def csv_sql(lines: str, columns: tuple[str, ...], types: dict[str, str]) -> str:
    """Rows of CSV lines (``file``, ``line_no``, ``line``), columns found by each file's header.

    Fields are cut by a pattern: a quoted field with doubled quotes, or a plain one.
    """
    fields = ", ".join(f"TRY_CAST(f[list_position(h, '{c}')] AS {types.get(c, 'VARCHAR')}) AS {c}" for c in columns)
    return f"""
SELECT {fields}
FROM (SELECT h, list_transform(f, lambda x: nullif(
               CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
      FROM (SELECT d.f, h.f AS h
            FROM (SELECT *, regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)', 1) AS f FROM {lines}) d
            JOIN (SELECT *, regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)', 1) AS f FROM {lines}) h
              ON d.file = h.file AND h.line_no = 0
            WHERE d.line_no > 0))"""


def gold_sql(null_literal: str | None = "None", bio: str = "athlete_bio", results: str = "athlete_event_results") -> str:
    """Gold averages over the silver forms of both tables."""
    return f"""
WITH b AS ({silver_sql(bio, BIO_COLUMNS, null_literal)}),
     r AS ({silver_sql(results, RESULT_COLUMNS, null_literal)})
SELECT r.sport, r.medal, b.sex, b.country_noc,
       avg(CAST({parse_sql('b.height', 'FLOAT')} AS DOUBLE)) AS avg_height,
       avg(CAST({parse_sql('b.weight', 'FLOAT')} AS DOUBLE)) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id
GROUP BY ALL"""


def decode_compat_sql(value: str = "value") -> str:
    """Text after the compatible unwrapping: backslashes and outer quotes removed."""
    return f"""regexp_replace(replace(decode({value}), '\\', ''), '^"|"$', '', 'g')"""
