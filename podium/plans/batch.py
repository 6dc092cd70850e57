"""Batch queries over the source tables of one folder.

Every function takes ``(spark, folder)``: ``folder`` holds the tables as
``<name>.parquet``.  Jobs that write layers put them in a new folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return a read of what
they wrote, so the returned DataFrame starts from a written table, not from a
long lineage.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the tables registered as views under their names; tests compare both.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.payload import encode_rows
from podium.functions.times import instant
from podium.operators.averages import avg_stats
from podium.operators.changes import apply_changes, bio_versions, current_changes
from podium.operators.clean import clean_strings, dedup_rows
from podium.operators.joins import rename_collisions, unmatched
from podium.operators.measures import cast_measures, numeric_rows
from podium.operators.messages import decode_messages, first_deliveries
from podium.operators.quality import malformed_lines, unknown_codes
from podium.plans import sql_text as q
from podium.plans.medallion import (
    BIO,
    GOLD_TABLE,
    RESULTS,
    gold_frame,
    preview_layers,
    run_medallion,
    silver_frame,
    to_bronze,
    to_gold,
    to_silver,
)
from podium.session import run_dir
from podium.sources.layers import read_layer, read_table, write_layer

# Declared bronze schema of the biography CSV files, by position.
BIO_CSV_SCHEMA = [
    ("athlete_id", "bigint"),
    ("name", "string"),
    ("sex", "string"),
    ("born", "string"),
    ("height", "string"),
    ("weight", "string"),
    ("country", "string"),
    ("country_noc", "string"),
    ("special_notes", "string"),
]

# Instant at which biography state is reconstructed by default.
DEFAULT_AS_OF = datetime(2026, 8, 1, tzinfo=UTC)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def _silver(spark: SparkSession, folder: str, table: str, null_literal: str | None = "None") -> DataFrame:
    return silver_frame(read_table(spark, folder, table), null_literal)


# --- landing -> bronze ------------------------------------------------------

def landing_bio_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Biography CSV lines loaded into bronze with header names and inferred types."""
    root = run_dir(spark, "landing_bio_to_bronze")
    to_bronze(_lines(spark, folder), root, tables=(BIO,))
    return read_layer(spark, root, "bronze", BIO)


def landing_results_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Event-result CSV lines loaded into bronze with header names and inferred types."""
    root = run_dir(spark, "landing_results_to_bronze")
    to_bronze(_lines(spark, folder), root, tables=(RESULTS,))
    return read_layer(spark, root, "bronze", RESULTS)


def landing_bio_to_bronze_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Biography CSV lines loaded with the declared schema; bad values NULL."""
    root = run_dir(spark, "landing_bio_to_bronze_typed")
    to_bronze(_lines(spark, folder), root, tables=(BIO,), schemas={BIO: BIO_CSV_SCHEMA})
    return read_layer(spark, root, "bronze", BIO)


def landing_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines whose field count differs from their file's header."""
    return malformed_lines(_lines(spark, folder))


LANDING_MALFORMED_LINES_SQL = """
WITH c AS (
  SELECT file, line_no, line,
         CAST(length(regexp_replace(line, '"[^"]*"', '', 'g'))
              - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS INTEGER) AS n
  FROM landing_lines)
SELECT d.file, d.line_no, d.line, h.n AS expected, d.n AS found
FROM c d JOIN c h ON h.file = d.file AND h.line_no = 0
WHERE d.line_no > 0 AND d.n <> h.n"""


# --- bronze -> silver -> gold ------------------------------------------------

def _silver_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    root = run_dir(spark, f"{table}_to_silver")
    to_silver(spark, root, tables=(table,), source=lambda t: read_table(spark, folder, t))
    return read_layer(spark, root, "silver", table)


def bronze_bio_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Biography table with every text column cleaned and equal rows kept once."""
    return _silver_table(spark, folder, BIO)


def bronze_results_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Event results with every text column cleaned and equal rows kept once."""
    return _silver_table(spark, folder, RESULTS)


BRONZE_BIO_TO_SILVER_SQL = q.silver_sql("athlete_bio", q.BIO_COLUMNS)
BRONZE_RESULTS_TO_SILVER_SQL = q.silver_sql("athlete_event_results", q.RESULT_COLUMNS)


def _gold(spark: SparkSession, folder: str, name: str, null_literal: str | None, as_of: datetime | None) -> DataFrame:
    root = run_dir(spark, name)
    to_silver(spark, root, null_literal=null_literal, source=lambda t: read_table(spark, folder, t))
    to_gold(spark, root, as_of)
    return read_layer(spark, root, "gold", GOLD_TABLE)


def gold_avg_stats(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Average height and weight per sport, medal, sex and country (silver -> gold)."""
    return _gold(spark, folder, "gold_avg_stats", "None", as_of)


def gold_avg_stats_keep_null(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Gold averages where cleaning keeps NULL, so NULL medals form their own group."""
    return _gold(spark, folder, "gold_avg_stats_keep_null", None, as_of)


GOLD_AVG_STATS_SQL = q.gold_sql("None")
GOLD_AVG_STATS_KEEP_NULL_SQL = q.gold_sql(None)


def _landed_sql(table: str, columns: tuple[str, ...], types: dict[str, str]) -> str:
    return q.csv_sql(f"(SELECT * FROM landing_lines WHERE starts_with(file, '{table}/'))", columns, types)


LANDING_BIO_TO_BRONZE_TYPED_SQL = _landed_sql(BIO, tuple(name for name, _ in BIO_CSV_SCHEMA), {"athlete_id": "BIGINT"})
# Landed biographies have no descriptions.
MEDALLION_FROM_LANDING_SQL = q.gold_sql(
    "None",
    f"({_landed_sql(BIO, q.BIO_COLUMNS, {'athlete_id': 'BIGINT'})})",
    f"({_landed_sql(RESULTS, q.RESULT_COLUMNS, q.RESULT_TYPES)})",
)


def medallion_from_landing(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """The whole chain on the landing lines; returns the gold averages."""
    root = run_dir(spark, "medallion_from_landing")
    run_medallion(spark, _lines(spark, folder), root, as_of=as_of)
    return read_layer(spark, root, "gold", GOLD_TABLE)


def layer_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of every table that the chain writes, with sample rows printed."""
    root = run_dir(spark, "layer_preview")
    run_medallion(spark, _lines(spark, folder), root)
    return preview_layers(spark, root)


def silver_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of silver cleaning and dedup per table, observed during the write."""
    root = run_dir(spark, "silver_row_counts")
    counts = to_silver(spark, root, source=lambda t: read_table(spark, folder, t))
    return spark.createDataFrame(
        [(c.table_name, c.rows_in, c.rows_out, c.removed) for c in counts],
        "table_name string, rows_in bigint, rows_out bigint, removed bigint",
    )


SILVER_ROW_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'athlete_bio' AS table_name, (SELECT count(*) FROM athlete_bio) AS rows_in,
         (SELECT count(*) FROM ({q.silver_sql('athlete_bio', q.BIO_COLUMNS)})) AS rows_out
  UNION ALL
  SELECT 'athlete_event_results', (SELECT count(*) FROM athlete_event_results),
         (SELECT count(*) FROM ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)})))
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS removed FROM c"""


def results_without_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Silver results that the gold join drops: NULL id or no biography with that id.

    Cleaning leaves ids as they are, so only the dropped results are made silver.
    """
    ids = silver_frame(read_table(spark, folder, BIO).select("athlete_id"))
    return silver_frame(unmatched(read_table(spark, folder, RESULTS), ids, "athlete_id"))


RESULTS_WITHOUT_BIO_SQL = f"""
WITH b AS ({q.silver_sql('athlete_bio', q.BIO_COLUMNS)}),
     r AS ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)})
SELECT * FROM r WHERE athlete_id IS NULL OR athlete_id NOT IN (SELECT athlete_id FROM b WHERE athlete_id IS NOT NULL)"""


def join_collision_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Silver results joined to silver biographies, the result's country code kept
    as ``event_country_noc``."""
    bio = _silver(spark, folder, BIO).select("athlete_id", "sex", "country_noc", "height", "weight")
    results = _silver(spark, folder, RESULTS).select("athlete_id", "country_noc", "sport", "medal", "result_id")
    renamed = rename_collisions(bio, results, "athlete_id")
    return bio.join(renamed, on="athlete_id", how="inner").select(
        "athlete_id", "sex", "country_noc", "height", "weight", "event_country_noc", "sport", "medal", "result_id"
    )


JOIN_COLLISION_RENAME_SQL = f"""
WITH b AS ({q.silver_sql('athlete_bio', q.BIO_COLUMNS)}),
     r AS ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)})
SELECT b.athlete_id, b.sex, b.country_noc, b.height, b.weight, r.country_noc AS event_country_noc,
       r.sport, r.medal, r.result_id
FROM r JOIN b ON r.athlete_id = b.athlete_id"""


# --- single operators --------------------------------------------------------

def clean_text_keep_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the biographies cleaned, NULL left NULL, no dedup."""
    return clean_strings(read_table(spark, folder, BIO), null_literal=None)


CLEAN_TEXT_KEEP_NULL_SQL = "SELECT " + ", ".join(
    c if c == "athlete_id" else f"{q.clean_sql(c, None)} AS {c}" for c in q.BIO_COLUMNS
) + " FROM athlete_bio"


def dedup_full_rows_results(spark: SparkSession, folder: str) -> DataFrame:
    """Event results with rows equal in every column kept once, no cleaning."""
    return dedup_rows(read_table(spark, folder, RESULTS))


DEDUP_FULL_ROWS_RESULTS_SQL = "SELECT DISTINCT * FROM athlete_event_results"


def measure_filter_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Raw biographies whose height and weight are present and parse as numbers."""
    return numeric_rows(read_table(spark, folder, BIO))


MEASURE_FILTER_BIO_SQL = f"""
SELECT * FROM athlete_bio
WHERE height IS NOT NULL AND weight IS NOT NULL
  AND ({q.parse_sql('height')}) IS NOT NULL AND ({q.parse_sql('weight')}) IS NOT NULL"""


def measure_filter_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Raw biographies whose height and weight parse as finite numbers, with the values."""
    rows = numeric_rows(read_table(spark, folder, BIO), finite_only=True, value_suffix="_value")
    return rows.select("athlete_id", "sex", "country_noc", "height", "weight", "height_value", "weight_value")


MEASURE_FILTER_FINITE_SQL = f"""
SELECT athlete_id, sex, country_noc, height, weight, h AS height_value, w AS weight_value
FROM (SELECT *, {q.parse_sql('height')} AS h, {q.parse_sql('weight')} AS w FROM athlete_bio)
WHERE isfinite(h) AND isfinite(w)"""


def cast_measures_float(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned height and weight text as 32-bit floats; unparsable text NULL."""
    bio = read_table(spark, folder, BIO).select("athlete_id", "height", "weight")
    return cast_measures(clean_strings(bio, columns=["height", "weight"]))


CAST_MEASURES_FLOAT_SQL = f"""
SELECT athlete_id, {q.parse_sql(q.clean_sql('height'), 'FLOAT')} AS height,
       {q.parse_sql(q.clean_sql('weight'), 'FLOAT')} AS weight
FROM athlete_bio"""


def bio_unknown_country(spark: SparkSession, folder: str) -> DataFrame:
    """Biographies whose country code is NULL or not exactly a listed code."""
    bio = read_table(spark, folder, BIO).select("athlete_id", "name", "country_noc")
    return unknown_codes(bio, read_table(spark, folder, "country_codes")).select("athlete_id", "name", "country_noc")


BIO_UNKNOWN_COUNTRY_SQL = """
SELECT athlete_id, name, country_noc FROM athlete_bio
WHERE country_noc IS NULL OR country_noc NOT IN (SELECT noc FROM country_codes WHERE noc IS NOT NULL)"""


def payload_encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Event results as outgoing messages: NULL key, each row as one JSON object."""
    return encode_rows(read_table(spark, folder, RESULTS))


def payload_encode_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold averages as outgoing messages: NULL key, each row as one JSON object."""
    bio = _silver(spark, folder, BIO)
    results = _silver(spark, folder, RESULTS)
    return encode_rows(gold_frame(bio, results))


# --- messages ----------------------------------------------------------------

def payload_decode_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Message payloads decoded as the streaming job does (escapes stripped)."""
    return decode_messages(read_table(spark, folder, "event_messages"), "compat")


def payload_decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Message payloads decoded keeping legal escapes; ``rejected`` when no athlete id."""
    decoded = decode_messages(read_table(spark, folder, "event_messages"), "strict")
    return decoded.withColumn("rejected", F.col("athlete_id").isNull())


def _decoded_json_sql(text: str, keep: tuple[str, ...] = ()) -> str:
    def string_field(name: str) -> str:
        path = f"'$.{name}'"
        return (
            f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN json_type(j, {path}) IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, {path}) AS VARCHAR) END"
        )

    extra = "".join(f", {c}" for c in keep)
    return f"""
SELECT partition, "offset"{extra},
       CASE WHEN json_type(j, '$.athlete_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.athlete_id') AS BIGINT) END AS athlete_id,
       {string_field('sport')} AS sport, {string_field('medal')} AS medal,
       {string_field('timestamp')} AS event_time_text
FROM (SELECT partition, "offset"{extra},
             CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS j
      FROM (SELECT partition, "offset"{extra}, {text} AS t FROM event_messages))"""


PAYLOAD_DECODE_COMPAT_SQL = _decoded_json_sql(q.decode_compat_sql())


def message_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The result topic with re-sent copies removed (first delivery kept)."""
    return first_deliveries(read_table(spark, folder, "event_messages"))


MESSAGE_RESEND_DEDUP_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY timestamp, partition, "offset") AS rn
  FROM event_messages) WHERE rn = 1"""


def _usable_bio(spark: SparkSession, folder: str, finite_only: bool = False) -> DataFrame:
    rows = numeric_rows(read_table(spark, folder, BIO), finite_only=finite_only, value_suffix="_value")
    return rows.select(
        "athlete_id", "sex", "country_noc", F.col("height_value").alias("height"), F.col("weight_value").alias("weight")
    )


def stream_unmatched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages with an athlete id that no usable biography carries."""
    decoded = decode_messages(read_table(spark, folder, "event_messages"), "compat")
    with_id = decoded.where(F.col("athlete_id").isNotNull()).select("partition", "offset", "athlete_id", "sport", "medal")
    return unmatched(with_id, _usable_bio(spark, folder), "athlete_id").select(
        "partition", "offset", "athlete_id", "sport", "medal"
    )


def stream_avg_backfill(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """The streaming averages recomputed in batch over the whole stored topic,
    written in one replace of the output table."""
    decoded = decode_messages(read_table(spark, folder, "event_messages"), "compat")
    stamp = instant(as_of) if as_of is not None else F.current_timestamp()
    averages = avg_stats(decoded, _usable_bio(spark, folder)).withColumn("timestamp", stamp)
    root = run_dir(spark, "stream_avg_backfill")
    write_layer(averages, root, "gold", "stream_avg_stats")
    return read_layer(spark, root, "gold", "stream_avg_stats")


def _stream_avg_sql(bio: str, text: str | None = None, usable: str = "IS NOT NULL") -> str:
    return f"""
WITH m AS ({_decoded_json_sql(text or q.decode_compat_sql())}),
     b AS (SELECT athlete_id, sex, country_noc, {q.parse_sql('height')} AS h, {q.parse_sql('weight')} AS w
           FROM {bio} WHERE height IS NOT NULL AND weight IS NOT NULL)
SELECT m.sport, m.medal, b.sex, b.country_noc, avg(b.h) AS avg_height, avg(b.w) AS avg_weight
FROM m JOIN b ON m.athlete_id = b.athlete_id
WHERE (b.h) {usable} AND (b.w) {usable}
GROUP BY ALL"""


STREAM_AVG_BACKFILL_SQL = _stream_avg_sql("athlete_bio")


# --- biography change feed ---------------------------------------------------

def bio_changes_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current changed values per athlete from the change feed; deleted athletes absent."""
    current = current_changes(read_table(spark, folder, "bio_changes"))
    return current.where(~F.col("deleted")).select("athlete_id", "height", "weight", "sex", "last_changed_at")


_ORDERED_CHANGES = """
  SELECT DISTINCT ON (change_id) * FROM bio_changes{where}"""


def _changes_sql(where: str = "") -> str:
    return f"""
WITH c AS ({_ORDERED_CHANGES.format(where=where)}),
     last_del AS (SELECT athlete_id, max((changed_at, change_id)) AS d FROM c WHERE op = 'delete' GROUP BY athlete_id),
     last_any AS (SELECT athlete_id, max((changed_at, change_id)) AS l, max(changed_at) AS last_changed_at FROM c GROUP BY athlete_id),
     live AS (SELECT c.* FROM c LEFT JOIN last_del USING (athlete_id)
              WHERE op <> 'delete' AND (last_del.d IS NULL OR (c.changed_at, c.change_id) > last_del.d)),
     cur AS (SELECT a.athlete_id, a.last_changed_at, (a.l = d.d) IS TRUE AS deleted,
                    arg_max(h.height, (h.changed_at, h.change_id)) FILTER (WHERE h.height IS NOT NULL) AS height,
                    arg_max(h.weight, (h.changed_at, h.change_id)) FILTER (WHERE h.weight IS NOT NULL) AS weight,
                    arg_max(h.sex, (h.changed_at, h.change_id)) FILTER (WHERE h.sex IS NOT NULL) AS sex
             FROM last_any a LEFT JOIN last_del d USING (athlete_id) LEFT JOIN live h USING (athlete_id)
             GROUP BY a.athlete_id, a.last_changed_at, a.l, d.d)"""


BIO_CHANGES_CURRENT_SQL = _changes_sql() + """
SELECT athlete_id, height, weight, sex, last_changed_at FROM cur WHERE NOT deleted"""


def bio_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The biography table with the change feed upserted, written as a new table."""
    merged = apply_changes(read_table(spark, folder, BIO), read_table(spark, folder, "bio_changes"))
    root = run_dir(spark, "bio_merge_changes")
    write_layer(merged, root, "silver", "athlete_bio_merged")
    return read_layer(spark, root, "silver", "athlete_bio_merged")


def _merge_sql(columns: str, where: str = "") -> str:
    return _changes_sql(where) + f"""
SELECT {columns} FROM (
  SELECT b.athlete_id, b.name, coalesce(cur.sex, b.sex) AS sex, b.born,
         coalesce(cur.height, b.height) AS height, coalesce(cur.weight, b.weight) AS weight,
         b.country, b.country_noc, b.description, b.special_notes
  FROM athlete_bio b LEFT JOIN cur ON b.athlete_id = cur.athlete_id
  WHERE cur.deleted IS NOT TRUE
  UNION ALL
  SELECT cur.athlete_id, NULL, cur.sex, NULL, cur.height, cur.weight, NULL, NULL, NULL, NULL
  FROM cur WHERE NOT cur.deleted AND cur.athlete_id NOT IN (SELECT athlete_id FROM athlete_bio WHERE athlete_id IS NOT NULL))"""


BIO_MERGE_CHANGES_SQL = _merge_sql("*")
# Every message with the biographies as they are after all changes.
STREAM_AVG_LATE_BIO_SQL = _stream_avg_sql(f"({BIO_MERGE_CHANGES_SQL})")


def bio_state_as_of(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Biography measures as they stood at ``as_of``: stored rows plus changes up to then."""
    merged = apply_changes(read_table(spark, folder, BIO), read_table(spark, folder, "bio_changes"), as_of=as_of)
    return merged.select("athlete_id", "sex", "country_noc", "height", "weight")


BIO_STATE_AS_OF_SQL = _merge_sql(
    "athlete_id, sex, country_noc, height, weight", " WHERE changed_at <= TIMESTAMPTZ '2026-08-01 00:00:00+00'"
)


# --- whole chain checks --------------------------------------------------------

def _layer_tables() -> list[tuple[str, str]]:
    return [("bronze", BIO), ("bronze", RESULTS), ("silver", BIO), ("silver", RESULTS), ("gold", GOLD_TABLE)]


def _differing_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between ``a`` and ``b`` (one shuffle)."""
    tagged = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    cols = [F.col(f"`{c}`") for c in a.columns]
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0)


def medallion_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain twice on the same lines into the same root and compare every
    layer of the second run with the first: one row per layer table with both
    row counts and the number of rows that differ (0 when the re-run is clean)."""
    root = run_dir(spark, "medallion_rerun")
    lines = _lines(spark, folder)
    stamp = datetime.now(UTC).replace(microsecond=0)
    run_medallion(spark, lines, root, as_of=stamp)
    first_root = f"{root}/first_run"
    for layer, table in _layer_tables():
        write_layer(read_layer(spark, root, layer, table), first_root, layer, table)
    run_medallion(spark, lines, root, as_of=stamp)
    rows = []
    for layer, table in _layer_tables():
        first = read_layer(spark, first_root, layer, table)
        second = read_layer(spark, root, layer, table)
        rows.append((layer, table, first.count(), second.count(), _differing_rows(first, second).count()))
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows_first bigint, rows_second bigint, differing_rows bigint"
    )


_STRICT_TEXT = """CASE WHEN starts_with(decode(value), '"')
     THEN CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'VARCHAR'
               THEN json_extract_string(decode(value), '$') END
     ELSE decode(value) END"""

PAYLOAD_DECODE_STRICT_SQL = f"""
SELECT *, athlete_id IS NULL AS rejected FROM ({_decoded_json_sql(_STRICT_TEXT)})"""

STREAM_AVG_STRICT_SQL = _stream_avg_sql("athlete_bio", _STRICT_TEXT, "NOT IN ('nan'::DOUBLE, 'inf'::DOUBLE, '-inf'::DOUBLE)")

STREAM_REJECTS_SQL = f"""
SELECT d.partition, d."offset", decode(m.value) AS value
FROM ({_decoded_json_sql(q.decode_compat_sql())}) d
JOIN event_messages m ON m.partition = d.partition AND m."offset" = d."offset"
WHERE d.athlete_id IS NULL"""

STREAM_TOPIC_STORE_SQL = f"""
SELECT athlete_id, sport, medal, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM (SELECT *, CASE
        WHEN regexp_full_match(event_time_text, '\\d{{4}}-\\d\\d-\\d\\d(T\\d\\d:\\d\\d:\\d\\dZ| \\d\\d:\\d\\d:\\d\\d)')
        THEN TRY_CAST(event_time_text[:10] || ' ' || event_time_text[12:19] || '+00' AS TIMESTAMPTZ)
        WHEN regexp_full_match(event_time_text, '-?\\d{{1,12}}')
        THEN to_timestamp(CAST(event_time_text AS BIGINT)) END AS event_time
      FROM ({_decoded_json_sql(q.decode_compat_sql())}) d
      JOIN ({MESSAGE_RESEND_DEDUP_SQL}) f ON f.partition = d.partition AND f."offset" = d."offset")
WHERE athlete_id IS NOT NULL"""

STREAM_UNMATCHED_MESSAGES_SQL = f"""
SELECT partition, "offset", athlete_id, sport, medal FROM ({_decoded_json_sql(q.decode_compat_sql())})
WHERE athlete_id IS NOT NULL AND athlete_id NOT IN (
  SELECT athlete_id FROM athlete_bio
  WHERE athlete_id IS NOT NULL AND ({q.parse_sql('height')}) IS NOT NULL AND ({q.parse_sql('weight')}) IS NOT NULL)"""


STREAM_MEDALS_BY_DAY_SQL = f"""
WITH d AS (
  SELECT d.athlete_id, lower(d.medal) AS medal, CASE
        WHEN regexp_full_match(event_time_text, '\\d{{4}}-\\d\\d-\\d\\d(T\\d\\d:\\d\\d:\\d\\dZ| \\d\\d:\\d\\d:\\d\\d)')
        THEN CAST(TRY_CAST(event_time_text[:10] || ' ' || event_time_text[12:19] AS TIMESTAMP) AS DATE)
        WHEN regexp_full_match(event_time_text, '-?\\d{{1,12}}')
        THEN CAST(to_timestamp(CAST(event_time_text AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) END AS event_date
  FROM ({_decoded_json_sql(q.decode_compat_sql())}) d
  JOIN ({MESSAGE_RESEND_DEDUP_SQL}) f ON f.partition = d.partition AND f."offset" = d."offset"
  WHERE d.athlete_id IS NOT NULL AND lower(d.medal) IN ('gold', 'silver', 'bronze')),
     n AS (SELECT DISTINCT athlete_id, upper(trim(country_noc, ' ')) AS country_noc FROM athlete_bio WHERE country_noc IS NOT NULL)
SELECT d.event_date, n.country_noc, count(*) FILTER (medal = 'gold') AS gold,
       count(*) FILTER (medal = 'silver') AS silver, count(*) FILTER (medal = 'bronze') AS bronze
FROM d LEFT JOIN n ON d.athlete_id = n.athlete_id
GROUP BY ALL"""


STREAM_MESSAGE_BALANCE_SQL = f"""
WITH usable AS (
  SELECT athlete_id FROM athlete_bio
  WHERE athlete_id IS NOT NULL AND ({q.parse_sql('height')}) IS NOT NULL AND ({q.parse_sql('weight')}) IS NOT NULL)
SELECT topic, partition, count(*) AS received,
       count(*) FILTER (athlete_id IN (SELECT athlete_id FROM usable)) AS joined,
       count(*) FILTER (athlete_id NOT IN (SELECT athlete_id FROM usable)) AS unmatched,
       count(*) FILTER (athlete_id IS NULL) AS rejected
FROM ({_decoded_json_sql(q.decode_compat_sql(), keep=("topic",))})
GROUP BY ALL"""


def bio_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every biography row with its validity interval
    (``valid_from``/``valid_to``, NULL for open ends), from the stored table
    and the change feed; the table behind as-of joins of messages."""
    return bio_versions(read_table(spark, folder, BIO), read_table(spark, folder, "bio_changes"))


# Each state as a running scan per athlete: deletes so far split the changes
# into segments, and a field's value is its last non-NULL upsert value in the
# segment so far.
_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM bio_changes),
     seg AS (SELECT *,
                    sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (
                      PARTITION BY athlete_id ORDER BY changed_at, change_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
                    lead(changed_at) OVER (PARTITION BY athlete_id ORDER BY changed_at, change_id) AS valid_to
             FROM ch),
     st AS (SELECT athlete_id, op, changed_at AS valid_from, valid_to,
                   last_value(CASE WHEN op <> 'delete' THEN height END IGNORE NULLS) OVER w AS nh,
                   last_value(CASE WHEN op <> 'delete' THEN weight END IGNORE NULLS) OVER w AS nw,
                   last_value(CASE WHEN op <> 'delete' THEN sex END IGNORE NULLS) OVER w AS ns
            FROM seg
            WINDOW w AS (PARTITION BY athlete_id, s ORDER BY changed_at, change_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     firsts AS (SELECT athlete_id, min(changed_at) AS first_at FROM bio_changes GROUP BY athlete_id)
SELECT b.athlete_id, b.name, b.sex, b.born, b.height, b.weight, b.country, b.country_noc,
       b.description, b.special_notes, NULL AS valid_from, f.first_at AS valid_to
FROM athlete_bio b LEFT JOIN firsts f ON b.athlete_id = f.athlete_id
UNION ALL
SELECT st.athlete_id, b.name, coalesce(st.ns, b.sex), b.born, coalesce(st.nh, b.height), coalesce(st.nw, b.weight),
       b.country, b.country_noc, b.description, b.special_notes, st.valid_from, st.valid_to
FROM st LEFT JOIN athlete_bio b ON st.athlete_id = b.athlete_id
WHERE st.op <> 'delete'"""

BIO_HISTORY_SQL = _HISTORY_SQL

# Averages of messages joined with the biography state valid at each
# message's broker time.
STREAM_AVG_FRESH_BIO_SQL = f"""
WITH m AS ({_decoded_json_sql(q.decode_compat_sql(), keep=("timestamp",))}),
     hist AS ({_HISTORY_SQL}),
     b AS (SELECT athlete_id, sex, country_noc, valid_from, valid_to,
                  {q.parse_sql('height')} AS h, {q.parse_sql('weight')} AS w
           FROM hist WHERE height IS NOT NULL AND weight IS NOT NULL)
SELECT m.sport, m.medal, b.sex, b.country_noc, avg(b.h) AS avg_height, avg(b.w) AS avg_weight
FROM m JOIN b ON m.athlete_id = b.athlete_id
  AND (b.valid_from IS NULL OR b.valid_from <= m.timestamp)
  AND (b.valid_to IS NULL OR m.timestamp < b.valid_to)
WHERE b.h IS NOT NULL AND b.w IS NOT NULL
GROUP BY ALL"""
