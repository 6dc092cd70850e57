"""Corrections of stored results: disqualified entries and medals awarded anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import clean_text
from podium.operators.averages import AVG_KEYS
from podium.operators.measures import cast_measures
from podium.operators.mergeable import person_sums, result_counts
from podium.plans import sql_text as q
from podium.plans.kept_averages import KeptAverages
from podium.plans.medallion import BIO, RESULTS, to_silver
from podium.session import run_dir
from podium.sources.layers import read_layer, read_table, write_layer

ENTRY = ["result_id", "athlete_id"]


def last_corrections(changes: DataFrame) -> DataFrame:
    """The last change of every entry, by time, then ``change_id``; repeated deliveries don't matter."""
    last = F.max(F.struct("changed_at", "change_id", "op", "medal"))
    return changes.groupBy(*ENTRY).agg(last.alias("last")).select(*ENTRY, "last.op", F.col("last.medal").alias("new_medal"))


def correct_results(results: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver ``results`` after the corrections, and the rows that differ.

    Those have a ``sign``: -1 for rows that are gone, 1 for new ones.  An entry is
    all rows with its result and athlete, and gets its new medal in silver form.
    Only corrected entries are compared and deduplicated: rows of different
    entries are never equal.
    """
    last = last_corrections(changes)
    found = results.join(last, ENTRY).select(*results.columns, "op", "new_medal").checkpoint()
    awarded = found.where("op = 'medal'").withColumn("medal", clean_text("new_medal")).select(*results.columns).distinct()
    signed = found.select(*results.columns, F.lit(-1).alias("sign")).union(awarded.withColumn("sign", F.lit(1)))
    changed = signed.groupBy(*results.columns).agg(F.sum("sign").alias("sign")).where("sign != 0")
    return results.join(last, ENTRY, "left_anti").select(*results.columns).union(awarded), changed


def apply_corrections(
    spark: SparkSession, changes: DataFrame, stored: str, root: str, gold: KeptAverages, step: int
) -> DataFrame:
    """Write the corrected silver results under ``root`` and add ``step`` to ``gold``.

    ``stored`` is the root of the silver layer so far.  Returns every group that the
    corrections touch, with its number of entries and averages before and after;
    a group may be touched and still have the same numbers.
    """
    corrected, changed = correct_results(read_layer(spark, stored, "silver", RESULTS), changes)
    write_layer(corrected, root, "silver", RESULTS)
    changed = changed.checkpoint()
    persons = person_sums(cast_measures(read_layer(spark, stored, "silver", BIO)))
    gold.update(step, result_counts(changed), persons)
    touched = changed.select("athlete_id", "sport", "medal").distinct().join(persons, "athlete_id").select(*AVG_KEYS).distinct()
    return gold.compare(touched, step - 1, step)


def start_gold(spark: SparkSession, root: str, gold: KeptAverages) -> None:
    """Step 0 of ``gold``: the averages of the silver layer under ``root``."""
    bio = cast_measures(read_layer(spark, root, "silver", BIO))
    gold.update(0, result_counts(read_layer(spark, root, "silver", RESULTS)), person_sums(bio))


def gold_result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the gold averages that the result corrections touch, before and after."""
    root = run_dir(spark, "gold_result_corrections")
    gold = KeptAverages(spark, f"{root}/gold")
    to_silver(spark, f"{root}/stored", source=lambda table: read_table(spark, folder, table))
    start_gold(spark, f"{root}/stored", gold)
    return apply_corrections(spark, read_table(spark, folder, "result_changes"), f"{root}/stored", f"{root}/corrected", gold, 1)


def _averages_sql(name: str, rows: str) -> str:
    parsed = ", ".join(f"avg(CAST({q.parse_sql(f'b.{m}', 'FLOAT')} AS DOUBLE)) AS avg_{m}" for m in ("height", "weight"))
    return f"""{name} AS (
  SELECT r.sport, r.medal, b.sex, b.country_noc, count(*) AS entries, {parsed}
  FROM {rows} r JOIN b ON r.athlete_id = b.athlete_id GROUP BY ALL)"""


_SAME_GROUP = " AND ".join(f"g.{key} IS NOT DISTINCT FROM {{0}}.{key}" for key in AVG_KEYS)

GOLD_RESULT_CORRECTIONS_SQL = f"""
WITH b AS ({q.silver_sql('athlete_bio', q.BIO_COLUMNS)}),
     c AS (SELECT * FROM result_changes
           QUALIFY row_number() OVER (PARTITION BY result_id, athlete_id ORDER BY changed_at DESC, change_id DESC) = 1),
     corrected AS (
  SELECT r.* REPLACE (CASE WHEN c.op = 'medal' THEN c.medal ELSE r.medal END AS medal)
  FROM athlete_event_results r LEFT JOIN c ON r.result_id = c.result_id AND r.athlete_id = c.athlete_id
  WHERE c.op IS DISTINCT FROM 'delete'),
     r0 AS ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)}),
     r1 AS ({q.silver_sql('corrected', q.RESULT_COLUMNS)}),
     changed AS ((SELECT * FROM r0 EXCEPT SELECT * FROM r1) UNION (SELECT * FROM r1 EXCEPT SELECT * FROM r0)),
     g AS (SELECT DISTINCT r.sport, r.medal, b.sex, b.country_noc FROM changed r JOIN b ON r.athlete_id = b.athlete_id),
     {_averages_sql('s0', 'r0')},
     {_averages_sql('s1', 'r1')}
SELECT g.*, coalesce(s0.entries, 0) AS entries_before, coalesce(s1.entries, 0) AS entries_after,
       s0.avg_height AS avg_height_before, s1.avg_height AS avg_height_after,
       s0.avg_weight AS avg_weight_before, s1.avg_weight AS avg_weight_after
FROM g LEFT JOIN s0 ON {_SAME_GROUP.format('s0')} LEFT JOIN s1 ON {_SAME_GROUP.format('s1')}"""
