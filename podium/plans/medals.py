"""Medal table of every edition: each country's medals and its place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.clean import clean_strings
from podium.plans.sql_text import clean_sql
from podium.sources.layers import read_table

MEDALS = ("gold", "silver", "bronze")


def medal_table(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze medals per edition and country, with the country's place.

    The members of a team share a ``result_id``, so their rows are one medal, as
    are repeated rows.  A missing country counts as ``NONE``.  Countries with
    equal medals share a place.
    """
    cleaned = clean_strings(results.select("edition_id", "edition", "country_noc", "result_id", "medal"))
    won = (
        cleaned.withColumns({"country_noc": F.upper("country_noc"), "medal": F.lower("medal")})
        .where(F.col("medal").isin(*MEDALS))
        .distinct()
    )
    counts = won.groupBy("edition_id", "edition", "country_noc").agg(
        *(F.count_if(F.col("medal") == medal).alias(medal) for medal in MEDALS), F.count("*").alias("total")
    )
    # One row per country and edition is left here, so a window holds few rows.
    best_first = Window.partitionBy("edition_id", "edition").orderBy(*(F.desc(medal) for medal in MEDALS))
    return counts.withColumn("place", F.rank().over(best_first))


def gold_medal_table(spark: SparkSession, folder: str) -> DataFrame:
    """The medal table of all event results."""
    return medal_table(read_table(spark, folder, "athlete_event_results"))


GOLD_MEDAL_TABLE_SQL = f"""
WITH won AS (
  SELECT DISTINCT edition_id, {clean_sql('edition')} AS edition, upper({clean_sql('country_noc')}) AS country_noc,
         result_id, lower({clean_sql('medal')}) AS medal
  FROM athlete_event_results),
     counts AS (
  SELECT edition_id, edition, country_noc, count(*) FILTER (medal = 'gold') AS gold,
         count(*) FILTER (medal = 'silver') AS silver, count(*) FILTER (medal = 'bronze') AS bronze, count(*) AS total
  FROM won WHERE medal IN ('gold', 'silver', 'bronze') GROUP BY ALL)
SELECT *, 1 + (SELECT count(*) FROM counts b
               WHERE b.edition_id = a.edition_id AND b.edition = a.edition
                 AND (b.gold > a.gold OR (b.gold = a.gold AND (b.silver > a.silver
                      OR (b.silver = a.silver AND b.bronze > a.bronze))))) AS place
FROM counts a"""
