"""Athletes across all editions: their profiles, and results that lost their athlete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.clean import clean_strings, dedup_rows
from podium.operators.joins import missing_keys
from podium.plans import sql_text as q
from podium.plans.medals import MEDALS
from podium.plans.medallion import BIO, RESULTS, to_silver
from podium.session import run_dir
from podium.sources.layers import materialize, read_layer, read_table, write_layer

PERSON = ("athlete_id", "name", "sex", "born", "country_noc")


def _told(text: str) -> Column:
    """``text`` in lower case; NULL where cleaned text says nothing."""
    return F.when(~F.lower(text).isin("none", ""), F.lower(text))


def athlete_records(results: DataFrame) -> DataFrame:
    """Editions, years, sports and medals of every athlete in cleaned ``results``.

    Results are first reduced to what is counted, which spreads an athlete with very
    many of them over all tasks.
    """
    known = results.where("athlete_id is not null")
    year = F.when(F.col("edition").rlike("^[0-9]{4}"), F.left("edition", F.lit(4)).cast("int"))
    entered = known.select("athlete_id", "edition_id", year.alias("year"), _told("sport").alias("sport")).distinct()
    records = entered.groupBy("athlete_id").agg(
        F.count_distinct("edition_id").alias("editions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("sport").alias("sports"),
    )
    won = known.select("athlete_id", "result_id", F.lower("medal").alias("medal")).where(F.col("medal").isin(*MEDALS)).distinct()
    medals = won.groupBy("athlete_id").agg(*(F.count_if(F.col("medal") == medal).alias(medal) for medal in MEDALS))
    return records.join(medals, "athlete_id", "left")


def profiles(bio: DataFrame, results: DataFrame) -> DataFrame:
    """One row per person in ``bio`` with the record of their id; counts are 0 without results."""
    people = clean_strings(bio.select(*PERSON)).where("athlete_id is not null").distinct()
    counted = clean_strings(results.select("athlete_id", "edition_id", "edition", "sport", "result_id", "medal"))
    joined = people.join(athlete_records(counted), "athlete_id", "left")
    return joined.fillna(0, ["editions", "sports", *MEDALS])


def athlete_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Who every athlete is, where they took part and what they won, as a gold table."""
    root = run_dir(spark, "athlete_profiles")
    write_layer(profiles(*(read_table(spark, folder, table) for table in (BIO, RESULTS))), root, "gold", "athlete_profiles")
    return read_layer(spark, root, "gold", "athlete_profiles")


def relink(results: DataFrame, bio: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver ``results`` with lost athletes found again, and the lost rows with ``found_athlete_id``.

    A result is lost if its athlete id is NULL or in no biography.  It is given the id
    of the biographies with its name and country, in any case, if they have only one.
    """
    missing = missing_keys(results, bio, "athlete_id").withColumn("missing", F.lit(True))
    marked = results.join(missing, "athlete_id", "left").select(*results.columns, "missing")
    is_lost = F.col("athlete_id").isNull() | F.col("missing").isNotNull()
    lost, known = (marked.where(side).drop("missing") for side in (is_lost, ~is_lost))
    # Written, as the steps below need them three times and would look through all results each time.
    lost = materialize(lost, "lost-results")
    names = bio.where("athlete_id is not null").select("athlete_id", _told("name").alias("name"), _told("country_noc").alias("noc"))
    people = names.where("name is not null and noc is not null").groupBy("name", "noc").agg(
        F.min("athlete_id").alias("found_athlete_id"), F.max("athlete_id").alias("last")
    )
    # Written for the same reason as missing keys: many lost results may share a name.
    sought = lost.select(F.lower("athlete").alias("name"), F.lower("country_noc").alias("noc")).distinct()
    only = people.where("found_athlete_id = last").drop("last").join(sought, ["name", "noc"], "left_semi")
    same = (F.lower("athlete") == F.col("name")) & (F.lower("country_noc") == F.col("noc"))
    found = lost.join(materialize(only, "found-athletes"), same, "left").select(*results.columns, "found_athlete_id")
    linked = found.withColumn("athlete_id", F.coalesce("found_athlete_id", "athlete_id")).select(*results.columns)
    return dedup_rows(known.union(linked)), found


def results_relink(spark: SparkSession, folder: str) -> DataFrame:
    """Results without a known athlete and the athlete found for them; silver gets the found ids."""
    root = run_dir(spark, "results_relink")
    to_silver(spark, f"{root}/stored", source=lambda table: read_table(spark, folder, table))
    linked, found = relink(*(read_layer(spark, f"{root}/stored", "silver", table) for table in (RESULTS, BIO)))
    write_layer(linked, root, "silver", RESULTS)
    return found


ATHLETE_PROFILES_SQL = f"""
WITH r AS ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)}),
     p AS (SELECT DISTINCT athlete_id, {', '.join(f"{q.clean_sql(c)} AS {c}" for c in PERSON[1:])}
           FROM athlete_bio WHERE athlete_id IS NOT NULL)
SELECT p.*, count(DISTINCT r.edition_id) AS editions,
       min(TRY_CAST(regexp_extract(r.edition, '^[0-9]{{4}}') AS INTEGER)) AS first_year,
       max(TRY_CAST(regexp_extract(r.edition, '^[0-9]{{4}}') AS INTEGER)) AS last_year,
       count(DISTINCT lower(r.sport)) FILTER (lower(r.sport) NOT IN ('none', '')) AS sports,
       {', '.join(f"count(DISTINCT r.result_id) FILTER (lower(r.medal) = '{m}') AS {m}" for m in MEDALS)}
FROM p LEFT JOIN r ON p.athlete_id = r.athlete_id
GROUP BY ALL"""

RESULTS_RELINK_SQL = f"""
WITH b AS (SELECT * FROM ({q.silver_sql('athlete_bio', q.BIO_COLUMNS)}) WHERE athlete_id IS NOT NULL),
     r AS ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)})
SELECT r.*, (SELECT CASE WHEN count(DISTINCT b.athlete_id) = 1 THEN min(b.athlete_id) END FROM b
             WHERE lower(b.name) = lower(r.athlete) AND lower(b.country_noc) = lower(r.country_noc)
               AND lower(b.name) NOT IN ('none', '') AND lower(b.country_noc) NOT IN ('none', '')) AS found_athlete_id
FROM r WHERE r.athlete_id IS NULL OR r.athlete_id NOT IN (SELECT athlete_id FROM b)"""
