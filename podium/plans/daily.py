"""The daily run: new landing files and biography changes on top of the stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.times import instant
from podium.operators.changes import apply_changes
from podium.operators.clean import clean_strings
from podium.operators.measures import cast_measures
from podium.operators.mergeable import SUMS, person_sums, result_counts
from podium.plans import sql_text as q
from podium.plans.kept_averages import KeptAverages
from podium.plans.medallion import BIO, GOLD_TABLE, RESULTS, ChainReport, run_medallion, silver_frame
from podium.session import run_dir
from podium.sources.history import RowHistory
from podium.sources.landing import read_landing_by_name
from podium.sources.layers import layer_path, read_layer, read_table, write_layer


def landed_rows(lines: DataFrame, table: str, like: DataFrame) -> DataFrame:
    """Rows of the landing files under ``<table>/`` with the columns and types of ``like``.

    Columns meet by name, file by file; see ``read_landing_by_name``.
    """
    return read_landing_by_name(lines.where(F.col("file").startswith(f"{table}/")), like.dtypes)


def add_landed(stored: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """``stored`` and the rows of the landing files under ``<table>/``."""
    return stored.union(landed_rows(lines, table, stored))


def run_daily(
    spark: SparkSession,
    lines: DataFrame,
    changes: DataFrame,
    stored: Callable[[str], DataFrame],
    root: str,
    as_of: datetime | None = None,
) -> ChainReport:
    """Write all layers under ``root`` from the stored tables and the day's input.

    ``stored`` gives a table by name, usually the bronze layer of the day before,
    which must lie under another root.  A run that meets files or changes again
    gives the same averages: silver keeps equal rows once, and a change applied
    twice changes nothing.  The first failing stage raises ``StageFailed``.
    """

    def bronze() -> None:
        write_layer(apply_changes(add_landed(stored(BIO), lines, BIO), changes), root, "bronze", BIO)
        write_layer(add_landed(stored(RESULTS), lines, RESULTS), root, "bronze", RESULTS)

    return run_medallion(spark, None, root, as_of, stages={"bronze": bronze})


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class DailyLayers:
    """Layers under ``root`` that take in one day after the other, days counted from 0.

    Results only grow: a day's rows are added to bronze and, where they are not
    there yet, to silver.  Biographies change, so each day has its own complete
    copy of that much smaller table.  Gold is brought up to date from the new
    results and the changed biographies (``KeptAverages``).  A day that is run
    again replaces what it wrote.  ``buckets`` is that of ``RowHistory``.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 200):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.gold = KeptAverages(spark, f"{self.root}/gold/steps")

    def _day(self, layer: str, table: str, day: int) -> DataFrame:
        return read_layer(self.spark, self.root, layer, f"{table}/day={day}")

    def _results(self, day: int) -> RowHistory:
        like = self._day("bronze", RESULTS, day)
        return RowHistory(self.spark, layer_path(self.root, "silver", RESULTS), like.schema, self.buckets)

    def _silver(self, day: int) -> None:
        self._results(day).add(clean_strings(self._day("bronze", RESULTS, day)), day)
        write_layer(silver_frame(self._day("bronze", BIO, day)), self.root, "silver", f"{BIO}/day={day}")

    def _gold(self, day: int, as_of: datetime | None) -> None:
        bio = cast_measures(self._day("silver", BIO, day)).withColumn("sign", F.lit(1))
        changed = None
        if day:
            before = cast_measures(self._day("silver", BIO, day - 1)).withColumn("sign", F.lit(-1))
            changed = person_sums(bio.union(before)).where(" or ".join(f"{name} != 0" for name in SUMS))
        self.gold.update(day, result_counts(self._results(day).day(day)), person_sums(bio), changed)
        stamp = instant(as_of) if as_of is not None else F.current_timestamp()
        write_layer(self.gold.averages(day).withColumn("timestamp", stamp), self.root, "gold", GOLD_TABLE)

    def _run(self, day: int, bronze: Callable[[], None], as_of: datetime | None) -> ChainReport:
        stages = {"bronze": bronze, "silver": lambda: self._silver(day), "gold": lambda: self._gold(day, as_of)}
        return run_medallion(self.spark, None, self.root, stages=stages)

    def start(self, bio: DataFrame, results: DataFrame, as_of: datetime | None = None) -> ChainReport:
        """Day 0: the layers of the stored tables."""

        def bronze() -> None:
            write_layer(bio, self.root, "bronze", f"{BIO}/day=0")
            write_layer(results, self.root, "bronze", f"{RESULTS}/day=0")

        return self._run(0, bronze, as_of)

    def add_day(self, day: int, lines: DataFrame, changes: DataFrame, as_of: datetime | None = None) -> ChainReport:
        """Take in the landing files and biography changes of ``day``, which follows ``day - 1``.

        The first failing stage raises ``StageFailed``.
        """

        def bronze() -> None:
            bio, results = (self._day("bronze", table, day - 1) for table in (BIO, RESULTS))
            write_layer(apply_changes(add_landed(bio, lines, BIO), changes), self.root, "bronze", f"{BIO}/day={day}")
            write_layer(landed_rows(lines, RESULTS, results), self.root, "bronze", f"{RESULTS}/day={day}")

        return self._run(day, bronze, as_of)


def medallion_daily_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Gold averages of the stored tables, brought up to date with landing lines and biography changes."""
    layers = DailyLayers(spark, run_dir(spark, "medallion_daily_increment"), shuffle_partitions(spark))
    layers.start(*(read_table(spark, folder, table) for table in (BIO, RESULTS)))
    layers.add_day(1, *(read_table(spark, folder, name) for name in ("landing_lines", "bio_changes")))
    return read_layer(spark, layers.root, "gold", GOLD_TABLE)


def result_files_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the daily result files that the stored silver results don't have yet."""
    stored = read_table(spark, folder, RESULTS)
    path = layer_path(run_dir(spark, "result_files_to_silver"), "silver", RESULTS)
    history = RowHistory(spark, path, stored.schema, shuffle_partitions(spark))
    history.add(clean_strings(stored), 0)
    history.add(clean_strings(read_landing_by_name(read_table(spark, folder, "result_files"), stored.dtypes)), 1)
    return history.day(1)


RESULT_FILES_TO_SILVER_SQL = f"""
WITH landed AS ({q.csv_sql('result_files', q.RESULT_COLUMNS, q.RESULT_TYPES)}),
     fresh AS ({q.silver_sql('landed', q.RESULT_COLUMNS)})
SELECT * FROM fresh EXCEPT ({q.silver_sql('athlete_event_results', q.RESULT_COLUMNS)})"""
