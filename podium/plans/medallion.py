"""The batch chain: landing CSV lines -> bronze -> silver -> gold.

Each stage reads the layer before it and replaces its own layer, so stages can
be re-run and a re-run leaves one copy.  ``run_medallion`` runs them strictly in
order and stops at the first failure, raising ``StageFailed`` so a scheduler
sees the run fail and later stages never work on stale layers.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from podium.functions.times import instant
from podium.operators.averages import avg_stats
from podium.operators.clean import clean_strings, dedup_rows
from podium.operators.measures import cast_measures
from podium.sources.landing import read_csv_files, read_landing_csv
from podium.sources.layers import read_layer, write_layer

log = logging.getLogger(__name__)

# Tables of the chain; landing files of a table live under "<table>/".
BIO = "athlete_bio"
RESULTS = "athlete_event_results"
TABLES = (BIO, RESULTS)
GOLD_TABLE = "avg_stats"


class StageFailed(RuntimeError):
    """A stage of the chain failed; ``stage`` names it."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
        self.cause = cause


@dataclass
class SilverCounts:
    """Rows of one table before and after silver cleaning and dedup."""

    table_name: str
    rows_in: int
    rows_out: int

    @property
    def removed(self) -> int:
        return self.rows_in - self.rows_out


@dataclass
class ChainReport:
    """What a run of the chain did."""

    stages: list[str] = field(default_factory=list)
    silver_counts: list[SilverCounts] = field(default_factory=list)


def to_bronze(
    lines: DataFrame,
    root: str,
    tables: tuple[str, ...] = TABLES,
    schemas: dict[str, list[tuple[str, str]]] | None = None,
) -> list[str]:
    """Load the landing CSV files of each table into ``<root>/bronze/<table>``.

    Types are inferred unless ``schemas`` declares them for a table.
    """
    paths = []
    for table in tables:
        schema = (schemas or {}).get(table)
        df = read_landing_csv(lines, f"{table}/", schema)
        paths.append(write_layer(df, root, "bronze", table))
    return paths


def to_bronze_from_files(
    spark: SparkSession,
    landing_uri: str,
    root: str,
    tables: tuple[str, ...] = TABLES,
    schemas: dict[str, list[tuple[str, str]]] | None = None,
) -> list[str]:
    """Load CSV files ``<landing_uri>/<table>/`` into ``<root>/bronze/<table>``."""
    paths = []
    for table in tables:
        df = read_csv_files(spark, f"{landing_uri.rstrip('/')}/{table}", (schemas or {}).get(table))
        paths.append(write_layer(df, root, "bronze", table))
    return paths


def preview_layers(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """Print up to ``rows`` whole rows of every table under ``root``; returns their columns and types."""
    columns = []
    for layer, table in [*((layer, t) for layer in ("bronze", "silver") for t in TABLES), ("gold", GOLD_TABLE)]:
        df = read_layer(spark, root, layer, table)
        print(f"{layer}.{table}")
        df.show(rows, truncate=False)
        columns += [(layer, table, i, name, kind) for i, (name, kind) in enumerate(df.dtypes, 1)]
    return spark.createDataFrame(
        columns, "layer string, table_name string, position int, column_name string, column_type string"
    )


def silver_frame(bronze: DataFrame, null_literal: str | None = "None") -> DataFrame:
    """Silver form of a table: string columns cleaned, equal rows kept once."""
    return dedup_rows(clean_strings(bronze, null_literal))


def to_silver(
    spark: SparkSession,
    root: str,
    tables: tuple[str, ...] = TABLES,
    null_literal: str | None = "None",
    source: Callable[[str], DataFrame] | None = None,
) -> list[SilverCounts]:
    """Clean and deduplicate each bronze table into ``<root>/silver/<table>``.

    Row counts before and after are observed during the write itself, so the
    quality log costs no extra pass.  ``source`` overrides where a table is read
    from (default: the bronze layer under ``root``).
    """
    counts = []
    for table in tables:
        bronze = source(table) if source else read_layer(spark, root, "bronze", table)
        seen_in, seen_out = Observation(f"{table}_in"), Observation(f"{table}_out")
        before = bronze.observe(seen_in, F.count(F.lit(1)).alias("rows"))
        after = silver_frame(before, null_literal).observe(seen_out, F.count(F.lit(1)).alias("rows"))
        write_layer(after, root, "silver", table)
        c = SilverCounts(table, seen_in.get["rows"], seen_out.get["rows"])
        log.info("silver %s: %d rows in, %d rows out", table, c.rows_in, c.rows_out)
        counts.append(c)
    return counts


def gold_frame(bio: DataFrame, results: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Gold averages from silver tables.

    Height and weight become 32-bit floats (unparsable text is NULL), averaged
    as double.  Sex and country code come from the biography, sport and medal
    from the result (whose own country code is not used).  ``timestamp`` is
    the run time or ``as_of``.
    """
    measures = cast_measures(bio.select("athlete_id", "sex", "country_noc", "height", "weight"))
    events = results.select("athlete_id", "sport", "medal")
    stamp = instant(as_of) if as_of is not None else F.current_timestamp()
    return avg_stats(events, measures).withColumn("timestamp", stamp)


def to_gold(spark: SparkSession, root: str, as_of: datetime | None = None) -> str:
    """Write ``<root>/gold/avg_stats`` from the silver layer."""
    bio = read_layer(spark, root, "silver", BIO)
    results = read_layer(spark, root, "silver", RESULTS)
    return write_layer(gold_frame(bio, results, as_of), root, "gold", GOLD_TABLE)


def run_medallion(
    spark: SparkSession,
    lines: DataFrame | None,
    root: str,
    as_of: datetime | None = None,
    schemas: dict[str, list[tuple[str, str]]] | None = None,
    stages: dict[str, Callable[[], object]] | None = None,
) -> ChainReport:
    """Run landing -> bronze -> silver -> gold in order.

    The first failing stage raises ``StageFailed``; later stages do not run.
    ``stages`` may replace the stage callables (each takes no argument), which
    lets a scheduler or a test swap one stage; ``lines`` may then be ``None``
    when the bronze stage is replaced (for example by CSV files).
    """
    report = ChainReport()
    plan: dict[str, Callable[[], object]] = {
        "bronze": lambda: to_bronze(lines, root, schemas=schemas),
        "silver": lambda: report.silver_counts.extend(to_silver(spark, root)),
        "gold": lambda: to_gold(spark, root, as_of),
    }
    plan.update(stages or {})
    for name in ("bronze", "silver", "gold"):
        try:
            plan[name]()
        except Exception as exc:
            log.error("stage %s failed: %s", name, exc)
            raise StageFailed(name, exc) from exc
        report.stages.append(name)
    return report
