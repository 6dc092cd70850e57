"""Averages kept as sums that changes can be added to and taken from.

A plain average can't be brought up to date when rows go or change.  Here a
group keeps its number of pairs and, per measure, a sum in whole units and the
counts of values that have no place in a sum: NaN, infinities, and values too
large for the units.  All of these can be added and subtracted without a trace,
so averages after any series of changes equal those of a full run, and a NaN
that leaves its group leaves the average too.

``result_counts`` and ``person_sums`` reduce both sides of the join to their
athletes; ``pair_sums`` joins them.  Rows to take away have a ``sign`` of -1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import is_finite
from podium.operators.averages import AVG_KEYS
from podium.operators.measures import MEASURES

UNIT = 2.0**44  # units per centimetre or kilogram
LARGE = 1e9  # values from here on are summed as they are
EXACT = "decimal(38,0)"
KINDS = ("units", "values", "large", "larges", "nans", "above", "below")
SUMS = ("pairs", *(f"{measure}_{kind}" for measure in MEASURES for kind in KINDS))


def _kinds(measure: str) -> dict[str, Column]:
    """What one value adds to each sum that is kept of its measure."""
    value = F.col(measure).cast("double")
    near, far = (is_finite(value) & side for side in (F.abs(value) < LARGE, F.abs(value) >= LARGE))
    infinite = F.lit(float("inf"))
    tests = [value.isNotNull(), far, F.isnan(value), value == infinite, value == -infinite]
    values, larges, *others = (F.coalesce(test, F.lit(False)).cast("bigint") for test in tests)
    units = F.when(near, F.round(value * UNIT)).otherwise(0.0).cast(EXACT)
    added = (units, values, F.when(far, value).otherwise(0.0), larges, *others)
    return {f"{measure}_{kind}": amount for kind, amount in zip(KINDS, added, strict=True)}


def _sign(rows: DataFrame) -> Column:
    return F.col("sign") if "sign" in rows.columns else F.lit(1)


def result_counts(results: DataFrame) -> DataFrame:
    """``n`` results per athlete, sport and medal (rows without an athlete never pair)."""
    known = results.where("athlete_id is not null")
    return known.groupBy("athlete_id", "sport", "medal").agg(F.sum(_sign(results).cast("bigint")).alias("n"))


def person_sums(bio: DataFrame) -> DataFrame:
    """Sums over the biographies of each athlete, sex and country; measures are numbers."""
    added = {"pairs": F.lit(1).cast("bigint")}
    for measure in MEASURES:
        added |= _kinds(measure)
    signed = {name: F.sum(value * _sign(bio)) for name, value in added.items()}
    known = bio.where("athlete_id is not null")
    return known.groupBy("athlete_id", "sex", "country_noc").agg(*(_typed(name, total) for name, total in signed.items()))


def _typed(name: str, total: Column) -> Column:
    return total.cast(EXACT if name.endswith("_units") else "double" if name.endswith("_large") else "bigint").alias(name)


def pair_sums(counts: DataFrame, persons: DataFrame) -> DataFrame:
    """Sums over all pairs of a result and a biography of the same athlete, per group."""
    totals = [_typed(name, F.sum(F.col("n") * F.col(name))) for name in SUMS]
    return counts.join(persons, "athlete_id").groupBy(*AVG_KEYS).agg(*totals)


def merge_sums(*parts: DataFrame) -> DataFrame:
    """The sums of ``parts`` added up; groups without pairs are gone."""
    merged = reduce(DataFrame.unionByName, parts).groupBy(*AVG_KEYS).agg(*(_typed(c, F.sum(c)) for c in SUMS))
    # Sums of large values are rounded: without any left the sum is 0 again.
    settled = {f"{m}_large": F.when(F.col(f"{m}_larges") == 0, 0.0).otherwise(F.col(f"{m}_large")) for m in MEASURES}
    return merged.where("pairs != 0").withColumns(settled)


def averages(sums: DataFrame) -> list[Column]:
    """``avg_<measure>`` for every measure, NULL without values."""

    def average(measure: str) -> Column:
        nans, above, below, values = (sums[f"{measure}_{kind}"] for kind in ("nans", "above", "below", "values"))
        total = sums[f"{measure}_units"].cast("double") / UNIT + sums[f"{measure}_large"]
        return (
            F.when((nans > 0) | ((above > 0) & (below > 0)), F.lit(float("nan")))
            .when(above > 0, F.lit(float("inf")))
            .when(below > 0, F.lit(float("-inf")))
            .when(values > 0, total / values)
            .alias(f"avg_{measure}")
        )

    return [average(measure) for measure in MEASURES]
