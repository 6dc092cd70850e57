"""Gold averages brought up to date step by step, without reading old results.

Each step (a day's run, a micro-batch) writes a folder of its own with two
tables: ``counts``, what the step changed in the number of results per athlete,
sport and medal, and ``sums``, the complete sums of all groups after it.  A step
builds on the one before it:

    new sums = old sums + changed results x biographies now
                        + old results x changed biographies

so only counts of athletes with a changed biography are looked up.  A step that
failed or is run again overwrites its own folder and counts nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.averages import AVG_KEYS
from podium.operators.mergeable import averages, merge_sums, pair_sums


class KeptAverages:
    """Averages under ``path``, with steps numbered from 0.

    Every ``merge_every`` steps the counts are written whole, which bounds the
    number of folders that a step reads.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 50):
        self.spark, self.path, self.merge_every = spark, path.rstrip("/"), merge_every

    def _counts(self, step: int) -> DataFrame:
        """Signed counts that add up to those after ``step``."""
        whole = step - step % self.merge_every
        return self.spark.read.parquet(*(f"{self.path}/step={i}/counts" for i in range(whole, step + 1)))

    def sums(self, step: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/step={step}/sums")

    def update(self, step: int, counts: DataFrame, persons: DataFrame, changed: DataFrame | None = None) -> None:
        """Add a step: ``counts`` of new (or, negative, removed) results, ``persons``
        with the present biographies of at least their athletes, and the sums of
        ``changed`` biographies (new ones less old ones)."""
        path = f"{self.path}/step={step}/counts"
        if step and step % self.merge_every == 0:
            together = self._counts(step - 1).unionByName(counts)
            whole = together.groupBy("athlete_id", "sport", "medal").agg(F.sum("n").alias("n")).where("n != 0")
            whole.write.mode("overwrite").parquet(path)
        else:
            counts.write.mode("overwrite").parquet(path)
            # Read back, so that the results behind them aren't read and counted again.
            counts = self.spark.read.schema(counts.schema).parquet(path)
        parts = [pair_sums(counts, persons)]
        if step:
            parts.append(self.sums(step - 1))
            if changed is not None:
                parts.append(pair_sums(self._counts(step - 1), changed))
        merge_sums(*parts).write.mode("overwrite").parquet(f"{self.path}/step={step}/sums")

    def averages(self, step: int) -> DataFrame:
        """Sport, medal, sex, country and the average measures after ``step``."""
        sums = self.sums(step)
        return sums.select(*AVG_KEYS, *averages(sums))

    def compare(self, groups: DataFrame, before: int, after: int) -> DataFrame:
        """``entries`` and averages of ``groups`` after two steps, with suffixes ``_before`` and ``_after``."""
        out = groups.select(*AVG_KEYS)
        for step, suffix in ((before, "_before"), (after, "_after")):
            sums = self.sums(step)
            values = sums.select(
                *(F.col(key).alias(f"_{key}") for key in AVG_KEYS), F.col("pairs").alias("entries"), *averages(sums)
            ).withColumnsRenamed({name: name + suffix for name in ("entries", "avg_height", "avg_weight")})
            same = reduce(lambda a, b: a & b, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in AVG_KEYS))
            out = out.join(values, same, "left").drop(*(f"_{key}" for key in AVG_KEYS))
        values = [name + suffix for name in ("entries", "avg_height", "avg_weight") for suffix in ("_before", "_after")]
        return out.fillna(0, ["entries_before", "entries_after"]).select(*AVG_KEYS, *values)
