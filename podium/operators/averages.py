"""Average height and weight per sport, medal, sex and country.

Batch form (``avg_stats``) aggregates before it joins.  The result side is
reduced to one row per (athlete, sport, medal) with a row count, and the
biography side to one row per (athlete, sex, country) with sums and counts of
the measures.  Each pair of reduced rows then stands for ``n`` result rows
times the biography rows behind it, and

    avg = sum(n * measure_sum) / sum(n * measure_count)

equals the average over all pairs of the plain join.  A hot athlete (one id
holding a large share of all results) thus collapses to a handful of rows in
the map-side partial aggregate, before any shuffle, and the join sees no skew.

Streaming form (``stream_avg_stats``) is the plain join and ``avg``: the
streaming aggregate keeps the running state per group in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.skew import SALT, salt_join_sides

# Group keys of the averages: sport and medal come from the result, sex and
# country code from the biography.
AVG_KEYS = ("sport", "medal", "sex", "country_noc")


def avg_stats(
    events: DataFrame,
    bio: DataFrame,
    key: str = "athlete_id",
    event_dims: tuple[str, ...] = ("sport", "medal"),
    bio_dims: tuple[str, ...] = ("sex", "country_noc"),
    measures: tuple[str, ...] = ("height", "weight"),
) -> DataFrame:
    """Averages of numeric ``measures`` of ``bio`` per event and bio dims over
    the inner join on ``key`` (NULL keys never match)."""
    counted = (
        events.where(F.col(key).isNotNull()).groupBy(key, *event_dims).agg(F.count(F.lit(1)).alias("_n"))
    )
    sums = []
    for m in measures:
        value = F.col(m).cast("double")
        sums += [F.sum(value).alias(f"_s_{m}"), F.count(value).alias(f"_c_{m}")]
    summed = bio.where(F.col(key).isNotNull()).groupBy(key, *bio_dims).agg(*sums)
    pairs = counted.join(summed, on=key, how="inner")
    averages = []
    for m in measures:
        total = F.sum(F.col("_n") * F.col(f"_s_{m}"))
        weight = F.sum(F.col("_n") * F.col(f"_c_{m}"))
        averages.append(F.when(weight > 0, total / weight).alias(f"avg_{m}"))
    return pairs.groupBy(*event_dims, *bio_dims).agg(*averages)


def stream_avg_stats(
    messages: DataFrame,
    bio: DataFrame,
    key: str = "athlete_id",
    event_dims: tuple[str, ...] = ("sport", "medal"),
    bio_dims: tuple[str, ...] = ("sex", "country_noc"),
    measures: tuple[str, ...] = ("height", "weight"),
    hot: Sequence | None = None,
    salt_buckets: int = 8,
    spread_by: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Running averages for a message stream joined with a static ``bio``.

    The static side is planned again in every micro-batch, so a table that
    changes between batches is seen fresh; groups already in the state are not
    revised.  A streaming micro-batch cannot aggregate before the join and has
    no adaptive skew handling, so known ``hot`` ids (see ``hot_keys``) are
    salted over ``salt_buckets`` join partitions, spread by ``spread_by``.
    Joining each message with a biography version valid at its time is done
    per micro-batch by ``running_asof_averages`` instead.
    """
    stream_side = messages.where(F.col(key).isNotNull())
    static_side = bio.select(key, *bio_dims, *[F.col(m).cast("double").alias(m) for m in measures])
    join_keys = [key]
    if hot:
        stream_side, static_side = salt_join_sides(stream_side, static_side, key, hot, salt_buckets, spread_by)
        join_keys.append(SALT)
    joined = stream_side.join(static_side, on=join_keys, how="inner")
    return joined.groupBy(*event_dims, *bio_dims).agg(*[F.avg(m).alias(f"avg_{m}") for m in measures])
