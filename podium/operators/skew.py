"""Hot keys and salting for joins that cannot aggregate first.

``hot_keys`` finds the keys holding at least ``min_share`` of all rows with one
grouped count (partial aggregation merges map-side); at most ``1/min_share``
keys can qualify, so the list that reaches the driver has a proven bound.

``salt_join_sides`` spreads those keys over ``buckets`` join partitions: rows
of a hot key on the large side get a bucket from a stable hash of
``spread_by`` columns (the same bucket on a retry), and the few rows of that key
on the other side are repeated once per bucket.  Other keys keep bucket 0 and
are not repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys of ``df`` holding at least ``min_share`` of its rows (NULL excluded)."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    present = df.where(F.col(key).isNotNull())
    total = present.count()
    if total == 0:
        return []
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") >= F.lit(total * min_share))
    return [r[0] for r in hot.select(key).limit(int(1 / min_share) + 1).collect()]


def salt_join_sides(
    large: DataFrame,
    small: DataFrame,
    key: str,
    keys: Sequence,
    buckets: int,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt`` column; join them on ``[key, "_salt"]``."""
    if not keys or buckets <= 1:
        return large.withColumn(SALT, F.lit(0)), small.withColumn(SALT, F.lit(0))
    is_hot = F.col(key).isin(list(keys))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets)).cast("int")
    salted_large = large.withColumn(SALT, F.when(is_hot, spread).otherwise(F.lit(0)))
    salted_small = small.withColumn(
        SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    )
    return salted_large, salted_small


def ordered_pieces(df: DataFrame, order: Sequence[str], chunks: int | None = None, name: str = "_chunk") -> DataFrame:
    """``df`` range-partitioned on ``order`` with column ``name`` numbering the
    pieces in that order: every row of piece ``i`` sorts before every row of
    piece ``i + 1``.

    Range bounds come from a sample of the rows, so a leading key that holds a
    large share of them spans many pieces; running scans per key can then
    work piece by piece and carry state across piece borders.  Without
    ``chunks`` the session's shuffle partitions are used and adaptive
    execution may merge adjacent small pieces, which keeps the order, so a
    small input (a streaming micro-batch) is not cut into thousands of tiny
    pieces.  Sampled bounds may differ between evaluations: materialize the
    result once (``checkpoint``) before reading it twice.
    """
    ranged = df.repartitionByRange(*order) if chunks is None else df.repartitionByRange(chunks, *order)
    return ranged.withColumn(name, F.spark_partition_id())
