"""Biography change feed: current values per athlete and merging into the table.

A change feed row says an athlete was upserted (fields that are non-NULL are
new values) or deleted.  Changes of an athlete are ordered by ``changed_at``,
then ``change_id``; arrival order does not count, so late rows are placed
correctly.  Rows repeated with the same ``change_id`` are identical and the
reduction below uses only maxima, so repeats need no separate dedup pass.

Everything is one grouped aggregate per athlete: for each field the latest
non-NULL value with its position; it counts only when it lies after the
athlete's last delete.  Aggregates merge map-side, so an athlete with a very
long history never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.times import instant
from podium.operators.skew import ordered_pieces

CHANGED_FIELDS = ("height", "weight", "sex")


def _position() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def current_changes(
    changes: DataFrame,
    as_of: datetime | str | Column | None = None,
    fields: tuple[str, ...] = CHANGED_FIELDS,
) -> DataFrame:
    """One row per athlete with changes: ``deleted`` (last change is a delete),
    the current value of each field (NULL if no change after the last delete
    sets it) and ``last_changed_at``.

    ``as_of`` keeps only changes with ``changed_at`` at or before that instant.
    """
    if as_of is not None:
        bound = instant(as_of)
        changes = changes.where(F.col("changed_at") <= bound)
    pos = _position()
    is_delete = F.col("op") == "delete"
    aggs = [
        F.max(pos).alias("_last"),
        F.max(F.when(is_delete, pos)).alias("_last_delete"),
    ]
    for f in fields:
        latest = F.when(F.col(f).isNotNull() & ~is_delete, F.struct(pos.alias("p"), F.col(f).alias("v")))
        aggs.append(F.max(latest).alias(f"_{f}"))
    reduced = changes.groupBy("athlete_id").agg(*aggs)
    no_delete = F.col("_last_delete").isNull()
    return reduced.select(
        "athlete_id",
        F.coalesce(F.col("_last") == F.col("_last_delete"), F.lit(False)).alias("deleted"),
        *[F.when(no_delete | (F.col(f"_{f}.p") > F.col("_last_delete")), F.col(f"_{f}.v")).alias(f) for f in fields],
        F.col("_last.changed_at").alias("last_changed_at"),
    )


def apply_changes(
    bio: DataFrame,
    changes: DataFrame,
    as_of: datetime | str | Column | None = None,
    fields: tuple[str, ...] = CHANGED_FIELDS,
) -> DataFrame:
    """The biography table with the change feed merged in.

    Athletes whose last change is a delete lose all their rows; other changed
    athletes get the current value of each changed field in every row (fields
    without a current value keep the stored one); athletes with changes but no
    row get a new row with only those fields.  Rows of unchanged athletes and
    rows with a NULL id pass through.  Applying the same changes again gives
    the same table.

    The stored rows take their changes in a left join, and athletes new to
    the table come from an anti join against the stored ids.  A full outer
    join would say the same in one step, but adaptive execution cannot split
    a skewed key of a full outer join, and its sort-merge form holds all rows
    of one key in memory: an athlete with a large share of the stored rows
    would gather in one task.  The left join can be split, and the id list
    of the anti join is reduced map-side first.
    """
    current = current_changes(changes, as_of, fields).select(
        "athlete_id", F.col("deleted").alias("_deleted"), *[F.col(f).alias(f"_new_{f}") for f in fields]
    )
    stored_ids = bio.select("athlete_id").where(F.col("athlete_id").isNotNull()).distinct()
    added = current.join(stored_ids, on="athlete_id", how="left_anti")
    merged = bio.join(current, on="athlete_id", how="left").unionByName(added, allowMissingColumns=True)
    keep = F.col("_deleted").isNull() | ~F.col("_deleted")
    out_cols = []
    for c in bio.columns:
        if c in fields:
            out_cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return merged.where(keep).select(*out_cols)


def _change_states(changes: DataFrame, fields: tuple[str, ...], chunks: int | None) -> DataFrame:
    """The state after every upsert: (athlete_id, valid_from, valid_to, fields).

    A state's value of a field is the latest non-NULL value of that field
    among the athlete's upserts since its last delete, in (``changed_at``,
    ``change_id``) order; it is valid until the athlete's next change.

    This is a running scan per athlete, done in two levels so that no athlete
    is scanned in one task.  The changes are range-partitioned on
    (``athlete_id``, ``changed_at``, ``change_id``) into ``chunks`` ordered
    chunks; range bounds come from a sample, so an athlete holding a large
    share of the feed spans many chunks.  Window frames scan each
    (athlete, chunk) piece.  Each piece is then summarised in one row (has it
    a delete, the values at its end, its first time) and a window over the
    summaries, at most ``chunks`` rows per athlete, carries values, and the
    next change time, across chunk borders.

    Range bounds come from sampling shuffled rows, which may differ between
    two evaluations, so the pieces are written once to the session's
    checkpoint folder (this also cuts the lineage); the rows and their
    summaries are both read from that one copy.
    """
    is_delete = F.col("op") == "delete"
    pos = ("changed_at", "change_id")
    ordered = ordered_pieces(changes, ["athlete_id", *pos], chunks)

    piece = Window.partitionBy("athlete_id", "_chunk").orderBy(*pos)
    staged = ordered.withColumns(
        {
            "_dels": F.sum(is_delete.cast("int")).over(piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_next_at": F.lead("changed_at").over(piece),
        }
    )
    # Within a piece, values since the last delete seen so far in that piece.
    segment = Window.partitionBy("athlete_id", "_chunk", "_dels").orderBy(*pos).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.select(
        "athlete_id",
        "_chunk",
        "_dels",
        "_next_at",
        is_delete.alias("_deleted"),
        F.struct(*pos).alias("_pos"),
        *[F.last(F.when(~is_delete, F.col(f)), ignorenulls=True).over(segment).alias(f"_loc_{f}") for f in fields],
    ).checkpoint()

    # One row per piece: the values at its end, whether it holds a delete.
    summaries = local.groupBy("athlete_id", "_chunk").agg(
        F.max(F.col("_deleted").cast("int")).alias("_has_del"),
        F.min("_pos.changed_at").alias("_first_at"),
        F.max(F.struct(F.col("_pos"), *[F.col(f"_loc_{f}") for f in fields])).alias("_end"),
    )
    by_chunk = Window.partitionBy("athlete_id").orderBy("_chunk")
    summaries = summaries.withColumn(
        "_cseg", F.sum("_has_del").over(by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Pieces from the last piece with a delete on share a segment: the carry
    # into the next piece is the latest value any of them ends with.
    since_delete = Window.partitionBy("athlete_id", "_cseg").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = summaries.select(
        "athlete_id",
        "_chunk",
        F.lead("_first_at").over(by_chunk).alias("_next_chunk_at"),
        *[F.last(F.col(f"_end._loc_{f}"), ignorenulls=True).over(since_delete).alias(f"_run_{f}") for f in fields],
    )
    carries = runs.select(
        "athlete_id",
        "_chunk",
        "_next_chunk_at",
        *[F.lag(f"_run_{f}").over(by_chunk).alias(f"_carry_{f}") for f in fields],
    )

    states = local.where(~F.col("_deleted")).join(carries, on=["athlete_id", "_chunk"], how="inner")
    no_local_delete = F.col("_dels") == 0
    return states.select(
        "athlete_id",
        F.col("_pos.changed_at").alias("valid_from"),
        F.coalesce(F.col("_next_at"), F.col("_next_chunk_at")).alias("valid_to"),
        *[
            F.coalesce(F.col(f"_loc_{f}"), F.when(no_local_delete, F.col(f"_carry_{f}"))).alias(f"_new_{f}")
            for f in fields
        ],
    )


def bio_versions(
    bio: DataFrame,
    changes: DataFrame,
    fields: tuple[str, ...] = CHANGED_FIELDS,
    chunks: int | None = None,
) -> DataFrame:
    """Every state a biography row went through, with its validity interval.

    One row per stored row and state: the stored values valid until the
    athlete's first change (``valid_from`` NULL), then after each change the
    values that ``apply_changes`` would give with that change as the last one
    (``valid_to`` is the next change's time, NULL for the current state).
    States after a delete are left out.  Athletes with changes but no stored
    row get versions with only the changed fields.  Rows with a NULL id or no
    changes have one open-ended version.

    Repeated deliveries are dropped first (the running scan counts rows).
    ``chunks`` is the number of ordered pieces the change feed is scanned in
    (default: the session's shuffle partitions, merged when small; see
    ``ordered_pieces``).
    """
    distinct = changes.dropDuplicates(["change_id"])
    states = _change_states(distinct, fields, chunks)
    # A minimum is unchanged by repeated deliveries: no dedup needed here.
    first_change = changes.groupBy("athlete_id").agg(F.min("changed_at").alias("_first"))

    before = bio.join(first_change, on="athlete_id", how="left").select(
        *[F.col(c) for c in bio.columns], F.lit(None).cast("timestamp").alias("valid_from"), F.col("_first").alias("valid_to")
    )
    changed = states.join(bio, on="athlete_id", how="left")
    after = changed.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
            for c in bio.columns
        ],
        "valid_from",
        "valid_to",
    )
    return before.unionByName(after)


def as_of_condition(time_col: str = "event_time", valid_from: str = "valid_from", valid_to: str = "valid_to"):
    """Join condition picking the version valid at ``time_col``."""
    t = F.col(time_col)
    return (F.col(valid_from).isNull() | (F.col(valid_from) <= t)) & (F.col(valid_to).isNull() | (t < F.col(valid_to)))
