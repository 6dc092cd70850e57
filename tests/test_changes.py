"""Change feed reduction and merge against a plain Python model."""

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from podium.operators.changes import apply_changes, current_changes

CHANGES = "change_id bigint, athlete_id bigint, op string, changed_at timestamp, height string, weight string, sex string"
BIO = "athlete_id bigint, name string, sex string, height string, weight string"


def _model_current(changes):
    by_athlete = {}
    for c in {c[0]: c for c in changes}.values():
        by_athlete.setdefault(c[1], []).append(c)
    out = {}
    for aid, cs in by_athlete.items():
        cs.sort(key=lambda c: (c[3], c[0]))
        if cs[-1][2] == "delete":
            out[aid] = None
            continue
        last_del = max((i for i, c in enumerate(cs) if c[2] == "delete"), default=-1)
        later = cs[last_del + 1 :]
        vals = {}
        for j, f in ((4, "height"), (5, "weight"), (6, "sex")):
            vals[f] = next((c[j] for c in reversed(later) if c[j] is not None), None)
        out[aid] = (vals, cs[-1][3])
    return out


def _changes(rng, n):
    base = datetime(2026, 7, 1)
    rows = []
    for cid in range(1, n + 1):
        op = "delete" if rng.random() < 0.2 else "upsert"
        def val():
            return None if op == "delete" or rng.random() < 0.5 else str(rng.randint(150, 200))

        sex = None if op == "delete" else rng.choice([None, "Male", "Female"])
        when = base + timedelta(minutes=rng.randint(0, 20))
        rows.append((cid, rng.randint(1, 6), op, when, val(), val(), sex))
    # Repeated deliveries, and arrival order that does not count.
    rows += rng.sample(rows, k=min(3, len(rows)))
    rng.shuffle(rows)
    return rows


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 30))
def test_current_changes_matches_model(spark, seed, n):
    rows = _changes(random.Random(seed), n)
    got = {r.athlete_id: r for r in current_changes(spark.createDataFrame(rows, CHANGES)).collect()}
    want = _model_current(rows)
    assert set(got) == set(want)
    for aid, w in want.items():
        if w is None:
            assert got[aid].deleted
        else:
            assert not got[aid].deleted
            assert (got[aid].height, got[aid].weight, got[aid].sex) == (w[0]["height"], w[0]["weight"], w[0]["sex"])
            assert got[aid].last_changed_at == w[1]


def test_apply_changes_upserts_deletes_and_adds(spark):
    t = datetime(2026, 7, 1)
    bio = spark.createDataFrame(
        [(1, "A", "Male", "180", "80"), (1, "A", "Male", "180", "80"), (2, "B", "Female", "170", "60"),
         (3, "C", None, None, None), (None, "N", None, "1", "2")],
        BIO,
    )
    changes = spark.createDataFrame(
        [(10, 1, "upsert", t, "181", None, None), (11, 2, "delete", t, None, None, None),
         (12, 4, "upsert", t, "175", "70", "Male"), (13, 3, "delete", t, None, None, None),
         (14, 3, "upsert", t + timedelta(seconds=1), None, "90", None), (14, 3, "upsert", t + timedelta(seconds=1), None, "90", None)],
        CHANGES,
    )
    out = sorted(
        (r.athlete_id or 0, r.name, r.sex, r.height, r.weight) for r in apply_changes(bio, changes).collect()
    )
    assert out == [
        (0, "N", None, "1", "2"),
        (1, "A", "Male", "181", "80"),
        (1, "A", "Male", "181", "80"),
        (3, "C", None, None, "90"),
        (4, None, "Male", "175", "70"),
    ]
    again = apply_changes(apply_changes(bio, changes), changes)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, apply_changes(bio, changes).collect()), key=str)


def test_as_of_ignores_later_changes(spark):
    t = datetime(2026, 7, 1)
    bio = spark.createDataFrame([(1, "A", "Male", "180", "80")], BIO)
    changes = spark.createDataFrame([(1, 1, "delete", t + timedelta(days=60), None, None, None)], CHANGES)
    assert apply_changes(bio, changes, as_of=datetime(2026, 8, 1)).count() == 1
    assert apply_changes(bio, changes).count() == 0


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_versions_agree_with_merge_at_every_instant(spark, sf):
    from podium.operators.changes import as_of_condition, bio_versions
    from podium.sources.layers import read_table

    bio = read_table(spark, sf, "athlete_bio")
    changes = read_table(spark, sf, "bio_changes")
    versions = bio_versions(bio, changes).cache()
    cols = ["athlete_id", "sex", "country_noc", "height", "weight", "name"]
    current = versions.where("valid_to IS NULL").select(*cols)
    assert sorted(map(_key, current.collect())) == sorted(map(_key, apply_changes(bio, changes).select(*cols).collect()))
    for instant in ("2026-07-10 00:00:00", "2026-07-30 12:00:00", "2026-08-05 06:30:00"):
        at = versions.withColumn("event_time", F.lit(instant).cast("timestamp")).where(as_of_condition()).select(*cols)
        merged = apply_changes(bio, changes, as_of=instant).select(*cols)
        assert sorted(map(_key, at.collect())) == sorted(map(_key, merged.collect())), instant


def _model_versions(bio_rows, change_rows):
    """Stored rows and every state after each upsert, as plain tuples
    (athlete_id, name, sex, height, weight, valid_from, valid_to)."""
    by_athlete = {}
    for c in {c[0]: c for c in change_rows}.values():
        by_athlete.setdefault(c[1], []).append(c)
    for cs in by_athlete.values():
        cs.sort(key=lambda c: (c[3], c[0]))
    stored = {}
    for r in bio_rows:
        stored.setdefault(r[0], []).append(r)
    out = []
    for r in bio_rows:
        cs = by_athlete.get(r[0]) if r[0] is not None else None
        out.append((*r, None, cs[0][3] if cs else None))
    for aid, cs in by_athlete.items():
        for i, c in enumerate(cs):
            if c[2] == "delete":
                continue
            last_del = max((j for j in range(i + 1) if cs[j][2] == "delete"), default=-1)
            since = [x for x in cs[last_del + 1 : i + 1] if x[2] != "delete"]
            new = {f: next((x[j] for x in reversed(since) if x[j] is not None), None)
                   for j, f in ((4, "height"), (5, "weight"), (6, "sex"))}
            valid_to = cs[i + 1][3] if i + 1 < len(cs) else None
            for r in stored.get(aid, [(aid, None, None, None, None)]):
                out.append((aid, r[1], new["sex"] or r[2], new["height"] or r[3], new["weight"] or r[4], c[3], valid_to))
    return out


def _hot_changes(rng, n):
    """A change feed where athlete 1 holds about half of all changes; some
    changes share a time, so the change id decides their order."""
    base = datetime(2026, 7, 1)
    rows = []
    for cid in range(1, n + 1):
        op = "delete" if rng.random() < 0.1 else "upsert"

        def val():
            return None if op == "delete" or rng.random() < 0.6 else str(rng.randint(150, 200))

        sex = None if op == "delete" else rng.choice([None, None, "Male", "Female"])
        athlete = 1 if rng.random() < 0.5 else rng.randint(2, 9)
        rows.append((cid, athlete, op, base + timedelta(minutes=rng.randint(0, n // 2)), val(), val(), sex))
    rows += rng.sample(rows, k=min(5, len(rows)))
    rng.shuffle(rows)
    return rows


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 80), st.sampled_from([None, 1, 3, 7]))
def test_versions_match_model_with_hot_athlete(spark, seed, n, chunks):
    from podium.operators.changes import bio_versions

    rng = random.Random(seed)
    # Athlete 2 has two stored rows, 20 has no changes, one row has no id.
    bio_rows = [(1, "A", "Male", "180", "80"), (2, "B", None, "170", None), (2, "B2", "Female", None, "60"),
                (20, "T", "Male", "190", "90"), (None, "N", None, None, None)]
    rows = _hot_changes(rng, n)
    got = bio_versions(spark.createDataFrame(bio_rows, BIO), spark.createDataFrame(rows, CHANGES), chunks=chunks)
    cols = ["athlete_id", "name", "sex", "height", "weight", "valid_from", "valid_to"]
    assert sorted(map(_key, got.select(*cols).collect())) == sorted(map(_key, _model_versions(bio_rows, rows)))
