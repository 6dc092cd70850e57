"""Streaming enrichment: micro-batch splits, restart, retried batches, sinks."""

import math
import uuid

import pytest
from pyspark.sql import functions as F
from podium.sources.layers import read_table
from podium.plans import batch


@pytest.fixture()
def scratch(spark):
    from podium.session import run_dir

    return run_dir(spark, f"test-{uuid.uuid4().hex[:8]}")


def _stage(spark, sf, topic_dir, parts):
    messages = read_table(spark, sf, "event_messages")
    messages.repartitionByRange(parts, "partition", "offset").write.mode("append").parquet(topic_dir)


class FailOnce:
    """A sink that raises after its first write of a given batch (made-up fault)."""

    def __init__(self, inner, batch_id):
        self.inner, self.batch_id, self.failed = inner, batch_id, False

    def write(self, batch_df, batch_id):
        self.inner.write(batch_df, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("sink failed after writing (made up for the test)")


def test_hot_keys_and_salting_keep_results(spark):
    from podium.operators.skew import hot_keys, salt_join_sides

    rows = [(7, p, o) for p in range(3) for o in range(30)] + [(1, 0, 100), (2, 0, 101), (None, 0, 102)]
    big = spark.createDataFrame(rows, "athlete_id bigint, partition int, offset bigint")
    assert hot_keys(big, "athlete_id", 0.5) == [7]
    small = spark.createDataFrame([(7, "x"), (1, "y"), (3, "z")], "athlete_id bigint, v string")
    a, b = salt_join_sides(big, small, "athlete_id", [7], 4, ["partition", "offset"])
    assert b.where("athlete_id = 7").count() == 4 and b.where("athlete_id = 1").count() == 1
    joined = a.join(b, ["athlete_id", "_salt"]).groupBy("athlete_id").count().collect()
    assert sorted(map(tuple, joined)) == [(1, 1), (7, 90)]
    assert a.where("athlete_id = 7").select("_salt").distinct().count() > 1


def test_fresh_bio_stream_matches_per_message_replay(spark, data_dir):
    """Each message must see the biography as it stood at its broker time:
    checked against a plain Python replay of the change feed per message."""
    import math
    from collections import defaultdict

    from podium.functions.numbers import parse_double
    from podium.operators.messages import decode_messages
    from podium.streaming.jobs import stream_avg_fresh_bio

    folder = f"{data_dir}/sf0.001"
    bio = [r.asDict() for r in read_table(spark, folder, "athlete_bio").collect()]
    changes = sorted({r.change_id: r for r in read_table(spark, folder, "bio_changes").collect()}.values(),
                     key=lambda c: (c.changed_at, c.change_id))
    msgs = decode_messages(read_table(spark, folder, "event_messages"), keep=("timestamp",)).collect()
    parse = {}

    def num(text):
        if text not in parse:
            parse[text] = spark.range(1).select(parse_double(F.lit(text)).alias("v")).first().v if text else None
        return parse[text]

    def rows_at(aid, t):
        seen = [c for c in changes if c.athlete_id == aid and c.changed_at <= t]
        stored = [dict(r) for r in bio if r["athlete_id"] == aid]
        if not seen:
            return stored
        if seen[-1].op == "delete":
            return []
        last_del = max((i for i, c in enumerate(seen) if c.op == "delete"), default=-1)
        later = seen[last_del + 1:]
        new = {f: next((getattr(c, f) for c in reversed(later) if getattr(c, f) is not None), None)
               for f in ("height", "weight", "sex")}
        base = stored or [{"athlete_id": aid, "country_noc": None, "sex": None, "height": None, "weight": None}]
        return [{**r, **{f: v for f, v in new.items() if v is not None}} for r in base]

    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for m in msgs:
        if m.athlete_id is None:
            continue
        for r in rows_at(m.athlete_id, m.timestamp):
            h, w = (num(r["height"]) if r["height"] is not None else None), (num(r["weight"]) if r["weight"] is not None else None)
            if h is None or w is None:
                continue
            s = sums[(m.sport, m.medal, r["sex"], r["country_noc"])]
            s[0] += h
            s[1] += w
            s[2] += 1
    want = {k: (v[0] / v[2], v[1] / v[2]) for k, v in sums.items()}
    got = {(r.sport, r.medal, r.sex, r.country_noc): (r.avg_height, r.avg_weight)
           for r in stream_avg_fresh_bio(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (h, w) in want.items():
        for a, b in zip(got[k], (h, w)):
            assert (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9), k
