"""The batch chain on made-up landing lines: order, failure, re-run."""

import uuid
from datetime import datetime

import pytest

from podium.plans.medallion import GOLD_TABLE, StageFailed, run_medallion, to_bronze
from podium.session import run_dir
from podium.sources.layers import read_layer

# Made-up landing lines for two tiny tables.
LINES = [
    ("athlete_bio/p0.csv", 0, "athlete_id,name,sex,height,weight,country_noc"),
    ("athlete_bio/p0.csv", 1, "1,Ann,Female,170,60,AAA"),
    ("athlete_bio/p0.csv", 2, "1,Ann,Female,170,60,AAA"),
    ("athlete_bio/p0.csv", 3, '2,"Bo, Jr.",Male,"180,5",-80,BBB'),
    ("athlete_bio/p0.csv", 4, "3,Cy,Male"),
    ("athlete_event_results/p0.csv", 0, "athlete_id,sport,medal,country_noc"),
    ("athlete_event_results/p0.csv", 1, "1,Ski,Gold,ZZZ"),
    ("athlete_event_results/p0.csv", 2, "1,Ski,,ZZZ"),
    ("athlete_event_results/p0.csv", 3, "2,Ski,Gold ,YYY"),
    ("athlete_event_results/p0.csv", 4, "9,Ski,Gold,YYY"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no bigint, line string")


def test_chain_computes_gold(spark, lines):
    root = run_dir(spark, f"chain-{uuid.uuid4().hex[:6]}")
    report = run_medallion(spark, lines, root, as_of=datetime(2026, 1, 1))
    assert report.stages == ["bronze", "silver", "gold"]
    counts = {c.table_name: (c.rows_in, c.rows_out) for c in report.silver_counts}
    assert counts == {"athlete_bio": (4, 3), "athlete_event_results": (4, 4)}
    gold = {(r.sport, r.medal, r.sex, r.country_noc): (r.avg_height, r.avg_weight)
            for r in read_layer(spark, root, "gold", GOLD_TABLE).collect()}
    assert gold == {
        ("Ski", "Gold", "Female", "AAA"): (170.0, 60.0),
        ("Ski", "None", "Female", "AAA"): (170.0, 60.0),
        # Every weight is an integer, so bronze infers an int column, which
        # silver does not clean: the minus sign stays.
        ("Ski", "Gold", "Male", "BBB"): (None, -80.0),
    }


def test_failing_stage_stops_the_chain(spark, lines):
    root = run_dir(spark, f"chain-{uuid.uuid4().hex[:6]}")
    ran = []

    def broken():
        raise OSError("made-up failure")

    with pytest.raises(StageFailed) as err:
        run_medallion(spark, lines, root, stages={"silver": broken, "gold": lambda: ran.append("gold")})
    assert err.value.stage == "silver"
    assert ran == []


def test_rerun_replaces_layers(spark, lines):
    root = run_dir(spark, f"chain-{uuid.uuid4().hex[:6]}")
    stamp = datetime(2026, 1, 1)
    run_medallion(spark, lines, root, as_of=stamp)
    first = read_layer(spark, root, "gold", GOLD_TABLE).collect()
    run_medallion(spark, lines, root, as_of=stamp)
    assert sorted(map(tuple, read_layer(spark, root, "gold", GOLD_TABLE).collect()), key=str) == sorted(
        map(tuple, first), key=str
    )
    assert read_layer(spark, root, "bronze", "athlete_bio").count() == 4


def test_unreadable_landing_fails_bronze(spark):
    bad = spark.createDataFrame([("other/p.csv", 0, "a")], "file string, line_no bigint, line string")
    with pytest.raises(ValueError):
        to_bronze(bad, run_dir(spark, "chain-bad"), tables=("athlete_bio",))


def test_command_line_runs_the_chain_from_csv_files(spark, tmp_path):
    from podium.cli import main
    from podium.session import run_dir

    for table in ("athlete_bio", "athlete_event_results"):
        (tmp_path / table).mkdir()
        body = [line for f, n, line in sorted(LINES) if f.startswith(table)]
        (tmp_path / table / "part-0.csv").write_text("\n".join(body) + "\n")
    root = run_dir(spark, "cli")
    import podium.cli as cli

    stopped = []
    original = cli.build_session

    class Keep:
        """Wraps the test session so the command does not stop it."""

        def __init__(self, s):
            self._s = s

        def __getattr__(self, name):
            return getattr(self._s, name)

        def stop(self):
            stopped.append(True)

    cli.build_session = lambda name: Keep(spark)
    try:
        assert main(["medallion", "--landing", str(tmp_path), "--root", root]) == 0
    finally:
        cli.build_session = original
    assert stopped == [True]
    gold = read_layer(spark, root, "gold", GOLD_TABLE)
    assert gold.count() == 3
