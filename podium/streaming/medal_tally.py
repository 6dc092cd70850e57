"""Live medal tally per country and day of the event."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.messages import decode_messages
from podium.plans.medals import MEDALS
from podium.streaming.sinks import VersionedTable
from podium.streaming.state import disk_state
from podium.streaming.topic_store import event_date, event_time, first_sent

GROUP = ("event_date", "country_noc")


def tally(messages: DataFrame, bio: DataFrame, decode_mode: str = "compat") -> DataFrame:
    """Medals of ``messages`` per event date and country of the athlete's biographies.

    A message counts once for each country of its athlete, and under NULL without any.
    Messages are added up per athlete and day before they are joined.
    """
    decoded = decode_messages(messages, decode_mode, keep=()).where("athlete_id is not null")
    won = decoded.select("athlete_id", F.lower("medal").alias("medal"), event_date(event_time(F.col("event_time_text"))).alias("event_date"))
    counted = won.where(F.col("medal").isin(*MEDALS)).groupBy("athlete_id", "event_date").agg(
        *(F.count_if(F.col("medal") == medal).alias(medal) for medal in MEDALS)
    )
    countries = bio.select("athlete_id", F.upper(F.trim("country_noc")).alias("country_noc")).dropna().distinct()
    return add_up(counted.join(countries, "athlete_id", "left"))


def add_up(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*GROUP).agg(*(F.sum(medal).alias(medal) for medal in MEDALS))


def start_medal_tally(
    messages: DataFrame, read_bio: Callable[[], DataFrame], path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the tally of all ``messages`` in ``path`` (``read_versioned`` gives it).

    Re-sent messages count once however late they come.  Each micro-batch writes the
    tally so far plus its own medals as a new version, which a retry writes again.
    """
    table = VersionedTable(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        new, base = tally(batch, read_bio()), table.base(batch.sparkSession, batch_id)
        table.write(new if base is None else add_up(base.unionByName(new)), batch_id)

    writer = first_sent(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    with disk_state(messages.sparkSession):
        return (writer.trigger(**trigger) if trigger else writer).start()
