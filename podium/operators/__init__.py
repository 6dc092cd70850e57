"""DataFrame operators of the batch and streaming jobs."""

from podium.operators.averages import AVG_KEYS, avg_stats, stream_avg_stats
from podium.operators.changes import apply_changes, as_of_condition, bio_versions, current_changes
from podium.operators.clean import clean_strings, dedup_rows
from podium.operators.measures import cast_measures, numeric_rows
from podium.operators.messages import decode_messages, first_deliveries
from podium.operators.quality import malformed_lines, unknown_codes
from podium.operators.skew import hot_keys, salt_join_sides

__all__ = [
    "AVG_KEYS",
    "apply_changes",
    "as_of_condition",
    "avg_stats",
    "bio_versions",
    "cast_measures",
    "clean_strings",
    "current_changes",
    "decode_messages",
    "dedup_rows",
    "first_deliveries",
    "hot_keys",
    "malformed_lines",
    "numeric_rows",
    "salt_join_sides",
    "stream_avg_stats",
    "unknown_codes",
]
