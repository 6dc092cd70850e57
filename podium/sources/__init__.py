"""Readers and writers: CSV landing lines, Parquet layers, JDBC, message topics."""
from podium.sources.landing import header_of, infer_csv_types, read_csv_files, read_landing_csv
from podium.sources.layers import read_layer, read_table, write_layer
from podium.sources.topics import (
    MESSAGE_COLUMNS,
    read_kafka_stream,
    read_message_files,
    write_kafka,
)

__all__ = [
    "MESSAGE_COLUMNS",
    "header_of",
    "infer_csv_types",
    "read_kafka_stream",
    "read_csv_files",
    "read_landing_csv",
    "read_layer",
    "read_message_files",
    "read_table",
    "write_kafka",
    "write_layer",
]
