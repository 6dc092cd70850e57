"""Column expressions shared by the batch and streaming jobs."""

from podium.functions.csv_text import csv_field_count
from podium.functions.numbers import is_finite, parse_double, parse_float
from podium.functions.payload import (
    MESSAGE_FIELDS,
    decode_payload,
    encode_rows,
)
from podium.functions.text import KEPT_CHARACTERS, clean_text

__all__ = [
    "KEPT_CHARACTERS",
    "MESSAGE_FIELDS",
    "clean_text",
    "csv_field_count",
    "decode_payload",
    "encode_rows",
    "is_finite",
    "parse_double",
    "parse_float",
]
