"""Decoding and encoding of result messages.

A message value is UTF-8 JSON text holding ``athlete_id``, ``sport``,
``medal`` and ``timestamp`` (event time as text).  Two decoders exist:

``compat``
    The streaming job's historical rule: every backslash is removed, one
    leading and one trailing double quote are removed, then the text is
    parsed as a JSON object.  This unwraps a payload that was encoded once
    more as a JSON string, but it also breaks legal escapes (``\\"``) and
    turns ``\\u00e9`` into the text ``u00e9``.

``strict``
    A payload that begins with a double quote is read once as a JSON string
    literal and its content used; then it is parsed as a JSON object with
    escapes keeping their meaning.

Both read a fixed set of fields: missing or wrong-typed fields are NULL (a
number is no text), key names are case-sensitive, a text field holding an
object or array gives its JSON text, and payloads that are not one JSON object
from end to end give NULL in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a result message, in payload order, with their types.
MESSAGE_FIELDS = "athlete_id bigint, sport string, medal string, timestamp string"

DECODE_MODES = ("compat", "strict")


def _payload_text(value: Column) -> Column:
    return value.cast("string")


def decode_payload(value: Column | str, mode: str = "compat") -> Column:
    """Struct of the message fields decoded from a binary or text payload."""
    if mode not in DECODE_MODES:
        raise ValueError(f"mode must be one of {DECODE_MODES}, got {mode!r}")
    v = _payload_text(F.col(value) if isinstance(value, str) else value)
    if mode == "compat":
        text = F.regexp_replace(F.regexp_replace(v, r"\\", ""), '^"|"$', "")
    else:
        # Reading the literal as the value of a one-field object lets the JSON
        # parser do the unescaping; an invalid literal gives NULL.
        literal = F.get_json_object(F.concat(F.lit('{"v":'), v, F.lit("}")), "$.v")
        text = F.when(v.startswith('"'), literal).otherwise(v)
    return _message(text)


def _message(text: Column) -> Column:
    """The fields of ``text`` if all of it is one JSON object.

    Read as the only element of an array, text behind the object is an error.
    """
    kinds = MESSAGE_FIELDS.replace("string", "variant")
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{kinds.replace(' ', ':').replace(',:', ',')}>>",
                       {"allowSingleQuotes": "false"})

    def text_field(message: Column, name: str) -> Column:
        kind = F.schema_of_variant(message[name])
        return F.when(kind == "STRING", F.try_variant_get(message[name], "$", "string")).when(
            kind.rlike("^(OBJECT|ARRAY)"), F.get_json_object(text, f"$.{name}")
        )

    found = F.transform(
        read,
        lambda m: F.struct(
            m["athlete_id"].alias("athlete_id"),
            *(text_field(m, name).alias(name) for name in ("sport", "medal", "timestamp")),
        ),
    )
    # Within an array, so that the text is parsed once for both uses.
    return F.transform(F.array(found), lambda f: F.when(F.size(f) == 1, F.get(f, F.lit(0))))[0]


def encode_rows(df: DataFrame) -> DataFrame:
    """Outgoing messages: NULL key and each row as one JSON object text.

    Columns that are NULL are left out of the object, as the topic sink does.
    """
    return df.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("value"),
    )
