"""Secret scan that links the parts of multipart credentials.

Strong finds (assigned secrets, access ids, long hex strings) are reported by
themselves.  Weak candidates, which alone are mostly noise, are reported only
when parts that complement them lie near by in the same document:

* a bare 40-character key next to an access id (a key pair);
* a user name next to an assigned secret and an endpoint, and that endpoint
  (a login needs all three).

Nearness is an interval join: parts are put in position buckets of one text,
joined on the bucket, and kept when the gap between them is small enough.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.matches import match_spans
from podium.llm.tables import materialize

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind -> pattern, in the order in which spans of equal start are listed.
STRONG = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
WEAK = {
    "bare_key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[0-9])"
    r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "user": r"""(?i:\b(?:user(?:name)?|login|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{2,}""",
    "endpoint": r"(?i:(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://)[A-Za-z0-9_.:@-]{3,}",
}
KINDS = [*STRONG, *WEAK]
MIN_SECRET = 6


def _spans(text: Column, kind: str) -> Column:
    found = match_spans(text, (STRONG | WEAK)[kind])
    if kind == "assign":
        # The assigned value is what follows the keyword and its sign; short ones are no secrets.
        found = F.filter(
            found,
            lambda m: F.char_length(F.regexp_extract(m["text"], ASSIGN, 2)) >= MIN_SECRET,
        )
    rank = F.lit(KINDS.index(kind))
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), rank.alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
        ),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _near(weak: DataFrame, parts: DataFrame, reach: int) -> DataFrame:
    """Pairs of a weak part and another part at most ``reach`` code points apart.

    A part is listed under every bucket it touches, widened by ``reach`` on the
    ``parts`` side, so each near pair meets in some bucket, and long parts in several.
    """

    def bucket(position: Column) -> Column:
        return F.floor(position / reach)

    left = weak.withColumn("bucket", F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("end")))))
    right = parts.select(
        "row_id",
        F.col("kind").alias("other"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
        F.explode(F.sequence(bucket(F.col("start") - reach), bucket(F.col("end") + reach))).alias("bucket"),
    )
    close = (F.col("other_start") - F.col("end") <= reach) & (F.col("start") - F.col("other_end") <= reach)
    return left.join(right, ["row_id", "bucket"]).where(close)


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """All secrets of every whole text: one row per row of ``docs``.

    Returns ``doc_id``, ``base`` (strong spans), ``linked`` (weak spans whose
    complementary parts lie within ``reach`` code points) as arrays of (start,
    rank, kind, end), and ``spans``, both listed as ``kind:start:end``.  Null
    and empty texts have none.  Rows with equal or null ``doc_id`` stay separate.
    """
    text = F.col("text")
    strong = F.concat(*(_spans(text, kind) for kind in STRONG))
    weak = F.concat(*(_spans(text, kind) for kind in WEAK))
    # Row ids are fixed by writing them; linking reads the small span table only.
    scanned = materialize(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_id"),
            strong.alias("base"),
            weak.alias("weak"),
        ),
        "credential-spans",
    )
    candidates = scanned.where(F.size("weak") > 0)
    weak_parts = candidates.select("row_id", F.inline("weak"))
    parts = candidates.select("row_id", F.inline(F.concat("base", "weak")))
    met = (
        _near(weak_parts, parts, reach)
        .groupBy("row_id", "start", "rank", "kind", "end")
        .agg(F.collect_set("other").alias("others"))
    )

    def has(kind: str) -> Column:
        return F.array_contains("others", kind)

    complete = (
        F.when(F.col("kind") == "bare_key", has("access"))
        .when(F.col("kind") == "user", has("assign") & has("endpoint"))
        .otherwise(has("assign") & has("user"))
    )
    linked = (
        met.where(complete)
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("linked"))
    )
    joined = scanned.join(linked, "row_id", "left")
    none = F.slice("base", 1, 0)
    return joined.select(
        "doc_id",
        F.array_sort("base").alias("base"),
        F.coalesce("linked", none).alias("linked"),
    ).withColumn("spans", _listed(F.concat("base", "linked")))


def credential_report(docs: DataFrame, reach: int = 300) -> DataFrame:
    """``find_credentials`` as counts and digests per document."""
    found = find_credentials(docs, reach)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        "spans",
    )
