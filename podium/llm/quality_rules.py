"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule rejects a document when one of its measures passes a cutoff.
Labelled documents decide which cutoffs may be used, for every stratum apart.
A fifth of them puts all cutoffs in a sequence, from those farthest above what
good documents measure to the closest.  The others test the sequence: cutoffs
are added one by one, and an exact binomial test must show that all added so far
together reject less than ``risk`` of the good documents.  The first failure
ends the sequence, so the tests need no correction for their number, only for
that of the strata: with probability ``1 - delta`` no stratum loses more than
``risk`` of its good documents.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import WORD_GAPS, id_bucket, let, materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Measure -> candidate cutoffs; a document is rejected above the cutoff.
RULES = {
    "symbol_share": [0.01, 0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2],
    "upper_share": [0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.7],
    "mark_share": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12],
    "dup_line_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.5],
    "repeat_word_share": [0.02, 0.04, 0.06, 0.1, 0.15],
    "same_word_share": [0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0],
    "long_line_words": [0.7, 0.8, 0.9, 0.95],
}


def _without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur more than once in the text.

    Windows are compared by 64-bit hash.  Only texts with a repeated window pay
    for sorting the windows and merging the covered stretches.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.transform(
                F.filter(
                    s,
                    lambda e, i: F.coalesce(e["h"] == F.get(s, i - 1)["h"], F.lit(False))
                    | F.coalesce(e["h"] == F.get(s, i + 1)["h"], F.lit(False)),
                ),
                lambda e: e["i"],
            ),
        )
        return let(
            F.array_sort(repeated),
            lambda p: F.aggregate(
                F.transform(
                    p, lambda v, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1), v + WINDOW) - v)
                ),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def of(ws: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(ws, i, WINDOW)),
        )
        return F.when(F.size(ws) <= WINDOW, F.lit(0)).otherwise(
            let(
                hashes,
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
            )
        )

    return let(words, of)


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The counts and shares of every whole text, beside the columns ``keep``.

    A null text has no words and all its counts are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WORD_GAPS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+", -1)
    )
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WORD_GAPS)) != "")
    per_text = docs.select(
        *keep,
        let(
            words,
            lambda ws: F.struct(
                F.size(ws).cast("long").alias("n_words"),
                F.size(F.array_distinct(ws)).cast("long").alias("n_distinct"),
                _repeat_words(ws).cast("long").alias("n_repeat_words"),
            ),
        ).alias("w"),
        let(
            lines,
            lambda ls: F.struct(
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("l"),
        _without(text, WORD_GAPS).cast("long").alias("word_chars"),
        (F.char_length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.char_length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_upper"),
        (F.char_length(text) - _without(text, "!?")).cast("long").alias("n_marks"),
    )
    counts = per_text.select(
        *keep, "w.*", "l.*", "word_chars", "n_symbols", "n_upper", "n_marks"
    )

    def share(top: str, bottom: str) -> Column:
        return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))

    return counts.select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_marks", "word_chars").alias("mark_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"),
        # Short texts say nothing about variety, and long ones repeat common words anyway.
        F.when(F.col("n_words").between(20, 2000), 1 - share("n_distinct", "n_words"))
        .otherwise(0.0)
        .alias("same_word_share"),
        share("word_chars", "n_words").alias("word_length"),
        F.when(F.col("n_words") >= 20, share("n_lines", "n_words")).otherwise(0.0).alias("long_line_words"),
        (
            (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
        ).alias("base_failed"),
    )


def _binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms term by term."""
    odds = math.log(p) - math.log1p(-p)

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1).cast("double")) - F.log(i.cast("double")) + F.lit(odds)
        top = F.greatest(acc["total"], term)
        return F.struct(
            term.alias("term"),
            (top + F.log(F.exp(acc["total"] - top) + F.exp(term - top))).alias("total"),
        )

    first = n.cast("double") * F.lit(math.log1p(-p))
    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.exp(
        F.aggregate(
            steps, F.struct(first.alias("term"), first.alias("total")), step, lambda acc: acc["total"]
        )
    )


def certify_cutoffs(
    labelled: DataFrame, risk: float, delta: float, rules: dict[str, list[float]] = RULES
) -> DataFrame:
    """One row per stratum with a map from rule to its certified cutoff.

    ``labelled`` has ``doc_id``, ``stratum``, boolean ``good`` and the rules'
    measures.  A rule without a certified cutoff is left out.
    """
    good, ordering = F.col("good"), F.coalesce(id_bucket(F.col("doc_id"), 5) == 0, F.lit(False))

    def candidate(rule: str, cut: float) -> Column:
        measured = F.when(good, F.col(rule))
        far = (F.lit(float(cut)) - F.avg(measured)) / (F.stddev_pop(measured) + 1e-6)
        return F.struct(
            F.coalesce(-far, F.lit(0.0)).alias("closeness"),
            F.lit(rule).alias("rule"),
            F.lit(float(cut)).alias("cutoff"),
            F.count_if(~good & (F.col(rule) > cut)).alias("true_rejections"),
        )

    candidates = F.array(*(candidate(rule, cut) for rule, cuts in rules.items() for cut in cuts))
    useful = F.filter(F.col("candidates"), lambda c: c["true_rejections"] > 0)
    sequences = materialize(
        labelled.where(ordering)
        .groupBy("stratum")
        .agg(candidates.alias("candidates"))
        .select("stratum", F.array_sort(useful).alias("sequence")),
        "quality-sequences",
    )
    measures = F.create_map(*(part for rule in rules for part in (F.lit(rule), F.col(rule).cast("double"))))
    # The place of the first cutoff in the sequence that rejects the document; null: none does.
    rejected_at = F.array_min(
        F.transform(F.col("sequence"), lambda c, i: F.when(F.col("measures")[c["rule"]] > c["cutoff"], i))
    )
    counted = (
        labelled.where(~ordering & good)
        .select("stratum", measures.alias("measures"))
        .join(sequences, "stratum")
        .select("stratum", rejected_at.alias("at"))
        .groupBy("stratum", "at")
        .agg(F.count("*").alias("n"))
        .groupBy("stratum")
        .agg(F.sum("n").alias("n_good"), F.collect_list(F.struct("at", "n")).alias("rejections"))
        .withColumn("n_strata", F.count("*").over(Window.partitionBy(F.lit(1))))
    )
    steps = counted.join(sequences, "stratum").select(
        "stratum", "n_good", "n_strata", "rejections", F.posexplode("sequence").alias("place", "c")
    )
    tests = steps.withColumn(
        "false_rejections",
        F.aggregate(
            F.filter("rejections", lambda r: r["at"] <= F.col("place")),
            F.lit(0).cast("bigint"),
            lambda total, r: total + r["n"],
        ),
    )
    # False rejections only grow along the sequence, so what passes is its start.  A
    # count above its expectation at the risk can never pass, so its sum is skipped.
    certified = F.when(F.col("false_rejections") > F.col("n_good") * F.lit(risk), F.lit(False)).otherwise(
        _binomial_cdf(F.col("false_rejections"), F.col("n_good"), risk) <= F.lit(delta) / F.col("n_strata")
    )
    lowest = tests.where(certified).groupBy("stratum", "c.rule").agg(F.min("c.cutoff").alias("cutoff"))
    return lowest.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    risk: float = 0.02,
    delta: float = 0.05,
    stratum: str = "lang",
    rules: dict[str, list[float]] = RULES,
) -> DataFrame:
    """Every document's counts, measures and verdict ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the stratum column; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad).  ``base_failed`` marks texts of
    fewer than 10 words or with over a fifth of their words in repeated
    windows; those are never kept.  Other documents are rejected only by
    certified cutoffs, named in ``failed_rules``.  A stratum without enough
    labels has no cutoffs and keeps its documents.  A null stratum is one of
    its own.  Rows with equal or null ``doc_id`` are judged separately.
    """
    measured = materialize(
        measure(
            docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")),
            ["doc_id", "stratum"],
        ),
        "quality-measures",
    )
    holdout = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    labelled = measured.where(~F.col("base_failed")).join(holdout.dropDuplicates(["doc_id"]), "doc_id")
    cutoffs = materialize(certify_cutoffs(labelled, risk, delta, rules), "quality-cutoffs")
    failed = reduce(
        lambda found, rule: F.array_compact(
            F.array_append(
                found, F.when(F.col(rule) > F.try_element_at(F.col("cutoffs"), F.lit(rule)), F.lit(rule))
            )
        ),
        rules,
        F.array().cast("array<string>"),
    )
    judged = measured.join(cutoffs, "stratum", "left").withColumn("failed_rules", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs")
