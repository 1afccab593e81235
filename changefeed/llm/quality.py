"""Quality rules over whole texts, applied as a short-circuit cascade."""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import WORD, bind, whole_text, words
from changefeed.session import staged

#: Words of a window that counts as repeated when it occurs again in the text.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails`` is true; the expression reads columns of the measured text."""

    name: str
    fails: Column


def measures(text: Column) -> Column:
    """Counts over one whole text, as a struct.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, markup and
    table characters; ``n_lines``, lines with a word; ``n_dup_lines``, those
    that equal an earlier one; ``n_repeat_words``, words inside a window of
    five words that the text holds twice or more.
    """

    def over_lines(lines: Column) -> list[Column]:
        return [F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")]

    lines = bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda x: F.struct(*over_lines(x)))
    return bind(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            lines.alias("lines"),
            repeated_words(tokens).alias("n_repeat_words"),
        ),
    )


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs again in ``tokens``."""
    windows = bind(
        F.transform(tokens, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW)))
        ),
    )
    whole = F.slice(windows, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))
    return bind(
        whole,
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _covered(hashes)
        ),
    ).cast("long")


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash is not unique.

    Sorting puts equal windows side by side; the places of those with an equal
    neighbour, back in text order, each add the words up to the next such place.
    """
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bind(
        by_hash,
        lambda s: F.filter(
            s,
            lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
        ),
    )
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")
        ),
        lambda acc: acc["n"],
    )


def default_rules() -> list[Rule]:
    """The rules for web text; ``too_short`` and ``repetitive`` are the two base rules."""
    n = F.col("n_words")
    return [
        Rule("too_short", n < 10),
        Rule("repetitive", 100 * F.col("n_repeat_words") > 20 * n),
        Rule("symbols", 10 * F.col("n_symbols") > n),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
        Rule("long_words", F.col("word_chars") > 15 * n),
        Rule("exclamations", 5 * (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))) > n),
    ]


def measured(read: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the counts of ``measures`` as columns."""
    return (
        read.select("*", measures(F.col("text")).alias("m"))
        .select("doc_id", "text", "m.*")
        .select(
            "doc_id",
            "text",
            "n_words",
            "word_chars",
            "n_symbols",
            F.col("lines.n_lines").cast("long").alias("n_lines"),
            F.col("lines.n_dup_lines").cast("long").alias("n_dup_lines"),
            "n_repeat_words",
        )
    )


def order_by_yield(read: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by falling rejections per second of work, as a sample shows them.

    Each rule is timed alone over at most ``sample_rows`` rows, so its cost
    includes the counts that it needs.  The sample only sets the order, which
    changes the time that the cascade takes and never its verdict.
    """
    sample = measured(staged(read.limit(sample_rows), "quality-sample"))
    rejected = sample.agg(*(F.avg(rule.fails.cast("int")).alias(rule.name) for rule in rules)).first()

    def seconds(rule: Rule) -> float:
        start = time.perf_counter()
        sample.agg(F.count_if(rule.fails)).first()
        return time.perf_counter() - start

    return sorted(rules, key=lambda rule: -(rejected[rule.name] or 0.0) / seconds(rule))


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule in order that a document fails, else null; later rules are not computed."""
    return reduce(lambda rest, rule: F.when(rule.fails, F.lit(rule.name)).otherwise(rest), reversed(rules), F.lit(None))


def judge(docs: DataFrame, rules: list[Rule] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every document and put it through the rules, most rewarding rule first.

    Returns one row per input row: ``doc_id``, the counts of ``measures``,
    ``failed_rule`` (the first rule in the chosen order that the text fails,
    else null) and ``kept``.  Null and empty texts have no words and fail.  An
    empty table gives an empty result.
    """
    rules = default_rules() if rules is None else rules
    read = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    judged = measured(read).withColumn("failed_rule", cascade(order_by_yield(read, rules)))
    return judged.withColumn("kept", F.col("failed_rule").isNull()).drop("text")
