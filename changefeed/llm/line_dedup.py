"""Removes lines that repeat an earlier line, and long ones also where one word differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import WORD, bind, whole_text
from changefeed.session import staged

#: Shorter lines go only if they equal an earlier one: one word is too much of them.
LEAST_WORDS = 8
#: Bits of a line's place that number the lines of one document.
LINE_BITS = 24


def word_count(line: Column) -> Column:
    """Words of a line: what single spaces separate."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def words_of(line: Column, n: Column) -> Column:
    """The first ``n`` words of a line, or the last ones if ``n`` is negative."""
    return F.call_function("substring_index", line, F.lit(" "), n)


def halves(line: Column, n: Column) -> Column:
    """Hashes of word runs of which two lines within one edit share at least one.

    One edit leaves the first or the last half of the shorter line untouched, so
    a line gives its ends by half of its own length and by half of one less.
    """

    def ends(size: Column) -> list[Column]:
        return [
            F.xxhash64(F.lit("first"), words_of(line, size)),
            F.xxhash64(F.lit("last"), words_of(line, -size)),
        ]

    return F.array_distinct(F.array(*ends((n / 2).cast("int")), *ends(((n - 1) / 2).cast("int"))))


def variants(line: Column, n: Column) -> Column:
    """Hashes of the line (``gap`` 0) and of what is left of it without each of its words in turn."""

    def without(i: Column) -> Column:
        before = words_of(line, i - 1)
        after = F.when(i < n, words_of(line, i - n)).otherwise("")
        rest = F.when(i == 1, after).when(i == n, before).otherwise(F.concat(before, F.lit(" "), after))
        return F.struct(i.alias("gap"), F.xxhash64(rest).alias("rest"))

    whole = F.struct(F.lit(0).alias("gap"), F.xxhash64(line).alias("rest"))
    return F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), n), without))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two lines are equal but for one word that differs, or that one of them lacks."""
    x, y = F.split(a, " "), F.split(b, " ")
    longer = F.greatest(F.size(x), F.size(y))

    def common(p: Column, q: Column) -> Column:
        differing = F.filter(
            F.transform(F.arrays_zip(p.alias("p"), q.alias("q")), lambda z, i: F.when(~z["p"].eqNullSafe(z["q"]), i)),
            lambda i: i.isNotNull(),
        )
        return F.coalesce(F.get(differing, F.lit(0)), F.least(F.size(p), F.size(q)))

    return common(x, y) + common(F.reverse(x), F.reverse(y)) >= longer - 1


def near_repeats(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of ``distinct`` (``id``, ``place``, ``halves``) that have an earlier one within one edit.

    Lines that share no half with another line drop out first.  The others give
    all variants with one word left out.  Lines that are equal without the word
    at one place differ in that word alone, and a line that equals a variant
    lacks one word.  All lines of such a group are within one edit of its
    earliest line, so a line meets only that one, and no group is paired out.
    """
    ends = distinct.select("id", F.explode("halves").alias("half"))
    shared = ends.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1).select("half")
    related = ends.join(shared, "half", "left_semi").select("id").distinct().join(distinct.drop("halves"), "id")
    texts = staged(
        lines.join(related, ["id", "place"]).select("id", "place", "line").dropDuplicates(["id"]), "related-lines"
    )
    keyed = staged(
        texts.repartition("id").select(
            "id", "place", F.inline(bind(word_count(F.col("line")), lambda n: variants(F.col("line"), n)))
        ),
        "line-variants",
    )
    first = keyed.groupBy("rest", "gap").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    whole = F.min(F.when(F.col("gap") == 0, F.col("first")))
    short = F.min(F.when(F.col("gap") > 0, F.col("first")))
    groups = (
        first.groupBy("rest")
        .agg(
            whole.alias("whole"),
            short.alias("short"),
            F.sum("lines").alias("lines"),
            F.map_from_entries(F.collect_list(F.struct("gap", "first"))).alias("by_gap"),
        )
        .where(F.col("lines") > 1)
    )
    earlier = F.when(F.col("gap") == 0, F.col("short")).otherwise(
        F.least("whole", F.element_at("by_gap", F.col("gap")))
    )
    candidates = (
        keyed.join(groups, "rest")
        .select("id", "place", earlier.alias("earlier"))
        .where(F.col("earlier") < F.col("place"))
        .groupBy("id")
        .agg(F.min("earlier").alias("earlier"))
    )
    other = texts.select(F.col("place").alias("earlier"), F.col("line").alias("other"))
    return (
        candidates.join(texts, "id").join(other, "earlier").where(within_one_edit(F.col("line"), F.col("other"))).select("id")
    )


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that an earlier line of the corpus equals, or equals but for one word.

    Lines are ordered by the id of their document and their number in it; ids
    are integers from 0 up to 2^39.  A line goes if any earlier line is equal
    or within one word edit, whether that one stays or not, so the earliest line
    of each kind stays.  Lines of fewer than ``LEAST_WORDS`` words go only if
    they are equal.  Short blank lines, which part paragraphs,
    always stay.

    Returns one row per input row: ``doc_id``, ``text`` without the repeats,
    ``n_lines`` and ``removed`` (line numbers from 0).  Null counts as an empty
    text.  Rows that repeat an id count as one document.
    """
    read = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    start = F.col("doc_id").cast("long") * (1 << LINE_BITS)
    lines = (
        read.select("doc_id", start.alias("start"), F.posexplode(F.split("text", "\n")).alias("n", "line"))
        .withColumn("words", word_count(F.col("line")))
        .where((F.col("words") >= LEAST_WORDS) | F.col("line").rlike(WORD))
        .select("doc_id", "n", (F.col("start") + F.col("n")).alias("place"), F.unhex(F.md5("line")).alias("id"), "words", "line")
    )
    ends = F.when(F.col("words") >= LEAST_WORDS, halves(F.col("line"), F.col("words")))
    known = staged(lines.select("doc_id", "n", "place", "id", ends.alias("halves")), "line-hashes")
    earliest = staged(
        known.groupBy("id").agg(F.min("place").alias("place"), F.max("place").alias("last")), "earliest-lines"
    )
    long = known.where(F.col("halves").isNotNull())
    near = near_repeats(long.join(earliest, ["id", "place"]).select("id", "place", "halves"), lines)
    repeats = (
        earliest.join(near.withColumn("near", F.lit(True)), "id", "left")
        .where((F.col("last") > F.col("place")) | F.col("near"))
        .select("id", F.col("place").alias("first"), "near")
    )
    removed = (
        known.drop("halves")
        .join(repeats, "id")
        .where((F.col("place") > F.col("first")) | F.col("near"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("n")).alias("removed"))
    )
    split = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("removed"))
    kept = bind(split, lambda parts: F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n"))
    return read.join(removed, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(split).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )
