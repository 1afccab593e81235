"""Groups the spelling variants of a vocabulary: words one letter apart, of which one is far more frequent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import whole_text
from changefeed.session import staged

#: A word is a run of letters of the Latin-1 range.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words that one index holds; larger blocks are compared slice by slice.
SLICE = 1 << 14


def letter_runs(text: str | Column) -> Column:
    """All words of a text in order, with A-Z in lower case; null has none."""
    lower = F.translate(whole_text(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))


class LetterIndex:
    """For every place and letter, the set of words with that letter there, as the bits of one number.

    The words have ``size`` letters or one more, and are equal to each other
    either in their first ``size // 2`` letters (``tail`` false) or in all
    behind those (``tail`` true).  Only the other letters are indexed.
    """

    def __init__(self, words: Sequence[str], size: int, tail: bool) -> None:
        half = size // 2
        self.tail = tail
        self.places = range(half) if tail else range(half, size)
        self.sets: dict[int, dict[str, int]] = {i: defaultdict(int) for i in (*self.places, self.places.stop)}
        self.all = (1 << len(words)) - 1
        self.longer = 0
        for k, word in enumerate(words):
            bit = 1 << k
            if len(word) > size:
                self.longer |= bit
            for i in self.sets:
                if i < len(word):
                    self.sets[i][word[i]] |= bit

    def near(self, word: str) -> tuple[int, int]:
        """The words with one letter replaced in ``word``, and those with one more, as bits.

        One pass over the letters updates three sets for all words at once:
        those equal so far, those with one letter replaced, and those with one
        inserted, which are read one place further on.
        """
        equal, replaced, inserted = self.all, 0, 0
        for i in self.places:
            here = self.sets[i].get(word[i], 0)
            replaced = replaced & here | equal & ~here
            inserted = (inserted | equal) & self.sets[i + 1].get(word[i], 0)
            equal &= here
            if not (equal or replaced or inserted):
                break
        # Words that are equal here as well are found in the block of their first letters.
        inserted = inserted & ~equal if self.tail else inserted | equal
        return replaced & ~self.longer, inserted & self.longer


def members(bits: int) -> Iterator[int]:
    """The numbers of the bits that are set."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def near_in_block(
    queries: Sequence[tuple[str, int]], others: Sequence[tuple[str, int]], size: int, tail: bool
) -> Iterator[tuple[str, int, int, str]]:
    """Word, number of near words, and count and spelling of the most frequent one, within one block.

    Both lists hold words with their counts; ``queries`` have ``size`` letters.
    A pair of equal lengths is found from both of its words, any other one from the
    shorter word.
    """
    index = LetterIndex([w for w, _ in others], size, tail)
    near: dict[str, int] = defaultdict(int)
    best: dict[str, tuple[int, str]] = {}

    def note(word: str, other: tuple[str, int]) -> None:
        near[word] += 1
        best[word] = min(best.get(word, (0, "")), (-other[1], other[0]))

    for query in queries:
        replaced, inserted = index.near(query[0])
        for k in members(replaced):
            note(query[0], others[k])
        for k in members(inserted):
            note(query[0], others[k])
            note(others[k][0], query)
    for word, found in near.items():
        count, other = best[word]
        yield word, found, -count, other


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for b in batch.itertuples():
            entries = list(zip(b.words, b.counts, b.slices))
            queries = [(w, int(n)) for w, n, s in entries if s == b.query_slice and len(w) == b.size]
            others = [(w, int(n)) for w, n, s in entries if s == b.other_slice]
            rows += near_in_block(queries, others, b.size, b.tail)
        yield pd.DataFrame(rows, columns=["word", "n_near", "near_n", "near_word"])


def near_words(counted: DataFrame) -> DataFrame:
    """For each word of ``counted`` (``word``, ``n``) that has any: ``n_near`` and its most frequent near word.

    Two words one letter apart share the first half of the shorter one or all
    that follows it.  So words meet in blocks of equal length and equal half,
    and each pair in exactly one of them.  Blocks of more than ``SLICE`` words
    are split, and their slices compared pairwise in tasks of their own.
    """
    length = F.length("word")
    half = F.expr("size div 2")
    sizes = counted.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    halves = F.array(
        F.struct(F.lit(False).alias("tail"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("tail"), F.expr("right(word, size - size div 2)").alias("half")),
    )
    block = ["size", "tail", "half"]
    entries = sizes.select("word", "n", "size", F.inline(halves))
    large = (
        entries.groupBy(*block)
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > SLICE)
        .select(*block, F.expr(f"cast(ceil(entries / {SLICE}) as int)").alias("parts"))
    )
    parted = entries.join(large, block, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parted = parted.withColumn("slice", own)
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.array(
            F.struct(F.col("slice").alias("query_slice"), other.alias("other_slice")),
            F.struct(other.alias("query_slice"), F.col("slice").alias("other_slice")),
        ),
    )
    gathered = (
        parted.select(*block, "word", "n", "slice", F.inline(F.array_distinct(F.flatten(meets))))
        .groupBy(*block, "query_slice", "other_slice")
        .agg(F.collect_list(F.struct("word", "n", "slice")).alias("e"), F.min(F.length("word")).alias("least"))
        .where((F.size("e") > 1) & (F.col("least") == F.col("size")))
    )
    blocks = gathered.select(
        "size", "tail", "query_slice", "other_slice",
        F.col("e.word").alias("words"), F.col("e.n").alias("counts"), F.col("e.slice").alias("slices"),
    )
    found = blocks.mapInPandas(_near_words, "word string, n_near bigint, near_n bigint, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near_word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near_word").alias("near_word"), (-F.col("best.less")).alias("near_n")
    )


def last_forms(links: DataFrame) -> DataFrame:
    """For each ``word`` of ``links``, the ``root`` that its forms lead to.

    Every pass doubles the steps that a link spans.  Counts grow along the
    forms, so they never lead in a circle, and the passes are few.
    """
    roots = staged(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        moved = staged(moved, "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_forms(
    words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3, ratio: int = 2
) -> DataFrame:
    """The usual spelling of every word that occurs often enough.

    ``words`` has one row per occurrence; nulls don't count.  Taken are the distinct words of at
    least ``least_length`` letters that occur at least ``least_count`` times.
    Two of them are near if one inserted, deleted or replaced letter parts
    them.  A word's form is its most frequent near word (on a tie the first in
    code-point order), if that is at least ``ratio`` times, and at least twice, as frequent.

    Returns ``word``, ``form`` (or null), ``root`` (the last of its form's
    forms, or the word itself), ``n``, ``n_near`` and ``form_n`` (or null).
    An empty table gives an empty result.
    """
    counted = staged(
        words.select(F.col(word).alias("word"))
        .where(F.length("word") >= max(1, least_length))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count),
        "spelling-words",
    )
    usual = F.col("near_n") >= max(2, ratio) * F.col("n")
    judged = staged(
        counted.join(near_words(counted), "word", "left").select(
            "word",
            F.when(usual, F.col("near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
