"""Groups of documents whose word shingles overlap, by an exact set similarity join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import whole_text
from changefeed.session import discard, staged

#: One in so many documents shows which signatures are common; this steers the cost, not the result.
SAMPLED = 16
#: Sets are matched by a part of their index keys at a time, whose shuffle is several times as large as the texts.
KEY_PARTS = 8
#: So few pairs, or shingles that pairs differ in, are never dealt with in parts.
FEW_PAIRS = 1 << 14
FEW_DIFFERENCES = 1 << 20
#: Common signatures that every worker knows, at most.
COMMON = 1 << 18
#: Words that a worker remembers the hash of.
REMEMBERED = 500_000

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers."""
    x = x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of hashed word shingles; A-Z count as lower case."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.hashes: dict[bytes, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        """The distinct shingles in order; a text of fewer words is one shingle, one without words has none."""
        words = text.encode().lower().split()
        known = self.hashes
        if len(known) > REMEMBERED:
            known.clear()
        for word in {w for w in words if w not in known}:
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
        hashes = np.array([known[w] for w in words], dtype=np.uint64)
        width = min(self.width, len(hashes))
        if not width:
            return hashes
        total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            total = mix(total * MULTIPLIERS[0] + hashes[k : len(hashes) - width + 1 + k])
        return np.unique(total)


class Bands:
    """Size bands, each with its own division of the shingles into segments.

    Two sets that are similar enough lie in one band or in neighbouring ones,
    and are compared by the segments of the larger one's band.  They differ in
    at most ``differing`` elements, which touch as many segments at most.
    """

    def __init__(self, percent: int, largest: int = 1 << 40) -> None:
        self.percent = percent
        starts = [1]
        while starts[-1] <= largest:
            starts.append(max(starts[-1], starts[-1] * 100 // percent) + 1)
        self.starts = np.array(starts, dtype=np.int64)

    def of(self, size: int) -> list[int]:
        """The band of a set and, if a larger partner can lie there, the next one."""
        band = int(np.searchsorted(self.starts, size, side="right")) - 1
        return [band, band + 1] if size * 100 >= self.percent * int(self.starts[band + 1]) else [band]

    def differing(self, band: int) -> int:
        return (100 - self.percent) * 2 * (int(self.starts[band + 1]) - 1) // (100 + self.percent)

    def signatures(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """One hash per segment, equal for equal contents, and the number of shingles in each.

        There are more segments than a pair can differ in, so a pair of similar
        sets has many in common and not just one.
        """
        segments = max(self.differing(band) + 1, int(self.starts[band]) // 2)
        place = ((mix(shingles, band + 1) >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange(segments, dtype=np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles)[order], dtype=np.uint64)])
        content = np.append(sums[edges], sums[-1])
        keys = mix((content[1:] - content[:-1]) ^ mix(np.arange(segments, dtype=np.uint64), band + 1))
        return keys, np.diff(np.append(edges, len(shingles)))

    def index_keys(self, shingles: np.ndarray, common: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, int]:
        """The signatures under which a set is found, the cheapest that suffice, and how typical the set is.

        Of the segments of a band, similar sets have all but ``differing`` in
        common.  If each set takes its ``differing`` + 1 first signatures in an
        order that depends on the segment's content alone, two such sets share one
        of these.  The order puts common signatures last and full segments first,
        as unlike texts seldom agree in many shingles.  A set is typical if many of
        its signatures are common, as those of the original of many near copies are.
        """
        keys, typical = [], 0
        for band in self.of(len(shingles)):
            found, filled = self.signatures(shingles, band)
            place = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
            price = np.where(common[place] == found, cost[place], 0) if len(common) else np.zeros(len(found))
            typical += int(np.count_nonzero(price))
            keys.append(found[np.lexsort((found, -filled, price))][: self.differing(band) + 1])
        return np.unique(np.concatenate(keys)), typical


def _as_pandas_function(function, **kinds):
    function.__annotations__ = kinds
    return function


def shingle_sets(read: DataFrame, width: int, percent: int, common: DataFrame | None) -> DataFrame:
    """``id``, number of shingles, digest of the set, and its index keys, for every text."""
    bands = Bands(percent)
    table = (
        common.toPandas().sort_values("key") if common is not None else pd.DataFrame({"key": [], "cost": []}, dtype="int64")
    )
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    shared = read.sparkSession.sparkContext.broadcast((keys[order], table["cost"].to_numpy(np.int64)[order]))

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            out = []
            for text in batch:
                found = shingler(text)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                index, typical = bands.index_keys(found, *shared.value) if len(found) else (found, 0)
                out.append((len(found), digest, index.view(np.int64), typical))
            yield pd.DataFrame(out, columns=["size", "digest", "keys", "typical"])

    _as_pandas_function(describe, batches=Iterator[pd.Series], **{"return": Iterator[pd.DataFrame]})
    udf = F.pandas_udf(describe, "size bigint, digest binary, keys array<bigint>, typical int")
    return read.select("id", udf("text").alias("s")).select("id", "s.*")


def common_signatures(read: DataFrame, width: int, percent: int) -> DataFrame:
    """The most common index keys in a sample of the documents."""
    sample = read.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0)
    keys = shingle_sets(sample, width, percent, None).dropDuplicates(["digest"]).select(F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("cost")).where(F.col("cost") > 1)
    return counts.orderBy(F.desc("cost"), "key").limit(COMMON)


def class_keys(indexed: DataFrame, classes: DataFrame, part: int) -> DataFrame:
    """``id``, ``typical`` and one part of the index ``keys``, for one set of each class."""
    keys = F.filter("keys", lambda key: F.pmod(key, F.lit(KEY_PARTS)) == part)
    kept = classes.groupBy(F.col("class").alias("id")).agg(F.min("digest").alias("kept"))
    own = indexed.select("id", "digest", "typical", keys.alias("keys")).join(kept, "id").where("digest = kept")
    return own.dropDuplicates(["id"]).select("id", "typical", "keys")


def sharing_sets(index: DataFrame) -> DataFrame:
    """``id``, ``key`` and ``first``, the most typical set, for the keys that several sets have."""
    single = index.select("id", "typical", F.explode("keys").alias("key"))
    center = F.max_by("id", F.struct("typical", "id"))
    groups = single.groupBy("key").agg(center.alias("first"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return single.join(groups.drop("sets"), "key").select("id", "key", "first")


def compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the result of comparing all their shingles.

    ``similar`` tells whether the sets are similar enough, ``size`` is that of
    ``b``, and ``differing`` holds the shingles that only one of them has.
    """

    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        shingler = Shingler(width)
        last: dict[str, np.ndarray] = {}
        out = []
        for a, b in zip(left, right):
            if a not in last:
                last = {a: shingler(a)}
            x, y = last[a], shingler(b)
            differing = np.setxor1d(x, y, assume_unique=True)
            similar = (100 + percent) * len(differing) <= (100 - percent) * (len(x) + len(y))
            out.append((similar, len(y), differing.view(np.int64)))
        return pd.DataFrame(out, columns=["similar", "size", "differing"])

    _as_pandas_function(compare, left=pd.Series, right=pd.Series, **{"return": pd.DataFrame})
    result = F.pandas_udf(compare, "similar boolean, size bigint, differing array<bigint>")
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    both = pairs.join(b, "b").join(a, "a")
    return both.select("a", "b", result("left", "right").alias("r")).select("a", "b", "r.*")


def in_parts(rows: DataFrame, parts: int) -> list[DataFrame]:
    """``rows`` dealt out by their center ``a``."""
    return [rows.where(F.pmod(F.xxhash64("a"), F.lit(parts)) == part) for part in range(parts)]


def compared_with_centers(stars: DataFrame, texts: DataFrame, documents: int, width: int, percent: int) -> list[DataFrame]:
    """``stars`` with the result of comparing them, in parts.

    Every pair takes a text through a shuffle, so at most about half as many
    pairs as there are documents are compared at a time.
    """
    parts = 1 + 2 * stars.count() // max(documents, FEW_PAIRS)
    return [staged(compared(part, texts, width, percent), "compared-with-centers") for part in in_parts(stars, parts)]


def pairs_around_centers(stars: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets compared with the same center that may be similar though the center didn't connect them.

    What two sets differ in is what their differences from the center differ
    in.  If one of them is too far from the center, a similar pair must have
    part of these differences in common.  In any fixed order, the first common
    one is then among the first of the set that differs more from the center, one
    more than similar sets can differ in, and among the first half as many of the
    other one.  Rare differences come first, so sets meet by what sets few of them
    apart from the center, not by what all copies of a text have in common.
    """
    several = (
        stars.groupBy("a")
        .agg(F.count(F.lit(1)).alias("sets"), F.min("similar").alias("all_similar"))
        .where((F.col("sets") > 1) & ~F.col("all_similar"))
    )
    members = stars.join(several.select("a"), "a", "left_semi")
    single = staged(members.select("a", "b", F.explode("differing").alias("shingle")), "differences")
    keys = ["a", "shingle"]
    # A difference that no other set has only takes a place before the common ones.
    common = single.groupBy(keys).agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = (
        single.join(common, keys)
        .groupBy("a", "b")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common"))
        .join(stars.withColumn("differing", F.size("differing")), ["a", "b"])
        .join(component.toDF("b", "component"), "b", "left")
    )
    own = F.coalesce("component", "b").alias("component")
    member = F.struct(F.col("b").alias("id"), own, "similar", "size", "differing")
    limit = F.expr(f"{100 - percent} * s.size div {percent}")
    place = F.col("s.differing") - F.col("among") + F.col("nth")
    first = staged(
        ordered.select("a", member.alias("s"), F.size("common").alias("among"), F.posexplode("common").alias("nth", "d"))
        .select("a", "d.shingle", "s", place.alias("place"), limit.alias("limit"))
        .where("place <= limit")
        .select("a", "shingle", "s", "place", (2 * F.col("place") <= F.col("limit")).alias("early")),
        "first-differences",
    )
    discard(single)
    near = first.where("early").select(*keys, F.col("s").alias("x"), F.col("place").alias("i"))
    far = first.select(*keys, F.col("s").alias("y"), F.col("place").alias("j"))
    x, y = F.col("x"), F.col("y")
    common = F.least(x["differing"] - F.col("i"), y["differing"] - F.col("j"))
    possible = (
        (F.struct(x["differing"], x["id"]) < F.struct(y["differing"], y["id"]))
        & (x["component"] != y["component"])
        & ((100 + percent) * (x["differing"] + y["differing"] - 2 * common) <= (100 - percent) * (x["size"] + y["size"]))
    )
    unlike = near.where("not x.similar").join(far, keys).where(possible)
    mixed = near.where("x.similar").join(far.where("not y.similar"), keys).where(possible)
    ids = [F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")]
    pairs = staged(unlike.select(ids).union(mixed.select(ids)).distinct(), "candidates")
    discard(first)
    return pairs


def pairs_left_apart(around: DataFrame, component: DataFrame, shingles: int, percent: int) -> DataFrame:
    """The pairs around all centers.

    The shuffles of the differences can outgrow the texts, so the centers take
    turns: about one difference for every 8 of all ``shingles`` is dealt with at a time.
    """
    differences = around.agg(F.sum(F.size("differing"))).first()[0] or 0
    parts = 1 + differences // max(shingles // 8, FEW_DIFFERENCES)
    found = [pairs_around_centers(part, component, percent) for part in in_parts(around, parts)]
    pairs = staged(reduce(DataFrame.union, found).distinct(), "candidates")
    discard(*found)
    return pairs


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links reach, for all linked ids.

    Every round gives each id the smallest component around it and then that
    one's own component, so long chains shorten quickly.
    """
    both = staged(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    found = staged(both.select("id").distinct().withColumn("component", F.col("id")), "component-step")
    while True:
        around = both.join(found.select(F.col("id").alias("other"), "component"), "other").select("id", "component")
        lowest = around.union(found).groupBy("id").agg(F.min("component").alias("component"))
        lowest = staged(lowest, "component-step")
        jump = lowest.select(F.col("id").alias("component"), F.col("component").alias("further"))
        following = staged(
            lowest.join(jump, "component").select("id", F.col("further").alias("component")), "component-step"
        )
        changed = following.join(found.withColumnRenamed("component", "before"), "id").where("component <> before")
        settled = changed.isEmpty()
        discard(found, lowest)
        if settled:
            discard(both)
            return following
        found = following


def similar_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that chains of similar pairs connect.

    Two documents are linked if at least ``percent`` per cent of all their
    distinct ``width``-word shingles occur in both.  Documents with the same set
    are one class, which joins by its smallest id.  Similar sets share an index
    key; in each key's group all sets are compared with the most typical one.  Sets
    that this leaves apart are compared with each other if they differ from the
    typical one in like ways.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, itself included.  Null
    and blank texts have no shingles and are linked with nothing.  Rows that
    repeat an id share a component.
    """
    read = docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text"))
    common = staged(common_signatures(read, width, percent), "common-signatures")
    indexed = staged(shingle_sets(read, width, percent, common), "indexed-sets")
    sets = staged(indexed.select("id", "size", "digest"), "shingle-sets")
    classes = staged(
        sets.where("size > 0").groupBy("digest").agg(F.min("id").alias("class"), F.min("size").alias("size")), "set-classes"
    )
    discard(common)
    parts = []
    for part in range(KEY_PARTS):
        index = staged(class_keys(indexed, classes, part), "set-keys")
        parts.append(staged(sharing_sets(index), "shared-keys"))
        discard(index)
    discard(indexed)
    shared = reduce(DataFrame.union, parts)
    stars = staged(
        shared.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "candidates"
    )
    wanted = shared.select("id").distinct()
    texts = staged(read.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    discard(*parts)
    documents, shingles = sets.agg(F.count(F.lit(1)), F.sum("size")).first()
    results = compared_with_centers(stars, texts, documents, width, percent)
    around = reduce(DataFrame.union, results)
    links = around.where("similar").select("a", "b")
    near = components(links)
    rest = pairs_left_apart(around, near, shingles or 0, percent)
    more = compared(rest, texts, width, percent).where("similar").select("a", "b")
    every = components(links.union(more))
    # The result reads only the sets, their classes and the components; the texts and pairs would fill the disk.
    discard(stars, texts, *results, near, rest)
    known = classes.join(every.withColumnRenamed("id", "class"), "class", "left")
    component = known.select("digest", F.coalesce("component", "class").alias("component"))
    return sets.join(component, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
