"""Hard negatives for contrastive training: the rows of other labels that score next to an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.session import staged

#: Anchors that one pass over the vectors serves; they are sent to every task.
ANCHORS = 1 << 14
#: Coordinates of an anchor, the greatest ones, whose value ranges limit the candidates.
FOCUS = 3
#: Anchors scored together against a bucket.
BLOCK = 128
#: Candidates of more than this share of a bucket are scored with the whole bucket.
LARGE_SHARE = 0.25


def whole_number_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str, steps: int) -> DataFrame:
    """``id``, ``label``, ``anchor``, ``v`` (components times ``steps``, rounded down), ``norm``; no incomplete rows."""
    wide = F.col(vector).cast("array<double>")
    whole = F.transform(wide, lambda x: F.floor(x * steps).cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), "anchor", whole.alias("v")
    )
    return rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0, and those beyond ``width`` are left out."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v[:width]
    return out


class LengthBucket:
    """Rows of similar length, with the values of every coordinate in order.

    A row that scores ``least`` with an anchor makes an angle with it that its
    length bounds.  That leaves each coordinate of the row's direction a range
    around the anchor's own.  The ranges of the anchor's greatest coordinates are looked up
    in the sorted lists, and only rows within all of them are scored.
    """

    def __init__(self, rows: pd.DataFrame, width: int) -> None:
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.v = as_matrix(rows["v"], width)
        norms = rows["norm"].to_numpy()
        self.longest = norms.max()
        directions = self.v / np.maximum(norms, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, direction: np.ndarray, norm: float, least: float) -> np.ndarray | None:
        """Row numbers that may score ``least`` or more; None if that may be any of them."""
        if norm * self.longest < least:
            return np.empty(0, dtype=np.int64)
        cosine = least / (norm * self.longest) if norm and self.longest else 0.0
        if cosine <= 0:
            return None
        inside = None
        for k in np.argsort(-np.abs(direction))[:FOCUS]:
            q = direction[k]
            reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - q**2))) + 1e-9
            # Shorter rows need a smaller angle still, so the range for the longest one holds for all.
            low = q * cosine - reach if q > -cosine else -1.0 - 1e-9
            high = q * cosine + reach if q < cosine else 1.0 + 1e-9
            a, b = np.searchsorted(self.values[:, k], [low, high])
            if b - a > LARGE_SHARE * len(self.ids):
                continue
            rows = self.order[a:b, k]
            inside = rows if inside is None else np.intersect1d(inside, rows, assume_unique=True)
        return inside


@dataclass
class Search:
    """What a group of anchors looks for: their ``count`` best rows in each of several score ranges.

    ``floors`` and ``ceilings`` have a row for each anchor and a column for each
    range; a range without any score has its floor above its ceiling.
    """

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    v: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray
    same_label: bool
    count: int

    def run(self, buckets: Iterator[pd.DataFrame]) -> pd.DataFrame:
        """The best of all rows in ``buckets``: ``anchor`` (its number), ``slot`` (the range's), ``id``, ``score``."""
        floors = self.floors.astype(float)
        best = pd.DataFrame({"anchor": [], "slot": [], "id": [], "score": []}, dtype=np.int64)
        for rows in buckets:
            bucket = LengthBucket(rows, self.v.shape[1])
            found = [best, *self._score(bucket, floors)]
            ordered = pd.concat(found).sort_values(
                ["anchor", "slot", "score", "id"], ascending=[True, True, False, True], ignore_index=True
            )
            best = ordered.groupby(["anchor", "slot"], sort=False).head(self.count)
            full = best.groupby(["anchor", "slot"])["score"].agg(["size", "min"]).query(f"size == {self.count}")
            floors[full.index.get_level_values(0), full.index.get_level_values(1)] = full["min"]
        return best

    def _score(self, bucket: LengthBucket, floors: np.ndarray) -> Iterator[pd.DataFrame]:
        least = np.where(floors <= self.ceilings, floors, np.inf).min(axis=1)
        whole = []
        for k in np.flatnonzero(least < np.inf):
            near = bucket.candidates(self.v[k] / max(self.norms[k], 1e-300), self.norms[k], least[k])
            if near is None:
                whole.append(k)
            elif len(near):
                yield from self._select(np.array([k]), bucket, np.sort(near), floors)
        for start in range(0, len(whole), BLOCK):
            yield from self._select(np.array(whole[start : start + BLOCK]), bucket, slice(None), floors)

    def _select(
        self, anchors: np.ndarray, bucket: LengthBucket, rows: np.ndarray | slice, floors: np.ndarray
    ) -> Iterator[pd.DataFrame]:
        """Exact scores of some rows, and for each anchor and range those that may be among its best."""
        ids, labels = bucket.ids[rows], bucket.labels[rows]
        scores = self.v[anchors] @ bucket.v[rows].T
        fits = (labels == self.labels[anchors, None]) == self.same_label
        fits &= ids != self.ids[anchors, None]
        for slot in range(floors.shape[1]):
            low, high = floors[anchors, slot, None], self.ceilings[anchors, slot, None]
            inside = np.where(fits & (scores >= low) & (scores <= high), scores, -np.inf)
            if inside.shape[1] > self.count:
                low = np.partition(inside, -self.count, axis=1)[:, -self.count, None]
            a, r = np.nonzero((inside >= low) & (inside > -np.inf))
            yield pd.DataFrame({"anchor": anchors[a], "slot": slot, "id": ids[r], "score": scores[a, r].astype(np.int64)})


def best_matches(rows: DataFrame, search: Search) -> DataFrame:
    """The result of ``search`` over all ``rows``: ``anchor_id``, ``slot``, ``id``, ``score`` and ``rank`` from 1.

    Each task searches its own rows and passes on only its best.
    """
    sent = rows.sparkSession.sparkContext.broadcast(search)

    def run(buckets: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = sent.value.run(buckets)
        yield best.assign(anchor_id=sent.value.ids[best["anchor"]])[["anchor_id", "slot", "id", "score"]]

    found = rows.mapInPandas(run, "anchor_id bigint, slot int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    steps: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the rows of other labels that score next to the positive.

    Components are rounded down to a ``steps``-th, so that all scores, the inner
    products with the anchor, are whole numbers and exact (below 2^53).  Of equal scores
    the smaller id comes first.  An anchor is a row for which ``anchors`` holds;
    its positives are the first ``positives`` other rows of its label.  The
    negatives of a positive are the first ``negatives`` rows of other labels
    whose score is between ``least_percent`` and ``most_percent`` of its own.

    All rows are searched, in buckets of similar length.  Anchors are sent to
    them in groups of about ``ANCHORS``, so the rows themselves stay in place.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label,
    vector or component, or one that isn't finite, take no part.  Components
    that a shorter vector lacks count as 0.  Of rows that repeat an anchor's id one is the
    anchor, and none of them its positive.  An empty table gives an empty result.
    """
    chosen = vectors.where(F.col(vec_id).isNotNull()).withColumn("anchor", F.coalesce(anchors, F.lit(False)))
    whole = whole_number_vectors(chosen, vec_id, vector, label, steps)
    rows = staged(whole.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm")), "vectors")
    total = rows.where("anchor").count()
    groups = max(1, -(-total // ANCHORS))
    results = []
    for group in range(groups):
        mine = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(groups)) == group)).toPandas()
        mine = mine.sort_values(["id", "norm"]).drop_duplicates("id", ignore_index=True)
        results.append(_negatives_of(rows, mine, positives, negatives, least_percent, most_percent))
    return reduce(DataFrame.unionByName, results)


def _negatives_of(
    rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, least_percent: int, most_percent: int
) -> DataFrame:
    """The negatives of one group of anchors, which fits into a task's memory."""
    shape = (len(anchors), positives)
    search = Search(
        *(anchors[c].to_numpy() for c in ("id", "label", "norm")),
        as_matrix(anchors["v"], max([1, *map(len, anchors["v"])])),
        floors=np.full((len(anchors), 1), -np.inf),
        ceilings=np.full((len(anchors), 1), np.inf),
        same_label=True,
        count=positives,
    )
    best = best_matches(rows, search).toPandas()
    place = np.searchsorted(search.ids, best["anchor_id"]), best["rank"] - 1
    floors, ceilings = np.full(shape, np.inf), np.full(shape, -np.inf)
    floors[place] = -(-least_percent * best["score"] // 100)
    ceilings[place] = most_percent * best["score"] // 100
    ranges = replace(search, floors=floors, ceilings=ceilings, same_label=False, count=negatives)
    known = rows.sparkSession.createDataFrame(
        best.assign(slot=best["rank"] - 1)[["anchor_id", "slot", "id", "score"]],
        "anchor_id bigint, slot int, positive_id bigint, positive_score bigint",
    )
    return best_matches(rows, ranges).join(F.broadcast(known), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
