"""Best-fit packing of tokenised documents into sequences of bounded length."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.llm.text import whole_text
from changefeed.session import staged

#: Parts of a length group that are numbered apart, so a common length is no single task.
RANK_PARTS = 256
#: Cuts a text into the parts that are encoded separately, as the tokenizer does.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Id that ends every document.
END = b"\0\0\0\0"

PIECE = "array<struct<piece:int,start:bigint,length:int,ids_crc32:bigint,ids:binary>>"


@dataclass(frozen=True)
class Run:
    """Pieces of one length, ranks ``first_rank`` on, that fill like-shaped places.

    The first ``per_sequence`` of them go to sequence ``first_sequence``, one
    behind the other from ``offset``, the next ones to the sequence after it.
    """

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place all pieces, longest first, each into the fullest sequence that still has room.

    The plan works on counts: sequences of equal content are one group, so its
    time and size depend on the number of lengths and not on that of documents.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> groups of (first sequence, number)
    runs: list[Run] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for free in sorted(space for space in room if space >= length):
            fit = free // length
            groups = room.pop(free)
            while groups and left:
                first, number = groups.pop()
                full = min(number, left // fit)
                if full:
                    runs.append(Run(length, rank, first, fit, capacity - free))
                    room.setdefault(free - fit * length, []).append((first, full))
                    rank, left, first, number = rank + full * fit, left - full * fit, first + full, number - full
                if number and left:
                    runs.append(Run(length, rank, first, left, capacity - free))
                    room.setdefault(free - left * length, []).append((first, 1))
                    rank, left, first, number = rank + left, 0, first + 1, number - 1
                if number:
                    groups.append((first, number))
            if groups:
                room.setdefault(free, []).extend(groups)
            if not left:
                break
        fit = capacity // length
        full, rest = divmod(left, fit)
        if full:
            runs.append(Run(length, rank, opened, fit, 0))
            room.setdefault(capacity - fit * length, []).append((opened, full))
        if rest:
            runs.append(Run(length, rank + full * fit, opened + full, rest, 0))
            room.setdefault(capacity - rest * length, []).append((opened + full, 1))
        opened += full + bool(rest)
    return runs


def _byte_of_character() -> dict[str, int]:
    """The printable character that a tokenizer file writes for each byte: itself, or the next from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def _worker_encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """One encoder per Python worker, over the vocabulary of the tokenizer file.

    Its ids are in the order of its merges, so they serve as merge ranks.  The
    text of a special token is that token.
    """
    with open(SparkFiles.get(tokenizer_file), encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    of = _byte_of_character()
    ranks = {bytes(map(of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, keep_ids: bool, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document as ids and an end mark, cut where it is longer than ``capacity``.

    All pieces of a cut document but the first have exactly ``capacity`` ids.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rpartition("/")[2]

    def cut(ids: bytes) -> list[tuple]:
        total = len(ids) // 4
        first = total % capacity or capacity
        edges = [0, *range(min(first, total), total + 1, capacity)]
        return [
            (k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), ids[4 * a : 4 * b] if keep_ids else None)
            for k, (a, b) in enumerate(zip(edges, edges[1:]))
        ]

    def tokenise(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _worker_encoder(name)
        for batch in batches:
            ids = (encoder.encode_to_numpy(text, allowed_special="all") for text in batch)
            yield pd.Series([cut(found.astype("<u4").tobytes() + END) for found in ids])

    tokenise.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    pieces = F.pandas_udf(tokenise, PIECE)(whole_text(text))
    # In a column of its own the list would also be filtered for being empty, and for that every text encoded twice.
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.inline(pieces))
    return kept if keep_ids else kept.drop("ids")


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, a gapless number from 0 within each length.

    Each length is numbered in ``RANK_PARTS`` parts; the sizes of the parts
    before it give every part its first number.
    """
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    sizes = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = parted.withColumn("rank", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("rank")).drop("part", "first")


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    keep_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Only the number of pieces of each length, at most ``capacity`` figures,
    reaches the driver, where best fit plans the places.  Pieces then take the
    planned places by their rank within their length.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, with ``keep_ids`` also ``ids`` (little-endian 32-bit), then
    ``sequence_id`` and ``offset``.  A null or empty text is a lone end mark.
    An empty table gives an empty result.
    """
    pieces = staged(tokenised_pieces(docs, tokenizer_path, capacity, keep_ids, doc_id, text), "packing-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan_best_fit(counts, capacity), key=lambda run: (run.length, run.first_rank))
    starts = np.array([(run.length << 44) + run.first_rank for run in runs], dtype=np.int64)
    table = np.array([(r.first_rank, r.first_sequence, r.per_sequence, r.offset) for r in runs], dtype=np.int64)

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = table[np.searchsorted(starts, (length.to_numpy(np.int64) << 44) + rank.to_numpy(), side="right") - 1]
        sequence, position = np.divmod(rank.to_numpy() - run[:, 0], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 1] + sequence, "offset": run[:, 3] + position * length.to_numpy()})

    place.__annotations__ = {"length": pd.Series, "rank": pd.Series, "return": pd.DataFrame}
    taken = F.pandas_udf(place, "sequence_id bigint, offset bigint")("length", "rank")
    placed = ranked_by_length(pieces).withColumn("place", taken)
    return placed.select(*pieces.columns, "place.*").withColumn("length", F.col("length").cast("long"))
