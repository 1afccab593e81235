"""Byte-level pair encoding by merge rank, and decoding."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from heapq import heappop, heappush

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import whole_text

#: Entries in each of the two halves of a worker's memory of encoded pieces.
REMEMBERED = 400_000


#: A space that does not stand between two visible characters.
UNEVEN_SPACE = re.compile(r" \s|[^\S ] |\A | \Z")


class BytePairEncoder:
    """Encodes bytes by a table of merge ranks, which are the token ids as well.

    Pairs wait in a queue with one bucket per rank, which holds the list
    positions of the pairs of that rank.  A bitmap in two levels marks the ranks
    whose bucket has any, so two find-first-set steps give the lowest rank,
    however long the text is.  Both levels are ``SPAN`` bits wide.
    """

    SPAN = 256

    def __init__(self, ranks: dict[bytes, int]) -> None:
        size = max(ranks.values()) + 1
        if size > self.SPAN**2:
            raise ValueError(f"more than {self.SPAN**2} ranks")
        self.ranks = ranks
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.blocks = [0] * self.SPAN

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one part of a text.

        The tokens so far form a linked list: ``ends`` has the end of the token
        that starts at a place, ``before`` the start of the one to its left, and
        ``joined`` the rank of that token together with the next one.  A merge
        joins two neighbours and queues the two pairs that it makes.  A queued
        pair is stale, and skipped, if its place has another rank by now.
        """
        rank_of = self.ranks.get
        if (whole := rank_of(data)) is not None:
            return [whole]
        n, blocks, top = len(data), self.blocks, 0
        ends, before = list(range(1, n + 2)), list(range(-1, n))
        joined = [rank_of(data[i : i + 2]) for i in range(n - 1)]
        joined.append(None)
        buckets: dict[int, list[int]] = {}
        for i, rank in enumerate(joined):
            if rank is None:
                continue
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                blocks[rank >> 8] |= 1 << (rank & 255)
                top |= 1 << (rank >> 8)
        while top:
            high = (top & -top).bit_length() - 1
            bits = blocks[high]
            low = bits & -bits
            rank = high << 8 | low.bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                blocks[high] = bits ^ low
                if bits == low:
                    top &= top - 1
            if joined[i] != rank:
                continue
            middle = ends[i]
            ends[i] = end = ends[middle]
            joined[middle] = None
            left = before[i]
            if end < n:
                before[end] = i
                joined[i] = right = rank_of(data[i : ends[end]])
            else:
                joined[i] = right = None
            if left >= 0:
                joined[left] = rank = rank_of(data[left:end])
                pairs = (right, i), (rank, left)
            else:
                pairs = ((right, i),)
            for rank, i in pairs:
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    blocks[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
        out, i = [], 0
        while i < n:
            out.append(rank_of(data[i : ends[i]]))
            i = ends[i]
        return out

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _characters(major: str, beyond_basic: bool) -> str:
    """The code points of a Unicode major category, as ranges of a character class."""
    inside = [c for c in range(0x110000 if beyond_basic else 0x10000) if unicodedata.category(chr(c))[0] == major]
    starts = [c for c, last in zip(inside, [-2, *inside]) if c != last + 1]
    ends = [c for c, following in zip(inside, [*inside[1:], -2]) if c != following - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


@cache
def split_pattern(beyond_basic: bool) -> re.Pattern[str]:
    """The pattern that cuts a text into the parts which are encoded separately.

    English contractions; letters, numbers or other characters, each with one
    space before them; white space, whose last character goes with what follows.
    Texts without characters beyond the basic plane are matched faster without
    the classes for those.
    """
    letter, number = _characters("L", beyond_basic), _characters("N", beyond_basic)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def parts_of(text: str) -> list[str]:
    return split_pattern(max(text, default="") > "\uffff").findall(text)


class RecentMemory:
    """A bounded memory that keeps what is used: the older half goes when the newer one is full."""

    def __init__(self, size: int = REMEMBERED) -> None:
        self.size = size
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def get(self, key: str) -> bytes | None:
        found = self.newer.get(key)
        if found is None and (found := self.older.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key: str, value: bytes) -> None:
        if len(self.newer) >= self.size:
            self.older, self.newer = self.newer, {}
        self.newer[key] = value


class TextEncoder:
    """Encodes whole texts with ``encode_part`` and remembers the ids of what occurs often.

    Ids are little-endian unsigned 32-bit numbers.  A single space between two
    visible characters always begins a new part, so a text is first cut there,
    and the ids of each piece are looked up before any pattern runs.
    """

    def __init__(self, encode_part: Callable[[str], Sequence[int]]) -> None:
        self.encode_part = encode_part
        self.memory = RecentMemory()

    def ids(self, text: str) -> bytes:
        if UNEVEN_SPACE.search(text):
            return b"".join(map(self._part, parts_of(text)))
        first, *rest = text.split(" ")
        pieces = [first, *[f" {p}" for p in rest]]
        known = self.memory.newer.get
        return b"".join([known(p) or self._piece(p) for p in pieces])

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece; a word with at most one mark after it needs no pattern."""
        word = piece[1:]
        if word.isalpha():
            return self._part(piece)
        if (ids := self.memory.get(piece)) is not None:
            return ids
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            ids = self._part(piece[:-1]) + self._part(piece[-1])
        else:
            ids = b"".join(map(self._part, parts_of(piece)))
        if len(piece) <= 32:
            self.memory.put(piece, ids)
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.memory.get(part)
        if ids is None:
            found = self.encode_part(part)
            ids = struct.pack(f"<{len(found)}I", *found)
            if len(part) <= 32:
                self.memory.put(part, ids)
        return ids


def numbers(ids: bytes) -> tuple[int, ...]:
    """Packed ids as numbers."""
    return struct.unpack(f"<{len(ids) // 4}I", ids)


@cache
def _worker_encoder(rank_file: str) -> tuple[TextEncoder, BytePairEncoder]:
    """One encoder for each Python worker; the rank file comes with the job."""
    encoder = BytePairEncoder(read_ranks(SparkFiles.get(rank_file)))
    return TextEncoder(lambda part: encoder.encode(part.encode())), encoder


def encode_texts(
    docs: DataFrame,
    rank_path: str,
    summarise: Callable[[tuple[int, ...], bytes], tuple],
    schema: str,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode and decode every whole text, and summarise both where they are made.

    ``rank_path`` is a rank file that the driver can read; Spark ships it to the
    executors.  ``summarise(ids, decoded)`` gives the fields of ``schema`` for one
    text.  Returns one row per input row: ``doc_id`` and the struct ``encoded``.
    Null and empty texts have no ids.  Texts are encoded each on its own, so
    nothing is shuffled.
    """
    docs.sparkSession.sparkContext.addFile(rank_path)
    name = rank_path.rpartition("/")[2]
    columns = [field.split(" ")[0] for field in schema.split(", ")]

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        texts, encoder = _worker_encoder(name)
        for batch in batches:
            found = (numbers(texts.ids(text)) for text in batch)
            yield pd.DataFrame([summarise(ids, encoder.decode(ids)) for ids in found], columns=columns)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    udf = F.pandas_udf(encode, schema)
    return docs.select(F.col(doc_id).alias("doc_id"), udf(whole_text(text)).alias("encoded"))


def ids_and_digest(ids: tuple[int, ...], decoded: bytes) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids as decimal numbers, and SHA-256 of the decoded bytes."""
    listed = ",".join(map(str, ids)).encode()
    return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()
