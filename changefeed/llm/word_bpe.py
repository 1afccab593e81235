"""Byte-pair encoding of words with an end mark, and decoding."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changefeed.llm.text import whole_text

#: Text pieces in each of the two halves of a worker's memory.
REMEMBERED = 500_000
#: Characters of the texts that are encoded at once, a longer text by itself.
AT_ONCE = 2_000_000
#: White space as the tokenizer sees it, to which four control characters don't belong.
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
CONTROL = re.compile(r"[\x1c-\x1f]")


class PrefixEncoder:
    """Encodes many words at once by one table of merges.

    The encoding of a word's first symbols is the encoding of fewer symbols and
    one last token.  So the last token says all about a prefix, and words with
    a common prefix share the work on it: they form a trie, which is walked
    depth first.  At each node the last token is the one that ends there and
    stays apart from the token before it.

    The trie is kept as its sorted words.  That is the order in which a
    depth-first walk meets them, and what a word shares with the one before it
    is the path down to the node where they part.
    """

    def __init__(self, ids: dict[str, int], merges: Sequence[tuple[str, str]], end: str) -> None:
        self.end = end
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        if len(self.parts) < len(merges):
            raise ValueError("two merges make the same token")
        symbols = {t: i for t, i in ids.items() if t not in self.parts and len(t.removesuffix(end)) == 1}
        self.ids = dict(symbols)
        # A merge makes its token only where no earlier merge takes the parts away.
        for rank, (left, right) in enumerate(merges):
            if left in self.ids and right in self.ids and self._apart(left, right, rank):
                self.ids[left + right] = ids[left + right]
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}

    def _apart(self, left: str, right: str, until: float = float("inf")) -> bool:
        """Whether no merge of a rank below ``until`` joins two neighbouring tokens, or ends of them.

        Undoes the merges that made the two, the latest first, and looks at each
        pair of ends that existed side by side.  Of equal merges the left one
        comes first.
        """
        left_until = right_until = until
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank < until:
                return False
            left_made = self.ranks.get(self.parts.get(left), -1)
            right_made = self.ranks.get(self.parts.get(right), -1)
            if left_made > right_made:
                left, left_until = self.parts[left][1], left_made
            elif right_made >= 0:
                right, right_until = self.parts[right][0], right_made
            else:
                return True

    def _last_token(self, prefix: str, depth: int, end: str, last: list[str]) -> str:
        """The last token of a prefix of ``depth`` letters, given those of all shorter ones; ``end`` closes a word."""
        for start in range(max(0, depth - self.longest), depth):
            token = prefix[start:depth] + end
            if token in self.ids:
                pair = last[start], token
                apart = self.apart.get(pair)
                if apart is None:
                    apart = self.apart[pair] = not start or self._apart(*pair)
                if apart:
                    return token
        raise ValueError(f"no token for {prefix[depth - 1] + end!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its token ids, as little-endian 32-bit numbers."""
        last, path = [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for depth in range(len(last), len(word)):
                last.append(self._last_token(word, depth, "", last))
            path = word
            token, at, ids = self._last_token(word, len(word), self.end, last), len(word) + len(self.end), []
            while token:
                ids.append(self.ids[token])
                at -= len(token)
                token = last[at]
            yield word, struct.pack(f"<{len(ids)}i", *reversed(ids))


class TextEncoder:
    """Encodes whole texts by a tokenizer file, whose rules cut and write out the words.

    No word goes beyond white space, so each distinct piece between white space
    is cut into words once and its ids are remembered.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.words = PrefixEncoder(model["vocab"], list(map(tuple, model["merges"])), model["end_of_word_suffix"])
        self.rules = Tokenizer.from_file(path)
        self.tokens = tokens_by_id(spec)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.special = {text: struct.pack("<i", k) for text, k in special.items()}
        self.newer: dict[str, bytes] = dict(self.special)
        self.older: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """What stands between white space; the text of a special token is a piece of its own."""
        if self.marks.search(text):
            text = self.marks.sub(r" \g<0> ", text)
        return [p for p in SPACE.split(text) if p] if CONTROL.search(text) else text.split()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of ``pieces`` into the newer half of the memory; when it is full, the older half goes."""
        if len(self.newer) > REMEMBERED:
            self.older, self.newer = self.newer, dict(self.special)
        missing = pieces.difference(self.newer)
        self.newer.update({piece: self.older[piece] for piece in missing if piece in self.older})
        normal, split = self.rules.normalizer.normalize_str, self.rules.pre_tokenizer.pre_tokenize_str
        words = {piece: [word for word, _ in split(normal(piece))] for piece in missing.difference(self.newer)}
        ids = dict(self.words.encode({word for found in words.values() for word in found}))
        for piece, found in words.items():
            self.newer[piece] = b"".join([ids[word] for word in found])

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        start = size = 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= AT_ONCE or at == len(texts):
                cut = [self.pieces(t) for t in texts[start:at]]
                self.learn({piece for pieces in cut for piece in pieces})
                known = self.newer.__getitem__
                for pieces in cut:
                    yield np.frombuffer(b"".join(map(known, pieces)), dtype="<i4")
                start, size = at, 0


@cache
def _worker_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for each Python worker; the tokenizer file comes with the job."""
    return TextEncoder(SparkFiles.get(tokenizer_file))


def _encoded(text: str | Column, tokenizer_path: str, result: Callable, kind: str) -> Column:
    """``result(ids, encoder)`` for every whole text, as a column of type ``kind``."""
    SparkSession.active().sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rpartition("/")[2]

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _worker_encoder(name)
        for batch in batches:
            yield pd.Series([result(ids, encoder) for ids in encoder.encode(batch.tolist())], dtype=object)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(encode, kind)(whole_text(text))


def encode_texts(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text.

    ``tokenizer_path`` is a tokenizer file with a merge table and an end mark
    for words; Spark ships it to the executors.  The text of a special token
    becomes its id; none are added.  Returns one row per input row: ``doc_id``
    and ``ids``.  Null, empty and blank texts have no ids.  Texts are encoded
    each on its own, so nothing is shuffled.
    """
    ids = _encoded(text, tokenizer_path, lambda ids, encoder: ids, "array<int>")
    return docs.select(F.col(doc_id).alias("doc_id"), ids.alias("ids"))


def text_digests(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What tells two encodings apart, made where the ids are, so that these needn't travel.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the
    decimal ids with a space between them, and ``decoded_sha256`` of the text that they decode to.
    """

    def digest(ids: np.ndarray, encoder: TextEncoder) -> str:
        numbers = ids.tolist()
        listed, decoded = " ".join(map(str, numbers)), encoder.decode(numbers)
        return f"{len(numbers)} {sha256(listed.encode()).hexdigest()} {sha256(decoded.encode()).hexdigest()}"

    fields = F.split(_encoded(text, tokenizer_path, digest, "string"), " ")
    found = docs.select(F.col(doc_id).alias("doc_id"), fields.alias("f"))
    return found.select(
        "doc_id", F.col("f")[0].cast("bigint").alias("n_tokens"),
        F.col("f")[1].alias("ids_sha256"), F.col("f")[2].alias("decoded_sha256"),
    )


def tokens_by_id(spec: dict) -> list[str | None]:
    """The tokens of a tokenizer file in the order of their ids."""
    named = spec["model"]["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
    of = {k: token for token, k in named.items()}
    return [of.get(k) for k in range(max(of) + 1)]


def decoded_text(ids: str | Column, tokenizer_path: str) -> Column:
    """The tokens of ``ids`` with a space between them, end marks and special tokens included."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    # One constant for the whole vocabulary; Spark reads it once while it plans.
    tokens = F.from_json(F.lit(json.dumps(tokens_by_id(spec))), "array<string>")
    return F.array_join(F.transform(ids, lambda k: F.get(tokens, k)), " ")
