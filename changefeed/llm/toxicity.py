"""Toxic spans by a linear-chain conditional random field, and document scores from them."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import whole_text

#: A text is toxic from this score on.
TOXIC = 0.3
TOKEN = re.compile(r"\w+")
#: Hashed weights of the field; word beginnings of these lengths and the whole word have one each.
WEIGHTS = 1 << 18
PREFIXES = (4, 5)
#: At most so many labelled texts of each label are learned from, and none longer than so many characters.
SAMPLE_TEXTS = 1500
SAMPLE_CHARACTERS = 20_000
#: Tokens, counted up to the longest text's, that are scored at once; a longer text is scored by itself.
AT_ONCE = 250_000
#: Texts whose tokens are held at once.
TEXTS_AT_ONCE = 500
#: Tokens of one training sequence.
WINDOW = 64

SCORED = "score double, spans array<struct<kind:string,start:int,end:int>>"


def tokens_of(text: str) -> list[str]:
    """Tokens in lower case, found in the text as it is: lower-casing can split a letter in two."""
    lower = text.lower()
    return TOKEN.findall(lower) if len(lower) == len(text) else [t.lower() for t in TOKEN.findall(text)]


def features(word: str) -> list[int]:
    """Places of a word's weights: the word itself and its beginnings."""
    names = [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(name.encode()) % WEIGHTS for name in names]


@dataclass
class ToxicityField:
    """Two labels per token: 0 clean, 1 toxic.  ``weights`` give the log-odds of label 1 from the word."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(WEIGHTS, dtype=np.float32))
    bias: float = -20.0
    #: Log-potentials of neighbouring labels, by left and right label.
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def emission(self, word: str) -> float:
        return self.bias + float(self.weights[features(word)].sum())


def messages(emissions: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Log-odds that reach each token from its left, for sequences in rows, longest first."""
    out = np.zeros_like(emissions)
    t = np.exp(transition)
    for k in range(1, emissions.shape[1]):
        live = int(np.searchsorted(-lengths, -k, side="left"))
        odds = np.exp(np.clip(out[:live, k - 1] + emissions[:live, k - 1], -40, 40))
        out[:live, k] = np.log((t[0, 1] + odds * t[1, 1]) / (t[0, 0] + odds * t[1, 0]))
    return out


def backward(emissions: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Log-odds that reach each token from its right."""
    places = lengths[:, None] - 1 - np.arange(emissions.shape[1])
    turned = np.take_along_axis(emissions, np.maximum(places, 0), axis=1)
    return np.take_along_axis(messages(turned, lengths, transition.T), np.maximum(places, 0), axis=1)


def marginals(emissions: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Forward-backward probability of label 1 for every token."""
    odds = emissions + messages(emissions, lengths, transition) + backward(emissions, lengths, transition)
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def without_near_copies(texts: list[list[str]], toxic: list[bool]) -> tuple[list[list[str]], list[bool]]:
    """One of each group of near copies, which would make their chance words look telling.

    Near copies share the smallest or the largest hash of their word triples.
    """
    seen: set[int] = set()
    kept = []
    for tokens, label in zip(texts, toxic):
        triples = [zlib.crc32(" ".join(tokens[k : k + 3]).encode()) for k in range(max(1, len(tokens) - 2))]
        ends = {min(triples), -max(triples)}
        if seen.isdisjoint(ends):
            kept.append((tokens, label))
        seen |= ends
    return [t for t, _ in kept], [y for _, y in kept]


def label_words(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """The words that make documents toxic, by what sets toxic documents apart.

    A word counts if itself or one of its beginnings is in one of fifty toxic
    documents at least, and far more often in those than in clean ones.
    """
    counts = {True: Counter(), False: Counter()}
    for tokens, label in zip(texts, toxic):
        counts[label].update({f for word in set(tokens) for f in features(word)})
    n = {label: max(1, sum(t is label for t in toxic)) for label in (True, False)}
    marks = {
        f
        for f, c in counts[True].items()
        if c >= max(3, n[True] / 50) and c / n[True] > 20 * (counts[False][f] + 0.5) / n[False]
    }
    return {w for tokens in texts for w in set(tokens) if not marks.isdisjoint(features(w))}


def fit(texts: list[str], toxic: list[bool], rounds: int = 30, rate: float = 0.5) -> ToxicityField:
    """Train the field by gradient steps on the likelihood of the token labels.

    All windows take part.  Without any toxic text the field calls every token
    clean.
    """
    tokens, toxic = without_near_copies([tokens_of(text) for text in texts], toxic)
    bad = label_words(tokens, toxic)
    windows = [(t[k : k + WINDOW], y) for t, y in zip(tokens, toxic) for k in range(0, len(t), WINDOW)]
    if not bad or not windows:
        return ToxicityField()
    windows.sort(key=lambda w: -len(w[0]))
    lengths = np.array([len(w) for w, _ in windows])
    inside = np.arange(WINDOW) < lengths[:, None]
    truth = np.zeros((len(windows), WINDOW), dtype=bool)
    truth[inside] = [label and word in bad for w, label in windows for word in w]
    place: dict[str, int] = {}
    token_word = np.array([place.setdefault(word, len(place)) for w, _ in windows for word in w])
    lists = [features(word) for word in place]
    sizes = np.array([len(f) for f in lists])
    flat, owner = np.concatenate([np.array(f) for f in lists]), np.repeat(np.arange(len(lists)), sizes)

    weights, bias, transition = np.zeros(WEIGHTS), -5.0, np.zeros((2, 2))
    scale = np.full(WEIGHTS, 1.0)
    emissions, pairs = np.zeros(truth.shape), inside[:, 1:]
    label = np.array([0, 1])
    for _ in range(rounds):
        emissions[inside] = (bias + np.bincount(owner, weights[flat], len(lists)))[token_word]
        left, right = messages(emissions, lengths, transition), backward(emissions, lengths, transition)
        wrong = truth - 1 / (1 + np.exp(-np.clip(emissions + left + right, -40, 40)))
        slope = np.bincount(flat, np.bincount(token_word, wrong[inside], len(lists))[owner], WEIGHTS) - 0.01 * weights
        scale += slope**2
        weights += 2 * rate * slope / np.sqrt(scale)
        # The joint probability of neighbouring labels, from the messages on both sides.
        ahead, behind = (emissions + left)[:, :-1][pairs], (emissions + right)[:, 1:][pairs]
        joint = np.exp(
            np.clip(transition[:, :, None] + label[:, None, None] * ahead + label[None, :, None] * behind, -40, 40)
        )
        joint /= joint.sum(axis=(0, 1))
        seen = np.stack([truth[:, :-1][pairs], truth[:, 1:][pairs]])
        for a in (0, 1):
            for b in (0, 1):
                transition[a, b] += rate * float(((seen[0] == a) & (seen[1] == b)).mean() - joint[a, b].mean())
    return ToxicityField(weights.astype(np.float32), bias, transition)


def fit_on_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicityField:
    """Fit the field on a bounded sample of ``docs`` that ``labels`` (doc_id, toxic) marks.

    At most ``SAMPLE_TEXTS`` texts of each label are taken, in the order of a
    hash of their id.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS) for k in (0, 1)
    ]
    read = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    short = read.where(F.length("text") <= SAMPLE_CHARACTERS)
    rows = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])


def score_texts(texts: pd.Series, model: ToxicityField, known: dict[str, float]) -> pd.DataFrame:
    """Scores and toxic spans of a batch of texts; ``known`` remembers the emissions of words."""
    scores, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    tokens = [tokens_of(text) for text in texts]
    order = np.argsort([-len(t) for t in tokens], kind="stable")
    start = 0
    while start < len(order) and tokens[order[start]]:
        longest = len(tokens[order[start]])
        group = order[start : start + max(1, AT_ONCE // longest)]
        start += len(group)
        lengths = np.array([len(tokens[i]) for i in group])
        emissions = np.full((len(group), longest), -40.0)
        for row, i in enumerate(group):
            for word in {w for w in tokens[i] if w not in known}:
                known[word] = model.emission(word)
            emissions[row, : lengths[row]] = [known[w] for w in tokens[i]]
            if len(known) > 300_000:
                known.clear()
        p = marginals(emissions, lengths, model.transition)
        p[np.arange(longest) >= lengths[:, None]] = 0
        scores[group] = p.max(axis=1)
        for row in np.flatnonzero(p.max(axis=1) >= 0.5):
            i = group[row]
            found = [m for m, q in zip(TOKEN.finditer(texts.iloc[i]), p[row]) if q >= 0.5]
            spans[i] = [("toxic", m.start(), m.end()) for m in found]
    return pd.DataFrame({"score": scores, "spans": spans})


def score_in_parts(texts: pd.Series, model: ToxicityField, known: dict[str, float]) -> pd.DataFrame:
    """As :func:`score_texts`, but holding the tokens of few texts at once: they take many times the texts' memory."""
    parts = [texts.iloc[k : k + TEXTS_AT_ONCE] for k in range(0, len(texts), TEXTS_AT_ONCE)] or [texts]
    return pd.concat([score_texts(part, model, known) for part in parts], ignore_index=True)


def toxicity_of(text: str | Column, model: ToxicityField) -> Column:
    """``score`` and ``spans`` of a text column, as :func:`score_toxicity` gives them."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            yield score_in_parts(batch, model, known)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(score, SCORED)(whole_text(text))


def score_toxicity(docs: DataFrame, model: ToxicityField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: ``doc_id``, ``score`` (the highest marginal
    probability of a toxic token, 0 to 1) and ``spans`` (kind, start, end of the
    tokens that are likelier toxic than not).  Null and empty texts score 0.  An
    empty table gives an empty result.
    """
    scored = docs.select(F.col(doc_id).alias("doc_id"), toxicity_of(text, model).alias("s"))
    return scored.select("doc_id", "s.score", "s.spans")
