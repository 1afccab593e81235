"""A class-based bigram language model whose classes come from exchange clustering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.sieve import may_hold, sieve_of
from changefeed.llm.text import whole_text
from changefeed.session import staged

#: Token that ends a text; no word can hold white space.
END = b"\n"
#: Added to every count of a word.
ADD = 0.1
CLASSES = 64
#: Contexts of a word: a class before it, a class after it, and from ``PAIRS`` on a class on either side.
PAIRS = 2 * CLASSES
CONTEXTS = PAIRS + CLASSES**2
#: Rounds of counting contexts and exchanging symbols between classes.
ROUNDS = 4
#: A word is looked up where it stands if it makes up this share of the tokens, so there are a million of them at most.
COMMON = 1e-6
#: The same share for a word or word ending to take part in the exchange: at most 32,768 of either.
EXCHANGED = 2.0**-15
#: Occurrences from which a word has its own class; rarer words take the class of their ending.
LEAST_COUNT = 8
#: Bytes of a word's ending, which stands for rare words in the classes.
ENDING = 3
#: Distinct words that a counting task holds before it hands them on.
HELD_WORDS = 500_000
#: Tokens whose contexts are counted at once; a longer text is counted alone.
HELD_TOKENS = 200_000


def tokens(text: str) -> list[bytes]:
    """Words with A-Z in lower case; bytes are lower-cased and split by exactly these rules."""
    return text.encode().lower().split()


def count_words(read: DataFrame) -> DataFrame:
    """How often each word and the end token occur in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) >= HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
            counts[END] += len(batch)
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    partial = read.select("text").mapInPandas(count, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Symbols:
    """Numbers for what has a class: endings, the words that take part in the exchange, and other frequent words.

    ``common`` gives a frequent word's symbol and the log10 of its raised count,
    ``endings`` the symbol of an ending, with the empty one for all rare endings.
    In the exchange, which has the first ``len(counts)`` symbols, a word without a
    part in it counts for its ending: ``parents``.  ``masses`` has a word's raised
    count, and for an ending that of the words that go by it.
    """

    common: dict[bytes, tuple[int, float]]
    endings: dict[bytes, int]
    counts: np.ndarray
    parents: np.ndarray
    masses: np.ndarray

    def ending(self, word: bytes) -> int:
        return self.endings.get(word[-ENDING:], 0)


def choose_symbols(vocabulary: DataFrame, total: int) -> Symbols:
    least = max(LEAST_COUNT, EXCHANGED * total)
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING - 1}, 1), {ENDING})")
    by_ending = (
        vocabulary.where((F.col("n") < least) & (F.col("word") != END))
        .withColumn("few", F.col("n") < LEAST_COUNT)
        .groupBy(ending.alias("ending"))
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("few"), F.col("n") + ADD).otherwise(0.0)).alias("mass"))
        .withColumn("ending", F.when(F.col("n") >= EXCHANGED * total, F.col("ending")).otherwise(F.lit(b"")))
        .groupBy("ending")
        .agg(F.sum("n").alias("n"), F.sum("mass").alias("mass"))
        .collect()
    )
    groups = sorted((bytes(r["ending"]), r["n"], r["mass"]) for r in by_ending)
    if not groups or groups[0][0] != b"":
        groups.insert(0, (b"", 0, 0.0))
    symbols = Symbols({}, {g[0]: k for k, g in enumerate(groups)}, np.zeros(0), np.zeros(0), np.zeros(0))
    frequent = vocabulary.where((F.col("n") >= COMMON * total) | (F.col("word") == END)).toPandas()
    if total == 0:
        frequent = pd.DataFrame({"word": [END], "n": [0]})
    counts, masses, parents = [float(g[1]) for g in groups], [g[2] + ADD for g in groups], list(range(len(groups)))
    # Those in the exchange come first.
    found = sorted(zip(map(bytes, frequent["word"]), frequent["n"].tolist()), key=lambda w: (w[0] != END, -w[1], w[0]))
    for word, n in found:
        symbol = len(parents)
        if n >= least or word == END:
            counts.append(float(n))
            parents.append(symbol)
            masses.append(n + ADD)
        elif n >= LEAST_COUNT:
            parents.append(symbols.ending(word))
            masses.append(n + ADD)
        else:
            symbol = symbols.ending(word)
        symbols.common[word] = symbol, float(np.log10(n + ADD))
    symbols.counts, symbols.masses = np.array(counts), np.array(masses)
    symbols.parents = np.array(parents, dtype=np.int32)
    return symbols


CODED = "row bigint, learn boolean, codes binary, known bigint, common_log double, place array<int>, word array<binary>"


def code_texts(read: DataFrame, symbols: Symbols) -> DataFrame:
    """Each text as the symbols of its tokens, with its rare words and their places.

    ``common_log`` sums the log10 of the raised counts of the common tokens.
    """
    numbers = {word: k for k, word in enumerate(symbols.common)}
    symbol_of = np.array([symbol for symbol, _ in symbols.common.values()], dtype=np.int32)
    log_of = np.array([log for _, log in symbols.common.values()])
    shared = read.sparkSession.sparkContext.broadcast((numbers, symbol_of, log_of, symbols.endings))
    schema = f"doc_id {read.schema['doc_id'].dataType.simpleString()}, {CODED}"
    columns = ["doc_id", "row", "learn", "codes", "known", "common_log", "place", "word"]

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, symbol_of, log_of, endings = shared.value
        for batch in batches:
            out = []
            for row, text_id, learn, text in zip(batch["row"], batch["doc_id"], batch["learn"], batch["text"]):
                words = [*tokens(text), END]
                held = np.array([numbers.get(word, -1) for word in words])
                codes = symbol_of[held]
                places = np.flatnonzero(held < 0)
                rare = [words[place] for place in places]
                codes[places] = [endings.get(word[-ENDING:], 0) for word in rare]
                logs = float(sum(log_of[held[held >= 0]].tolist()))
                out.append((text_id, row, learn, codes.tobytes(), len(words) - len(rare), logs, places, rare))
            yield pd.DataFrame(out, columns=columns)

    return read.mapInPandas(code, schema)


def joined(arrays: pd.Series, kind: type) -> np.ndarray:
    """Texts one behind the other, each closed by its end token."""
    return np.frombuffer(b"".join(arrays), dtype=kind)


def context_counts(coded: DataFrame, parents: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each symbol of the exchange follows and precedes each class; a text begins after an end token.

    The result has one figure for each symbol and class, whatever the size of
    the corpus.
    """
    size = len(classes) * CLASSES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(2 * size, dtype=np.int64)
        for batch in batches:
            codes = parents[joined(batch["codes"], np.int32)]
            if len(codes):
                before = np.roll(codes, 1)
                totals[:size] += np.bincount(codes * np.int64(CLASSES) + classes[before], minlength=size)
                totals[size:] += np.bincount(before * np.int64(CLASSES) + classes[codes], minlength=size)
        keys = np.flatnonzero(totals)
        yield pd.DataFrame({"key": keys, "n": totals[keys]})

    pairs = coded.select("codes").mapInPandas(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    table = pairs.toPandas()
    totals = np.zeros(2 * size)
    totals[table["key"].to_numpy(dtype=np.int64)] = table["n"].to_numpy()
    return totals[:size].reshape(-1, CLASSES), totals[size:].reshape(-1, CLASSES)


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(classes: np.ndarray, counts: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One sweep: every symbol moves to the class that raises the likelihood of the class bigrams most.

    ``after[s, c]`` counts symbol s behind class c, and ``before[s, c]`` in front of it.
    """
    classes = classes.copy()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, after)
    sizes = np.bincount(classes, counts, CLASSES)
    for s in np.argsort(-counts, kind="stable"):
        a, n = classes[s], counts[s]
        left, right = np.flatnonzero(after[s]), np.flatnonzero(before[s])
        pairs[left, a] = np.maximum(pairs[left, a] - after[s, left], 0)
        pairs[a, right] = np.maximum(pairs[a, right] - before[s, right], 0)
        sizes[a] -= n
        into, out = pairs[left, :], pairs[:, right]
        gain = (
            (_plogp(into + after[s, left][:, None]) - _plogp(into)).sum(axis=0)
            + (_plogp(out + before[s, right]) - _plogp(out)).sum(axis=1)
            - 2 * (_plogp(sizes + n) - _plogp(sizes))
        )
        b = a if gain[a] >= gain.max() - 1e-9 else int(gain.argmax())
        classes[s] = b
        pairs[left, b] += after[s, left]
        pairs[b, right] += before[s, right]
        sizes[b] += n
    return classes


def exchange_classes(coded: DataFrame, symbols: Symbols) -> np.ndarray:
    """Cluster the symbols of the exchange by the contexts that they have in ``coded``.

    At first each of the most frequent symbols is a class and the others share
    one; every round counts the contexts over all texts, then moves symbols.
    """
    counts = symbols.counts
    classes = np.full(len(counts), CLASSES - 1)
    classes[np.argsort(-counts, kind="stable")[: CLASSES - 1]] = np.arange(min(CLASSES - 1, len(counts)))
    for _ in range(ROUNDS):
        classes = exchange(classes, counts, *context_counts(coded, symbols.parents, classes))
    return classes


def transition_logs(pairs: np.ndarray) -> np.ndarray:
    """log10 probability of a class after a class, from how often each pair occurs."""
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    return np.log10((pairs + 10 * share) / (pairs.sum(axis=1, keepdims=True) + 10))


def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces of at most ``HELD_TOKENS`` tokens, or of one text."""
    for batch in batches:
        start, held = 0, 0
        for at, codes in enumerate(batch["codes"]):
            held += len(codes) // 4
            if held > HELD_TOKENS and at > start:
                yield batch.iloc[start:at]
                start, held = at, len(codes) // 4
        if start < len(batch):
            yield batch.iloc[start:]


def added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their counts, each key once."""
    keys, places = np.unique(np.concatenate([keys for keys, _ in counted]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([n for _, n in counted]), len(keys)).astype(np.int64)


def named(keys: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Counts by symbol and context, as rows."""
    return pd.DataFrame({"symbol": keys // (2 * CLASSES), "word": b"", "context": keys % (2 * CLASSES), "n": n})


def word_contexts(coded: DataFrame, exchanged: int, by_symbol: np.ndarray, classed: DataFrame) -> DataFrame:
    """How often each word outside the exchange stands behind and in front of each class.

    A frequent word is named by its ``symbol``, a rare one by ``word``; of the rare
    ones, those of ``classed`` are counted, and few others.  ``context`` is the class
    before a word, or ``CLASSES`` and the class after it.  A rare word seldom meets
    the same class twice, so both its neighbours are one context, from ``PAIRS`` on.
    """
    sought = sieve_of(classed, "word")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        among, held, size = sought.value, [], 0
        for piece in pieces(batches):
            codes = joined(piece["codes"], np.int32)
            classes = by_symbol[codes].astype(np.int32)
            before, after = np.roll(classes, 1), np.roll(classes, -1) + CLASSES
            # The last token of a text is followed by the next text, but no word stands there.
            own = np.flatnonzero(codes >= exchanged)
            keys = np.concatenate([codes[own] * np.int64(2 * CLASSES) + side[own] for side in (before, after)])
            held.append(np.unique(keys, return_counts=True))
            size += len(held[-1][0])
            if size > HELD_WORDS:
                held = [added_up(held)]
                size = len(held[0][0])
                if size > HELD_WORDS // 2:
                    yield named(*held.pop())
                    size = 0
            starts = np.cumsum([0, *(len(c) // 4 for c in piece["codes"])])
            both = PAIRS + before * CLASSES + after - CLASSES
            around = (both[start + places].tolist() for start, places in zip(starts, piece["place"]))
            met = (pair for words, contexts in zip(piece["word"], around) for pair in zip(words, contexts))
            counts = Counter(pair for pair in met if may_hold(among, pair[0]))
            rows = [(-1, word, context, n) for (word, context), n in counts.items()]
            yield pd.DataFrame(rows, columns=["symbol", "word", "context", "n"])
        if held:
            yield named(*added_up(held))

    found = coded.select("codes", "place", "word").mapInPandas(count, "symbol bigint, word binary, context bigint, n bigint")
    return found.groupBy("symbol", "word", "context").agg(F.sum("n").alias("n"))


def best_classes(contexts: DataFrame, transitions: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """Give each word the class in which its contexts are likeliest: ``symbol``, ``word``, ``class``.

    A word has at most one context for each class or pair of classes around it, so
    its list is short.
    """
    likelihoods = np.concatenate([transitions, transitions.T])
    in_class = np.log10(sizes + 1)

    def best(packed: pd.Series) -> pd.Series:
        flat = np.concatenate([*packed, np.zeros(0, np.int64)]).astype(np.int64)
        n, context = np.divmod(flat, CONTEXTS)
        first = np.repeat(np.arange(len(packed)), packed.map(len)) * (2 * CLASSES)
        both = context >= PAIRS
        before, after = np.divmod(context[both] - PAIRS, CLASSES)
        places = np.concatenate([(first + context)[~both], first[both] + before, first[both] + CLASSES + after])
        table = np.bincount(places, np.concatenate([n[~both], n[both], n[both]]), len(packed) * 2 * CLASSES)
        table = table.reshape(-1, 2 * CLASSES)
        n = table[:, :CLASSES].sum(axis=1, keepdims=True)
        return pd.Series((table @ likelihoods - n * in_class).argmax(axis=1))

    best.__annotations__ = {"packed": pd.Series, "return": pd.Series}
    packed = F.collect_list(F.col("n") * CONTEXTS + F.col("context"))
    grouped = contexts.groupBy("symbol", "word").agg(packed.alias("packed"))
    return grouped.select("symbol", "word", F.pandas_udf(best, "int")("packed").alias("class"))


def class_pairs(classed: DataFrame) -> np.ndarray:
    """How often each class follows each class; a text begins after an end token."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(CLASSES**2, dtype=np.int64)
        for batch in batches:
            classes = joined(batch["classes"], np.uint8).astype(np.int32)
            totals += np.bincount(np.roll(classes, 1) * CLASSES + classes, minlength=CLASSES**2)
        yield pd.DataFrame({"pair": np.arange(CLASSES**2), "n": totals})

    counted = classed.select("classes").mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = np.zeros(CLASSES**2)
    for pair, n in counted.collect():
        pairs[pair] = n
    return pairs.reshape(CLASSES, CLASSES)


def classes_of_texts(codes: Column, by_symbol: np.ndarray) -> Column:
    """The class of every token, one byte each."""
    small = by_symbol.astype(np.uint8)

    def look_up(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: small[np.frombuffer(c, dtype=np.int32)].tobytes())

    look_up.__annotations__ = {"codes": pd.Series, "return": pd.Series}
    return F.pandas_udf(look_up, "binary")(codes)


def with_rare_classes(classes: Column, moved: Column) -> Column:
    """``classes`` with those of rare words, given as place times ``CLASSES`` plus class."""

    def move(classes: pd.Series, moved: pd.Series) -> pd.Series:
        def one(text: bytes, places: np.ndarray | None) -> bytes:
            if places is None or not len(places):
                return text
            out = np.frombuffer(text, dtype=np.uint8).copy()
            out[places // CLASSES] = places % CLASSES
            return out.tobytes()

        return pd.Series([one(*pair) for pair in zip(classes, moved)], dtype=object)

    move.__annotations__ = {"classes": pd.Series, "moved": pd.Series, "return": pd.Series}
    return F.pandas_udf(move, "binary")(classes, moved)


def class_logs(classes: Column, transitions: np.ndarray, masses: np.ndarray, end: int) -> Column:
    """Number of tokens, and log10 of their class transitions, less that of the classes' raised counts."""
    steps = transitions - np.log10(masses)

    def score(classes: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(c, dtype=np.uint8) for c in classes]
        logs = [float(steps[np.concatenate([[end], c[:-1]]), c].sum()) for c in found]
        return pd.DataFrame({"n": [len(c) for c in found], "log": logs})

    score.__annotations__ = {"classes": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(score, "n bigint, log double")(classes)


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn a class bigram model from the documents where ``learn`` holds, and score all.

    A token's probability is that of its class after the class before it, times
    the word's share of the raised counts in its class.  The most frequent words
    and the word endings are clustered by exchange.  Every other word that
    occurs ``LEAST_COUNT`` times or more then takes the class that suits its own
    contexts best, and rarer words take that of their ending.  Each ending keeps
    a share for words never seen.

    Frequent words are looked up by a table of bounded size.  The others, whose
    number grows with the corpus, meet their counts and classes in a join.

    Returns one row per input row, repeated ids included: ``doc_id``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (the log10 probability by raised
    word counts alone) and ``score``.  Null and empty texts consist of the end
    token.  With nothing to learn from, every word counts as unseen.  An empty
    table gives an empty result.
    """
    read = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        whole_text(text).alias("text"),
    )
    vocabulary = staged(count_words(read.where("learn")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    symbols = choose_symbols(vocabulary, total)
    coded = staged(code_texts(read, symbols), "coded-texts")
    learned = coded.where("learn")

    exchanged = exchange_classes(learned, symbols)
    by_symbol = exchanged[symbols.parents]
    after, _ = context_counts(learned, symbols.parents, exchanged)
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, exchanged, after)
    uncommon = vocabulary.where((F.col("n") < COMMON * total) & (F.col("word") != END))
    contexts = word_contexts(learned, len(exchanged), by_symbol, uncommon.where(F.col("n") >= LEAST_COUNT))
    chosen = staged(best_classes(contexts, transition_logs(pairs), pairs.sum(axis=0)), "word-classes")
    common = chosen.where("symbol >= 0").select("symbol", "class").toPandas()
    by_symbol[common["symbol"].to_numpy(dtype=np.int64)] = common["class"].to_numpy()

    own = F.when(F.col("n") >= LEAST_COUNT, F.col("class"))
    words = staged(
        uncommon.join(chosen.where("symbol < 0").select("word", "class"), "word", "left").select("word", "n", own.alias("class")),
        "rare-words",
    )
    masses = np.bincount(by_symbol, symbols.masses, CLASSES)
    for c, mass in words.where("class IS NOT NULL").groupBy("class").agg(F.sum(F.col("n") + F.lit(ADD))).collect():
        masses[c] += mass
    rare = (
        coded.select("row", F.inline(F.arrays_zip("place", "word")))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADD))).alias("rare_log"),
            F.count("n").alias("rare_known"),
            F.collect_list(F.col("place").cast("long") * CLASSES + F.col("class")).alias("moved"),
        )
    )
    first = coded.select("row", "doc_id", "learn", "known", "common_log", classes_of_texts(F.col("codes"), by_symbol).alias("classes"))
    classed = staged(
        first.join(rare, "row", "left").select(
            "doc_id",
            "learn",
            (F.col("known") - F.lit(int(total == 0)) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))).alias("word_log"),
            with_rare_classes(F.col("classes"), F.col("moved")).alias("classes"),
        ),
        "classed-texts",
    )
    transitions = transition_logs(class_pairs(classed.where("learn")))
    end = int(by_symbol[symbols.common[END][0]])
    scored = classed.withColumn("class", class_logs(F.col("classes"), transitions, np.maximum(masses, ADD), end))
    base = F.col("word_log") - F.col("class.n") * float(np.log10(total + ADD * (distinct + 1)))
    return scored.select(
        "doc_id",
        F.col("class.n").alias("n_tokens"),
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("word_log") + F.col("class.log")).alias("score"),
    )
