"""Personal data, and the terms that give it away."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.sieve import may_hold, sieve_of
from changefeed.llm.text import WORD, whole_text
from changefeed.session import staged

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: All kinds, in the order in which spans with one start are listed.
KINDS = (*PATTERN_KINDS, "term")
#: Words on either side of an entity that are its context.
CONTEXT_WORDS = 10
#: Texts with the corpus's usual share of terms that are added to those of each entity.
USUAL_TEXTS = 1
#: Share of an entity's information that a term may reveal.
DISCLOSURE = 0.8
#: Distinct terms that a counting task holds before it hands them on.
HELD_TERMS = 500_000
#: Terms that it hands on in one row, unless they are those of one text.
LISTED_TERMS = 1_000

#: Marks that belong to no term when they stand at its ends.
MARKS = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""

SPANS = "array<struct<kind:string,start:int,end:int>>"
FOUND = f"text_id binary, spans {SPANS}, near array<struct<entity:string,term:string>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, found from their ``@`` so that long words cost no more than short ones."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data by pattern, in order of start and then of ``KINDS``."""
    found = [("email", a, b) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def tokens_and_covered(text: str, spans: list[tuple[str, int, int]]) -> tuple[list[re.Match], set[int]]:
    """The tokens of a text, and the numbers of those that a span touches."""
    tokens = list(re.finditer(WORD, text))
    starts = [m.start() for m in tokens]
    return tokens, {k for _, a, b in spans for k in _between(starts, a, b)}


def near_terms(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str]]:
    """Each entity with the terms in its context."""
    if not spans:
        return []
    tokens, covered = tokens_and_covered(text, spans)
    starts = [m.start() for m in tokens]
    out = set()
    for _, a, b in spans:
        inside = _between(starts, a, b)
        around = range(max(0, inside.start - CONTEXT_WORDS), min(len(tokens), inside.stop + CONTEXT_WORDS))
        terms = {tokens[k][0].strip(MARKS).lower() for k in around if k not in covered}
        out |= {(text[a:b].lower(), term) for term in terms if term}
    return sorted(out)


def _between(starts: list[int], a: int, b: int) -> range:
    """The tokens that a span touches."""
    return range(max(0, bisect_right(starts, a) - 1), bisect_left(starts, b))


def text_id(text: str) -> bytes:
    """A digest that equal texts share."""
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def terms_of(text: str) -> set[bytes]:
    """The distinct terms of a text: its words in lower case, without the marks around them.

    Bytes are split at exactly the white space that separates words.
    """
    marks = MARKS.encode()
    return {word.strip(marks) for word in set(text.lower().encode().split())} - {b""}


def term_at(token: re.Match) -> tuple[str, int, int]:
    """The term in a token, with its start and end in the text."""
    term = token[0].strip(MARKS)
    start = token.start() + len(token[0]) - len(token[0].lstrip(MARKS))
    return term.lower(), start, start + len(term)


def _scan(texts: pd.Series) -> pd.DataFrame:
    spans = [entity_spans(text) for text in texts]
    near = [near_terms(t, s) for t, s in zip(texts, spans)]
    return pd.DataFrame({"text_id": texts.map(text_id), "spans": spans, "near": near})


def term_lists(read: DataFrame, terms: DataFrame, copied: DataFrame) -> DataFrame:
    """Lists of ``terms`` and of the number of texts that hold each: ``source``, ``term``, ``n``.

    ``copied`` has the ids of texts that occur repeatedly.  Such a text has one
    list, whose ``source`` its copies share.  All others are added up where they
    are read.
    """
    sought, repeated = sieve_of(terms, "term"), sieve_of(copied, "text_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        among, copies = sought.value, repeated.value
        counts: Counter[bytes] = Counter()
        part, sums = TaskContext.get().partitionId(), 0

        def added_up() -> pd.DataFrame:
            nonlocal sums
            found = list(counts.items())
            lists = [found[k : k + LISTED_TERMS] for k in range(0, len(found), LISTED_TERMS)]
            rows = [
                (f"{part}:{sums + k}".encode(), [term.decode() for term, _ in some], [n for _, n in some])
                for k, some in enumerate(lists)
            ]
            sums += len(rows)
            counts.clear()
            return pd.DataFrame(rows, columns=["source", "term", "n"])

        for batch in batches:
            lists = []
            for text in batch["text"]:
                key = text_id(text)
                held = [term for term in terms_of(text) if may_hold(among, term)]
                if may_hold(copies, key):
                    lists.append((key, [term.decode() for term in held], [1] * len(held)))
                else:
                    counts.update(held)
                if len(counts) >= HELD_TERMS:
                    yield added_up()
            yield pd.DataFrame(lists, columns=["source", "term", "n"])
        yield added_up()

    return read.select("text").mapInPandas(count, "source binary, term array<string>, n array<bigint>")


def count_texts(read: DataFrame, terms: DataFrame, copied: DataFrame) -> DataFrame:
    """In how many distinct texts each of ``terms`` occurs, where ``copied`` has the ids of texts that occur repeatedly."""
    lists = term_lists(read, terms, copied).dropDuplicates(["source"])
    return lists.select(F.inline(F.arrays_zip("term", "n"))).groupBy("term").agg(F.sum("n").alias("texts"))


def revealing_terms(found: DataFrame, read: DataFrame) -> DataFrame:
    """The terms that reveal too much of an entity near which they stand.

    A term's disclosure is its pointwise mutual information with the entity as a
    share of the entity's own information: near 1 when the term occurs with that
    entity only.  Every pair is judged.  How often the entity's texts hold the
    term near it is estimated with ``USUAL_TEXTS`` more that hold it as often as
    the corpus does, so a term of few texts must be rarer to count.  All counts
    are of distinct texts, so copies neither prove nor hide anything.
    """
    texts = found.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"))
    total = float(texts.count())
    near = found.select("text_id", F.inline("near")).distinct()
    together = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
    of_entity = near.select("entity", "text_id").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("entities"))
    of_term = count_texts(read, near.select("term"), texts.where(F.col("copies") > 1))
    usual = F.col("texts") / F.lit(total)
    held = (F.col("together") + USUAL_TEXTS * usual) / (F.col("entities") + USUAL_TEXTS)
    shared = F.log2(held / usual)
    own = F.log2(F.lit(total) / F.col("entities"))
    return (
        together.join(of_entity, "entity")
        .join(of_term, "term")
        .where((own > 0) & (shared >= DISCLOSURE * own))
        .select("term")
        .distinct()
    )


def occurrences(read: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of ``terms`` in the texts, apart from those inside personal data: ``doc_id``, ``start``, ``end``."""
    sought = sieve_of(terms, "term")

    def find(texts: pd.Series) -> pd.Series:
        among = sought.value

        def places(text: str) -> list[tuple[str, int, int]]:
            held = {term.decode() for term in terms_of(text) if may_hold(among, term)}
            if not held:
                return []
            tokens, covered = tokens_and_covered(text, entity_spans(text))
            found = (term_at(m) for k, m in enumerate(tokens) if k not in covered)
            return [place for place in found if place[0] in held]

        return texts.map(places)

    find.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    places = F.pandas_udf(find, "array<struct<term:string,start:int,end:int>>")
    return read.select("doc_id", F.inline(places("text"))).join(terms, "term").select("doc_id", "start", "end")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every document, and every occurrence of the terms that reveal any of it.

    A term is judged where it stands within ``CONTEXT_WORDS`` of an entity; one
    that reveals an entity is marked in all texts, also in those without it.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of (kind,
    start, end) in code points, end exclusive.  Null and empty texts have none.
    Rows that repeat an id share the terms found in any of them.
    """
    scan = F.pandas_udf(_scan, FOUND)
    read = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    found = staged(read.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*"), "personal-data")
    revealing = staged(revealing_terms(found, read), "revealing-terms")
    terms = (
        occurrences(read, revealing)
        .select("doc_id", F.struct(F.lit("term").alias("kind"), "start", "end").alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("terms"))
    )
    every = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    keyed = F.transform(
        every,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return found.select("doc_id", "spans").join(terms, "doc_id", "left").select("doc_id", ordered.alias("spans"))


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with entities generalised to their kind and revealing terms removed."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], "" if kind == "term" else f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
