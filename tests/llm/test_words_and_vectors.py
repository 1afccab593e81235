"""Spelling forms, word encoding and hard negatives against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changefeed.llm import hard_negatives, spelling, word_bpe

RANDOM = random.Random(11)


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter parts two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def usual_forms(counts):
    """The forms of a vocabulary by comparing all pairs."""
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, f in form.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, f, root, counts[w], len(near[w]), counts[f] if f else None))
    return rows


@pytest.mark.parametrize("slice_size", [1 << 14, 7])
def test_spelling_forms_equal_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(spelling, "SLICE", slice_size)
    made = {"".join(RANDOM.choice("abé") for _ in range(RANDOM.randint(4, 8))) for _ in range(250)}
    counts = {w: RANDOM.choice([1, 2, 3, 4, 8, 8, 20, 50, 120]) for w in made}
    counts |= {"a" * n: 3 * n for n in (5, 6, 7, 300, 301)}
    words = [(w, "x") for w, n in counts.items() for _ in range(n)]
    rows = spark.createDataFrame([*words, (None, "x")], "word string, n string")
    got = {tuple(r) for r in spelling.spelling_forms(rows).collect()}
    assert got == usual_forms({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert spelling.spelling_forms(rows.limit(0)).isEmpty()


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Ab1ÉÀx y_Z漢q",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs("text")).collect()] == [["ab", "ÉÀx", "y", "z", "q"], [], []]


def test_word_encoding_equals_the_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [None, "", " \n", "It's an ENCODING, isn't it?!", "a<|endoftext|>b <|startoftext|>", "b" * 5000, "ΣΑΣ é 漢字🙂 1234"]
    texts += ["".join(RANDOM.choice("abe th'1\x1c\x85é") for _ in range(RANDOM.randint(1, 200))) for _ in range(200)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    encoded = word_bpe.encode_texts(rows, path)
    got = {r[0]: r for r in encoded.select("doc_id", "ids", word_bpe.decoded_text("ids", path)).collect()}
    digests = {r[0]: tuple(r) for r in word_bpe.text_digests(rows, path).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k][1] == ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[k][2] == decoded
        hashes = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)]
        assert digests[k] == (k, len(ids), *hashes)
    assert word_bpe.encode_texts(rows.limit(0), path).isEmpty()


def mined(rows, is_anchor, positives=5, negatives=10):
    """Hard negatives by scoring every pair."""
    whole = {
        i: (label, [int(256 * x // 1) for x in v])
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v)
    }
    out = set()
    for a in filter(is_anchor, whole):
        label, v = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fit = [r for r in scored if r[2] != label and -30 * s <= -100 * r[0] <= -90 * s][:negatives]
            out |= {(a, p, k, i, -s, -n) for k, (n, i, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("width,anchors_at_once", [(2, 1 << 14), (6, 5)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, width, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    rows = []
    for i in range(600):
        length = RANDOM.choice([0.2, 1.0, 3.0])
        rows.append((i, [length * RANDOM.gauss(0, 1) for _ in range(width)], RANDOM.randint(0, 3)))
    rows += [(600 + i, rows[3][1], i % 2) for i in range(60)]  # one common vector
    odd = [None, [float("nan")] * width, [None] * width, [float("inf")] * width]
    rows += [(700 + i, v, 1) for i, v in enumerate(odd)] + [(710, rows[0][1], None), (720, [0.0] * width, 1), (730, [1.0], 9)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("rank", F.lit("x"))
    exact = [(r[0], r[1], r[2]) for r in table.collect()]
    got = hard_negatives.hard_negatives(table, anchors=F.col("vec_id") % 10 == 0)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == mined(exact, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(table.limit(0), anchors=F.col("vec_id") % 10 == 0).isEmpty()
