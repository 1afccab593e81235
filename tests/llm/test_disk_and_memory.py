"""What document operators hold on disk and in memory while they run."""

import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from changefeed.llm import class_model, jaccard, packing, personal_data, toxicity
from tests.test_session import _copies


def test_grouping_keeps_no_texts_or_pairs(spark):
    known = set(_copies(spark).values())
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (2, f"{text} end"), (3, "other words"), (4, text)], "doc_id long, text string")
    groups = jaccard.similar_groups(docs)
    left = {name for name, p in _copies(spark).items() if p not in known}
    assert left == {"shingle-sets", "set-classes", "component-step"}
    assert {(r["doc_id"], r["component_id"]) for r in groups.collect()} == {(1, 1), (2, 1), (3, 3), (4, 1)}


def test_grouping_holds_keys_and_differences_in_parts(spark, monkeypatch):
    """The texts are changed copies of a few originals, made up for the test."""
    source = random.Random(11)
    texts = []
    for original in range(6):
        words = [f"o{original}w{k}" for k in range(80)]
        for edits in range(10):
            places = source.sample(range(80), edits)
            texts.append(" ".join(f"{w}e{edits}" if k in places else w for k, w in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {(r["doc_id"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()}
    held, staged = {"set-keys": [], "differences": []}, jaccard.staged

    def counted(df, job):
        copy = staged(df, job)
        if job in held:
            held[job].append(copy.select(F.explode("keys")).count() if job == "set-keys" else copy.count())
        return copy

    monkeypatch.setattr(jaccard, "staged", counted)
    monkeypatch.setattr(jaccard, "FEW_PAIRS", 1, raising=False)
    monkeypatch.setattr(jaccard, "FEW_DIFFERENCES", 600, raising=False)
    assert {(r["doc_id"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()} == want
    for rows in held.values():
        assert 0 < 2 * max(rows) < sum(rows)


def test_few_texts_are_split_into_tokens_at_once(monkeypatch):
    model = toxicity.ToxicityField(bias=-1.0)
    texts = pd.Series([f"word{k} " * (k % 5) for k in range(1201)])
    whole, sizes, score = toxicity.score_texts(texts, model, {}), [], toxicity.score_texts
    monkeypatch.setattr(toxicity, "score_texts", lambda part, *a: (sizes.append(len(part)), score(part, *a))[1])
    assert toxicity.score_in_parts(texts, model, {}).equals(whole)
    assert sum(sizes) == 1201 and max(sizes) <= 500


def test_texts_are_encoded_once_for_packing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    pieces = packing.tokenised_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 2048, keep_ids=True)
    assert pieces._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_terms_of_repeated_texts_are_handed_on_as_lists(spark):
    texts = ["one two three", "one two three", "two four", "two five"]
    read = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    terms = spark.createDataFrame([("one",), ("two",), ("three",), ("four",)], "term string")
    copied = spark.createDataFrame([(personal_data.text_id(texts[0]),)], "text_id binary")
    lists = [(sorted(zip(r["term"], r["n"]))) for r in personal_data.term_lists(read, terms, copied).collect()]
    assert sorted(lists) == [[("four", 1), ("two", 2)], *2 * [[("one", 1), ("three", 1), ("two", 1)]]]
    counts = {r["term"]: r["texts"] for r in personal_data.count_texts(read, terms, copied).collect()}
    assert counts == {"one": 1, "two": 3, "three": 1, "four": 1}


def test_contexts_are_counted_only_for_words_with_a_class(spark):
    codes = np.array([1, 0, 2, 0, 1], dtype=np.int32).tobytes()
    schema = "codes binary, place array<int>, word array<binary>"
    coded = spark.createDataFrame([(codes, [1, 3], [b"often", b"once"])], schema)
    classed = spark.createDataFrame([(b"often",)], "word binary")
    found = class_model.word_contexts(coded, 3, np.array([5, 6, 7]), classed).collect()
    around = class_model.PAIRS + 6 * class_model.CLASSES + 7
    assert [(r["symbol"], bytes(r["word"]), r["context"], r["n"]) for r in found] == [(-1, b"often", around, 1)]
