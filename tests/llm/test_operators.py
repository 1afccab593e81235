"""The document operators against plain Python versions, on small texts made up for these tests."""

import base64
import hashlib
import math
import os
import random
import time
from collections import Counter

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

import corpus_pipeline
from changefeed.llm import (
    byte_bpe,
    class_model,
    exact_dedup,
    jaccard,
    line_dedup,
    packing,
    personal_data,
    quality,
    secret_scan,
    toxicity,
)

RANDOM = random.Random(7)
WORDS = [f"w{k}x" for k in range(300)]
BASE = [RANDOM.choice(WORDS) for _ in range(60)]
#: Exact and near copies, ties, a null, blanks and one long text; extra columns carry names that operators use.
TEXTS = [
    " ".join(BASE),
    " ".join(BASE),
    "  ".join(BASE),
    " ".join([*BASE[:30], "changed", *BASE[31:]]),
    " ".join(RANDOM.choice(WORDS) for _ in range(3000)),
    None,
    "",
    " \n\t",
    "one",
    "one two",
    "ONE two",
    "ünï ©ode 漢字 🙂 text\n" + " ".join(BASE[:12]) + "\n" + " ".join([*BASE[:5], "other", *BASE[6:12]]),
]
SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        *(StructField(name, StringType()) for name in ("id", "hash", "row", "word", "kept", "line", "key")),
    ]
)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, *"abcdefg") for k, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return (text or "").encode().lower().split()


def test_exact_duplicates_keep_the_longest_original(docs, no_docs):
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert [got[k]["keep_id"] for k in range(8)] == [2, 2, 2, 3, 4, 7, 7, 7]
    assert got[0]["group_size"] == 3 and got[2]["kept"] and not got[0]["kept"]
    assert got[6]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).isEmpty()


def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch):
    source = random.Random(5)
    texts = ["".join(source.choice("ab \n") for _ in range(source.randint(0, 6))) for _ in range(300)]
    monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.substring(text, 1, 1).cast("binary"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault("".join(text.split()), []).append((-len(text), k))
    want = {k: (min(g)[1], len(g), min(g)[1] == k) for g in groups.values() for _, k in g}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want and len(got) == 300


def test_similar_groups_equal_all_pairs(docs, no_docs):
    for width, percent in ((3, 90), (5, 80), (1, 50)):
        sets = {}
        for k, text in enumerate(TEXTS):
            w = tokens(text)
            sets[k] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
        component = {k: k for k in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        component[a] = component[b] = min(component[a], component[b])
        got = jaccard.similar_groups(docs, width, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
            k: (len(sets[k]), component[k]) for k in sets
        }
    assert jaccard.similar_groups(no_docs).isEmpty()


def test_copies_that_their_original_does_not_link(spark):
    """Copies of changed copies are linked with each other, though the most typical text is too far from them."""
    source = random.Random(3)

    def changed(words, edits):
        words = list(words)
        for place in source.sample(range(len(words)), edits):
            words[place] = source.choice(WORDS)
        return words

    original = [source.choice(WORDS) for _ in range(120)]
    texts = [changed(original, edits) for edits in range(12) for _ in range(8)]
    texts += [changed(middle, edits) for middle in texts[-30:] for edits in (1, 1, 2, 3)]
    source.shuffle(texts)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80)):
        sets = [{tuple(t[i : i + width]) for i in range(len(t) - width + 1)} for t in texts]
        component = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((component[a], component[b]))
                    component = [low if c == high else c for c in component]
        assert len(set(component)) > 10
        got = jaccard.similar_groups(docs, width, percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(component))


def test_repeated_lines_go_and_the_earliest_stays(docs, no_docs):
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[0]["text"] == TEXTS[0] and got[1]["removed"] == [0] and got[3]["removed"] == [0]
    assert got[11]["removed"] == [2] and got[11]["text"] == "\n".join(TEXTS[11].split("\n")[:2])
    assert got[5]["text"] == "" and got[8]["removed"] == []
    assert line_dedup.remove_repeated_lines(no_docs).isEmpty()


def test_equal_lines_of_any_length_go(spark):
    long = " ".join(WORDS[:8])
    texts = [f"Contents\n\n漢字漢字漢字漢字漢字\n{long}", f"Contents\n\n \n漢字漢字漢字漢字漢字\nContent\n{long}", "two words\ntwo wordz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["removed"], r["text"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: ([], texts[0]), 1: ([0, 3, 5], "\n \nContent"), 2: ([], texts[2])}


def test_quality_counts_and_verdicts(spark, no_docs):
    line = "the same eight words stand in this line"
    texts = ["a b c d e a b c d e x", f"{line}\n{line}\n \n{line}", " ".join(WORDS[:50]), None, "### *** " * 20]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert got[0]["n_repeat_words"] == 10 and got[1]["n_dup_lines"] == 2 and got[1]["n_repeat_words"] == 24
    assert [got[k]["kept"] for k in range(5)] == [False, False, True, False, False]
    assert got[4]["n_symbols"] == 120 and got[3]["n_words"] == 0
    assert quality.judge(no_docs).isEmpty()


def test_encoding_equals_the_library_and_decodes_back(docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.read_ranks(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.BytePairEncoder(ranks)
    texts = byte_bpe.TextEncoder(lambda part: encoder.encode(part.encode()))
    letters = "aaab eEst's'll \n\t\r\x1c\x85\xa0éñ123½漢字🙂.,!_-"
    samples = ["".join(RANDOM.choice(letters) for _ in range(RANDOM.randint(0, 30))) for _ in range(3000)]
    for text in [*samples, "a" * 20_000, " " * 500, "ab" * 5000]:
        ids = byte_bpe.numbers(texts.ids(text))
        assert list(ids) == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    for r in byte_bpe.encode_texts(docs, path, byte_bpe.ids_and_digest, schema).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["encoded"]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_packing_fills_sequences_without_gaps(docs, no_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = packing.pack(docs, path, capacity=256, keep_ids=True).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for inside in places.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 256
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    assert len(places) <= sum(r["length"] for r in rows) // 256 + 2
    assert packing.pack(no_docs, path).isEmpty()


def test_secrets_by_pattern_and_by_structure():
    # All credentials here are made up for the test.
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    wrapped = base64.b64encode(b"password=abcdefghijklmnop").decode()
    key = base64.b64encode(b"\x30\x0e\x02\x01\x00\x04\x09" + b"k" * 9).decode()
    kinds = lambda text: [s[0] for s in secret_scan.secret_spans(text)]
    assert kinds(f"x {header}.eyJhIjoxfQ.c2ln y") == ["signed_token"]
    assert kinds(f"x {wrapped} y") == ["encoded_secret"]
    assert kinds(f"-----BEGIN PRIVATE KEY-----\n{key}\n-----END PRIVATE KEY-----")[0] == "private_key"
    assert secret_scan.secret_spans("é Token = 'abcdefabcdefabcdef'") == [("assign", 2, 29), ("hex", 11, 29)]
    assert kinds("token=short and plain internationalisations") == []
    assert secret_scan.mask_text("a password=abcdefghijkl b") == "a [ASSIGN] b"


def test_keys_over_several_lines():
    # The key is made up for the test: a version and two numbers in the structure of a private key.
    number = b"\x02\x81\x90" + b"k" * 144
    key = base64.b64encode(b"\x30\x82\x01\x29\x02\x01\0" + 2 * number).decode()
    lines = [key[k : k + 64] for k in range(0, len(key), 64)]
    assert len(lines[-1]) < 64
    for gap in ("\n", "\r\n", "\\n", "\\\\n", "\\r\\n", "\n    "):
        body = gap.join(lines)
        block = f"-----BEGIN PRIVATE KEY-----{gap}{body}{gap}-----END PRIVATE KEY-----"
        text = f'é {{"key": "{block}{gap}"}}'
        assert ("private_key", 11, 11 + len(block)) in secret_scan.secret_spans(text)
        assert secret_scan.mask_text(text) == f'é {{"key": "[PRIVATE_KEY]{gap}"}}'
        for end in ("", '"', f"{gap}Next line of the text"):
            assert secret_scan.secret_spans(f"é {body}{end}") == [("encoded_key", 2, 2 + len(body))]
        assert secret_scan.secret_spans(f'"{gap}{body}"') == [("encoded_key", 1 + len(gap), 1 + len(gap) + len(body))]
    assert secret_scan.secret_spans("\n".join(["internationalisations" * 3] * 3)) == []


def test_personal_data(spark, docs, no_docs):
    # All addresses and numbers here are made up for the test.
    text = "é a.b@c.example.org 10.0.0.255 10.0.0.256 or 4111 1111 1111 1111 or +1 (555) 010-0199."
    assert [(k, text[a:b]) for k, a, b in personal_data.entity_spans(text)] == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0199"),
    ]
    filler = lambda k: " ".join(WORDS[(7 * k + j) % 300] for j in range(12))
    rows = [(k, f"{filler(k)} bluebeard z@y.example.org {filler(k + 50)}") for k in range(4)]
    rows += [(k, filler(k)) for k in range(4, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        terms = [rows[r["doc_id"]][1][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"]
        assert terms == (["bluebeard"] if r["doc_id"] < 4 else [])
    assert personal_data.sanitise("ab z@y.example.org", [("term", 0, 2), ("email", 3, 18)]) == " [EMAIL]"
    assert personal_data.find_personal_data(docs).count() == len(TEXTS)
    assert personal_data.find_personal_data(no_docs).isEmpty()


def marked_terms(spark, texts):
    """The terms marked in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {
        r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"]
        for r in personal_data.find_personal_data(docs).collect()
    }


def test_a_term_beside_an_entity_that_occurs_once(spark):
    # The name and the address are made up for the test.
    common = " ".join(WORDS[:8])
    texts = [f"{common} bluebeard z@y.example.org {common}", *[f"{common} {k}" for k in range(400)]]
    found = marked_terms(spark, texts)
    assert found[0] == ["bluebeard"] and not any(found[k] for k in range(1, 401))


def test_copies_do_not_hide_a_revealing_term(spark):
    # The name and the address are made up for the test.
    common = " ".join(WORDS[:8])
    texts = [f"{common} bluebeard z@y.example.org {common}"] * 60 + [f"{common} {k}" for k in range(400)]
    found = marked_terms(spark, texts)
    assert all(found[k] == (["bluebeard"] if k < 60 else []) for k in range(460))


def test_a_revealing_term_is_marked_wherever_it_occurs(spark):
    # The name and the address are made up for the test.
    common = " ".join(WORDS[:12])
    texts = [f"bluebeard z@y.example.org {common} Bluebeard", f"{common} bluebeard", *[f"{common} {k}" for k in range(2000)]]
    found = marked_terms(spark, texts)
    assert found[0] == ["bluebeard", "Bluebeard"] and found[1] == ["bluebeard"] and not any(found[k] for k in range(2, 2002))


def test_marks_around_a_term_do_not_change_it(spark):
    # The name and the address are made up for the test.
    common = " ".join(WORDS[:8])
    texts = [f"(Bluebeard), {WORDS[0]},!! z@y.example.org -- {common}", f"{common} bluebeard. {WORDS[0]}", *[f"{common} {k}" for k in range(2000)]]
    found = marked_terms(spark, texts)
    assert found[0] == ["Bluebeard"] and found[1] == ["bluebeard"] and not any(found[k] for k in range(2, 2002))


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    # "Gruffle" and "snarkle" are made up as insults for the test.
    def text(k, toxic):
        words = [RANDOM.choice(WORDS) for _ in range(40)]
        if toxic:
            words[k % 40] = ("gruffle", "snarkler", "snarklest")[k % 3]
        return " ".join(words)

    rows = [(k, text(k, k % 3 == 0), int(k % 3 == 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    right = sum((scores[k] >= 0.3) == bool(label) for k, _, label in rows[400:])
    assert right >= 190
    assert toxicity.score_toxicity(docs, model).where("doc_id in (5, 6, 7) and score = 0").count() == 3
    assert toxicity.score_toxicity(no_docs, toxicity.ToxicityField()).isEmpty()


def test_all_toxic_documents_leave_the_corpus(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(k, "text") for k in range(10)], "doc_id long, text string")
    monkeypatch.setattr(toxicity, "fit_on_labels", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "toxicity_of", lambda text, model: F.struct((F.col("doc_id") / 10).alias("score")))
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in left) == [0, 1, 2]


def test_language_model_beats_word_counts_on_held_out_texts(spark, docs, no_docs):
    groups = [WORDS[:100], WORDS[100:200], WORDS[200:]]
    rows = [(k, " ".join(RANDOM.choice(groups[j % 3]) for j in range(60))) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scored = class_model.score_texts(table, learn=F.col("doc_id") < 300).where("doc_id >= 300")
    row = scored.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base"), F.min("n_tokens")).first()
    assert row["model"] > row["base"] + 1000 and row[2] == 61
    assert class_model.score_texts(docs, learn=F.lit(False)).where("n_known = 0").count() == len(TEXTS)
    assert class_model.score_texts(no_docs, learn=F.lit(True)).isEmpty()


def test_rare_words_score_the_same_from_the_join(spark, monkeypatch):
    """Where a word's count and class are looked up doesn't change a score, and the raised counts are those of the words."""
    groups = [WORDS[:100], WORDS[100:200], WORDS[200:]]
    source = random.Random(11)
    texts = [" ".join(source.choice(groups[j % 3][: 5 + k % 95]) for j in range(source.randint(0, 40))) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(class_model, "EXCHANGED", 0.005)
    results = []
    for share, held in ((0, 10**6), (0, 50), (0.004, 50)):
        monkeypatch.setattr(class_model, "COMMON", share)
        monkeypatch.setattr(class_model, "HELD_TOKENS", held)
        monkeypatch.setattr(class_model, "HELD_WORDS", held)
        rows = class_model.score_texts(docs, learn=F.col("doc_id") < 250).orderBy("doc_id").collect()
        results.append([(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in rows])
    assert all(a == pytest.approx(b) for other in results[1:] for a, b in zip(results[0], other, strict=True))
    counts = Counter(word for text in texts[:250] for word in [*tokens(text), b""])
    total, distinct = sum(counts.values()), len(counts)
    for text, row in zip(texts, results[0], strict=True):
        words = [*tokens(text), b""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert row[:4] == (len(words), sum(w in counts for w in words), total, pytest.approx(base))


def test_public_keys_and_odd_token_headers_are_no_secrets():
    # Keys and tokens are made up for the test.
    number = b"\x02\x81\x90" + b"k" * 144
    public = base64.b64encode(b"\x30\x82\x01\x26" + 2 * number).decode()
    field = b"\0\0\0\x07ssh-rsa"
    assert secret_scan.secret_spans(f"a {public} ssh-rsa {base64.b64encode(field * 3).decode()}") == []
    nested = base64.urlsafe_b64encode(b'{"a":' + b"[" * 100_000).decode().rstrip("=")
    assert secret_scan.secret_spans(f"{nested}.eyJh.b") == []
    start = time.perf_counter()
    assert secret_scan.secret_spans("eyJ" * 300_000) == []
    assert time.perf_counter() - start < 20


def test_toxic_offsets_behind_letters_that_grow_in_lower_case():
    model = toxicity.ToxicityField()
    model.weights[toxicity.features("gruffle")] = 20.0
    text = "\u0130stanbul is a gruffle city"
    found = toxicity.score_texts(pd.Series([text]), model, {})["spans"][0]
    assert [text[a:b] for _, a, b in found] == ["gruffle"]


def test_special_token_text_is_one_id(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = spark.createDataFrame([(1, "a<|endoftext|> b's  c" + " " * 9)], "doc_id bigint, text string")
    packed = packing.pack(rows, path, keep_ids=True).first()
    ids = Tokenizer.from_file(path).encode(rows.first()["text"], add_special_tokens=False).ids
    assert list(memoryview(packed["ids"]).cast("I")) == [*ids, 0]
