"""Operators on texts against plain versions; all texts are made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tagloom.llm import fingerprints, language, mixing, ngrams, pieces, preference, queries, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "A a\va", "é漢 #1\n\nx x x x x x x\nx x x x x x x", "b " * 3000, "one two\none two\n one two"]


def _texts(spark, texts):
    """Texts with ids, one of them null, and a column whose name is also a result's."""
    rows = [(k if k != 3 else None, t, "s") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_repetition_counts(spark):
    def plain(text):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))

    rows = _texts(spark, ODD).select("text", repetition.repetition(F.col("text")).alias("found")).collect()
    assert [tuple(r["found"])[:5] for r in rows] == [plain(r["text"]) for r in rows]
    assert repetition.keep_unrepetitive(_texts(spark, []).limit(0)).columns == ["doc_id", "text", "n_words"]


def test_pieces_equal_the_library(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    parts = [" ", "  ", "▁", "the", "a", "\n", "\x00", "é", "漢", "</s>", "<0x0A>"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(300)]
    ids = pieces.encode_pieces(F.col("text"), model)
    for r in _texts(spark, texts).select("text", ids.alias("ids"), pieces.decode_pieces(ids, model).alias("back")).collect():
        assert r["ids"] == whole.encode(r["text"] or "", add_eos=True)
        assert r["back"] == whole.decode(r["ids"])


def test_fingerprints_and_groups(spark):
    def plain(text):
        words = WORD.findall((text or "").lower())
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = [f"w{k}" for k in range(2000)]
    texts = ODD + [" ".join(base), " ".join(base[:-1]), " ".join(base[::-1]), " ".join(base)]
    rows = fingerprints.fingerprint_groups(_texts(spark, texts)).collect()
    by_id = {r["id"]: r for r in rows}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        if k != 3:
            assert by_id[k]["print"] % 2**64 == plain(text)
            near = [j for j, other in enumerate(texts) if j != 3 and bin(plain(text) ^ plain(other)).count("1") <= 4]
            assert by_id[k]["component_id"] <= min(near)
    kept = {r["doc_id"] for r in fingerprints.keep_one_of_each(_texts(spark, texts)).collect()}
    assert len(ODD) in kept and len(texts) - 1 not in kept


def test_language_model_scores(spark):
    texts = ["a b a b a c", "A b\na b d", None, "", "a a a a b"]
    model = ngrams.train(_texts(spark, texts).select("text"))
    tokens = [WORD.findall((t or "").lower()) + ["\n"] for t in texts]
    count = Counter(w for t in tokens for w in t)
    rows = _texts(spark, texts + ["unseen a"]).select(ngrams.text_scores(F.col("text"), model).alias("s")).collect()
    for row, words in zip(rows, [*tokens, ["unseen", "a", "\n"]]):
        base = sum(math.log10((count[w] + 1) / (model.tokens + len(count) + 1)) for w in words)
        assert row["s"]["n_tokens"] == len(words) and row["s"]["n_known"] == sum(count[w] > 0 for w in words)
        assert row["s"]["base_score"] == pytest.approx(base)
        assert row["s"]["score"] <= 0


def test_rising_sequences_find_every_value():
    values = np.unique(np.random.default_rng(0).integers(0, 10**9, 20_000)).astype(np.uint64)
    coded = ngrams.Rising(*ngrams.Rising.encode(values).values())
    assert (coded.at(np.arange(len(values))) == values).all()
    assert (coded.find(values) == np.arange(len(values))).all()
    missing = np.setdiff1d(values + np.uint64(1), values)
    assert (coded.find(missing) == -1).all()


def test_languages_held_out(spark):
    draw = random.Random(2)
    syllables = {"en": ["th", "ing", "wh", "ed"], "de": ["sch", "ung", "ie", "ß"], "fr": ["eau", "é", "oi", "que"]}
    make = lambda code: " ".join("".join(draw.choices(syllables[code], k=3)) for _ in range(30))
    rows = [(make(c), c) for c in syllables for _ in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    test = [(make(c), c) for c in syllables for _ in range(20)] + [(None, "und"), ("12 #", "und")]
    found = spark.createDataFrame(test, "text string, lang string") \
        .select("lang", language.identify(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] for r in found)


def test_texts_in_no_learned_language_are_dropped(spark):
    draw = random.Random(4)
    syllables = {"en": ["th", "ing", "wh", "ed"], "fr": ["eau", "é", "oi", "que"], "zh": ["的", "是", "不", "了"],
                 None: ["бж", "юл", "щи", "фы"]}
    rows = [(" ".join("".join(draw.choices(s, k=3)) for _ in range(30)), c) for c, s in syllables.items() for _ in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    kept = corpus_pipeline.language_id(spark, docs, "").groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in kept} == {"en": 40, "fr": 40, "zh": 40}


def test_documents_without_any_known_language_are_kept(spark):
    rows = [(1, "some plain words", None), (2, "des mots simples", None), (3, "12 #", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.language_id(spark, docs, "").collect()} == {1, 2}


def test_preferences_held_out(spark):
    draw = random.Random(3)
    good = lambda: " ".join(draw.choices(["plain", "words", "that", "read", "well"], k=60))
    bad = lambda: " ".join(w.upper() + "!!" for w in good().split())
    docs = spark.createDataFrame([(k, (good if k % 4 else bad)()) for k in range(200)] + [(900, None)], "id long, text string")
    measured = docs.select("id", preference.quality_measures(F.col("text")).alias("measures")).cache()
    labels = spark.createDataFrame([(k, k % 4 > 0) for k in range(100)], "id long, better boolean")
    scores = {r["id"]: r["score"] for r in preference.preference_scores(measured, labels).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 > 0) for k in range(100, 200))
    assert 0 <= scores[900] <= 1


def test_mix_reaches_targets(spark):
    draw = random.Random(4)
    rows = [(k, "x " * draw.randint(1, 200), ["a", "b", "c", None][k % 4]) for k in range(800)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert all(r["copies"] in (0, 1, 2) for r in own)
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)


def test_repeated_rows_keep_their_columns(spark):
    rows = [(k, "x " * (k % 9 + 1), "ab"[k % 2], k, -k) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, _id long")
    copies = {r["id"]: r["copies"] for r in mixing.mix_sources(docs).collect()}
    found = mixing.repeat_by_mix(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows for _ in range(copies[r[0]]))


def test_repeated_texts_do_not_unlearn_a_language(spark):
    draw = random.Random(6)
    syllables = {"en": ["th", "ing", "wh", "ed"], "fr": ["eau", "é", "oi", "que"]}
    make = lambda code: " ".join("".join(draw.choices(syllables[code], k=3)) for _ in range(30))
    for copied in range(3):
        # Made-up table: one text fills nearly all rows of a language.
        rows = [(make(c), c) for c in syllables for _ in range(40)] + [(f"the wh{copied} inged", "en")] * 6_000
        model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample=50)
        test = spark.createDataFrame([(make(c), c) for c in syllables for _ in range(20)], "text string, lang string")
        found = test.select("lang", language.identify(F.col("text"), model).alias("p")).collect()
        assert all(r["lang"] == r["p"]["lang_pred"] for r in found)


def test_many_languages_are_told_apart(spark):
    draw = random.Random(7)
    words = {f"l{k}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(30)] for k in range(30)}
    words |= {code: ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(30)] for code in ("en", "de", "fr", "es")}
    make = lambda code: " ".join(draw.choices(words[code], k=50))
    model = language.learn_languages(spark.createDataFrame([(make(c), c) for c in words for _ in range(3)], "text string, lang string"))
    found = spark.createDataFrame([(make(c), c) for c in words for _ in range(2)], "text string, lang string") \
        .select("lang", language.identify(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] for r in found)


def test_rows_that_share_an_id_are_mixed_one_by_one(spark):
    draw = random.Random(8)
    rows = [(k % 40 if k % 3 else None, "x " * draw.randint(1, 60), "ab"[k % 2], k) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long")
    target = {r["source"]: r["target"] for r in mixing.mix_sources(docs).collect()}
    found = mixing.repeat_by_mix(docs)
    assert found.columns == docs.columns
    found = found.collect()
    for source, words in target.items():
        assert sum(len(r["text"].split()) for r in found if r["source"] == source) == pytest.approx(words, rel=0.01)
    assert max(Counter(r["_row"] for r in found).values()) <= 2


@pytest.mark.parametrize("n", [1_000, 10 ** 7, 10 ** 10])
def test_close_fingerprints_share_a_mask(spark, monkeypatch, n):
    draw = np.random.default_rng(n)
    masks = fingerprints.block_masks(n, 4)
    assert len(masks) == {1_000: 5, 10 ** 7: 15, 10 ** 10: 35}[n]
    prints = draw.integers(0, 2 ** 63, 700)
    for k in range(300):  # made-up near copies, most of them close
        prints[400 + k] = prints[k] ^ sum(1 << int(b) for b in draw.choice(62, k % 6, replace=False))
    monkeypatch.setattr(fingerprints, "block_masks", lambda *_: masks)
    found = {r["print"]: r["component_id"] for r in fingerprints.near_copies(
        spark.createDataFrame(list(enumerate(prints.tolist())), "id long, print long")).collect()}
    label = np.arange(700)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    for _ in range(700):
        least = np.where(close, label, 700).min(axis=1)
        if (least == label).all():
            break
        label = least
    assert [found[p] for p in prints.tolist()] == label.tolist()


def test_long_words_are_not_kept(spark):
    table = pieces.WordTable(queries.piece_model())
    texts = ["短い" * 40_000, "plain words", "短い" * 40_000 + " plain"]
    found = [np.frombuffer(ids, np.int32).tolist() for ids in table.encode(texts)]
    assert found == [table.model.encode(t) for t in texts]
    assert sum(map(len, table.ids)) < 40


def test_word_tables_end_with_their_tasks(spark):
    @F.udf("int")
    def tables_left(_):
        import gc
        return sum(isinstance(x, pieces.WordTable) for x in gc.get_objects())

    texts = spark.range(64).select(F.concat(F.lit("some made-up words "), "id").alias("text"))
    assert texts.select(pieces.encode_pieces(F.col("text"), queries.piece_model()).alias("ids")).where("size(ids) < 2").isEmpty()
    assert spark.range(64).select(tables_left("id").alias("n")).agg(F.max("n")).first()[0] == 0


def test_features_leave_in_small_batches(spark):
    texts = [f"made-up text {k}" for k in range(1100)] + [None, ""]
    parts = list(language._feature_lists(iter([pa.array(texts)])))
    assert max(p.nbytes for p in parts) < 5_000_000
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").coalesce(1) \
        .select("k", language.letter_features(F.col("text")).alias("x")).orderBy("k").toPandas()["x"]
    assert np.array_equal(np.stack(found), language._features(pa.array(texts)))
