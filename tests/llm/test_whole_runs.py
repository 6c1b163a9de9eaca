"""The whole corpus pipeline, and queries over a folder against plain versions; all texts are made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tagloom.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Letters that words of a made-up language use.
LETTERS = {"en": "aeioutnshr", "ru": "аеионтсрвл"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of documents in two languages from two sources, with copies, repetitive, short, empty and null texts."""
    draw = random.Random(3)
    vocabulary = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(400)] for lang, letters in LETTERS.items()}
    rows = {k: (" ".join(draw.choices(vocabulary[lang], k=80 + k % 40)), lang, "ab"[k % 3 == 0])
            for k, lang in ((k, ("en", "ru")[k % 2]) for k in range(300))}
    rows |= {1000 + k: rows[7] for k in range(40)}
    rows |= {2000: ("same three words " * 60, "en", "a"), 2001: ("too short", "en", "a"), 2002: ("", "en", None), 2003: (None, None, None)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, *row, 0) for k, row in rows.items()], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_pipeline_keeps_clean_documents_once_and_encodes_them(spark, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    folder, rows = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
    clean = list(range(300))
    assert kept["quality rules"] == kept["language ID"] == clean + list(range(1000, 1040))
    assert kept["SimHash near-dedup"] == clean
    model = sentencepiece.SentencePieceProcessor(model_proto=queries.piece_model())
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r["doc_id"] for r in found} <= set(clean)
    assert all(r["ids"] == model.encode(rows[r["doc_id"]][0], add_eos=True) and r["n_tokens"] == len(r["ids"]) for r in found)


def test_word_frequencies_equal_a_plain_count(spark, corpus):
    folder, rows = corpus
    tokens = {k: [WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), [None]] for k, (text, *_) in rows.items()}
    tokens = {k: words + end for k, (words, end) in tokens.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in rows}
    counts = Counter(t for k, found in tokens.items() if not held_out[k] for t in found)
    total = sum(counts.values())
    found = queries.text_probabilities(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(rows)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out[r["doc_id"]], len(own), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in own)
        smoothed = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r["base_score"] == pytest.approx(smoothed, rel=1e-9)


def test_mix_shares_targets_by_weight(spark, corpus):
    folder, rows = corpus
    sizes, weights = Counter(), {}
    for text, _, source in rows.values():
        sizes[source] += len(WORD.findall(text or ""))
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s))):
        weights[source] = (5, 2, 1)[k % 3]
    left, targets, free = 1.5 * sum(sizes.values()), {}, set(sizes)
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    taken = Counter()
    for r in queries.source_mix(spark, folder).collect():
        source = rows[r["doc_id"]][2]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 120 for s in sizes)
