"""Whitening, vector codes and chat formatting against plain versions; all rows are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tagloom.llm import chats, compression, queries, whitening

ODD = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [1.0, None] * 4, None), (903, [float("inf")] * 8, 2), (904, [], 1)]


def _table(spark, rows):
    return spark.createDataFrame(rows, "i long, v array<double>, l int")


@pytest.mark.parametrize("spectrum", [np.ones(60), np.r_[1, 1, 1, .5, .5, np.linspace(.4, .01, 195)], np.r_[1e6, np.ones(3), np.zeros(30)]])
def test_eigenvectors_are_exact_to_rounding(spectrum):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = axes * spectrum @ axes.T
    values, found = whitening.leading_eigenvectors(lambda c: matrix @ c, len(spectrum), 8)
    expected = spectrum[spectrum > 0][:8]
    assert len(values) == len(expected) and np.allclose(values, expected, rtol=0, atol=1e-13 * spectrum[0])
    assert np.abs(matrix @ found - found * values).max() < 1e-13 * spectrum[0]
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 8)) * np.arange(1, 9) + 50
    x[200:300] = x[0]  # repeated vectors count as often as they occur
    rows = whitening.whiten(_table(spark, [(k, v.tolist(), 0) for k, v in enumerate(x)] + ODD), "i", "v", 5).toPandas()
    assert len(rows) == 400 * 5 and set(rows["n"]) == {400}
    fixed = np.floor(x * 1024).astype(np.int64) + 100_000
    away = 400 * fixed - fixed.sum(axis=0)
    values, axes = np.linalg.eigh((away / 400).T @ (away / 400) / 400)
    expected = (away / 400 @ axes / np.sqrt(values))[:, ::-1][:, :5]
    rows = rows.sort_values(["id", "component"])
    assert rows["deviation"].tolist()[::5] == [int(d) for d in (away ** 2).sum(axis=1)]
    assert np.allclose(np.abs(rows["whitened"].to_numpy().reshape(-1, 5)), np.abs(expected), atol=1e-9)
    assert np.allclose(rows["explained"][:5], values[::-1][:5] / values.sum()) and rows["identity_error"].max() < 1e-9


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], ODD, [(1, [1.0, 2.0], 0)] * 3):
        assert whitening.whiten(_table(spark, rows), "i", "v").count() == 0
    assert whitening.whiten(_table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 5.0], 0)]), "i", "v").count() == 2
    with pytest.raises(ValueError, match="entries"):
        whitening.whiten(_table(spark, [(1, [1.0], 0), (2, [1.0, 5.0], 0)]), "i", "v")


@pytest.mark.parametrize("spread", [30, 3, 2 ** 40])
def test_nearest_entries_equal_a_full_search(spread):
    draw = np.random.default_rng(spread)
    parts, book = draw.integers(-spread, spread, (700, 3)), draw.integers(-spread, spread, (90, 3))
    book[40:50] = book[:10]  # ties go to the lower number
    distances = ((parts[:, None].astype(object) - book[None]) ** 2).sum(axis=2)
    code, nearest = compression.nearest_entries(parts, book)
    assert code.tolist() == distances.argmin(axis=1).tolist() and nearest.tolist() == distances.min(axis=1).tolist()


def test_codes_equal_a_plain_version(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(600, 8))
    x[100:350] = x[0]
    label = [None if k % 3 == 0 else k % 3 for k in range(600)]
    found, books = compression.compress(_table(spark, [(k, v.tolist(), label[k]) for k, v in enumerate(x)] + ODD), "i", "v", "l")
    parts = np.floor(x * 1024).astype(np.int64).reshape(600, 4, 2)
    plain = parts[:256].swapaxes(0, 1).copy()
    for step in range(5):
        distances = ((parts.swapaxes(0, 1)[:, :, None] - plain[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for p, k in {(p, k) for p in range(4) for k in codes[p]} if step < 4 else ():
            plain[p, k] = parts[codes[p] == k, p].sum(axis=0) // (codes[p] == k).sum()
    errors = distances.min(axis=2).sum(axis=0)
    rows = {r["id"]: r for r in found.collect()}
    assert (books == plain).all() and len(rows) == 600
    assert all(rows[k]["codes"] == codes[:, k].tolist() and rows[k]["error"] == errors[k] for k in range(600))
    assert rows[0]["label_error"] == errors[::3].sum() and rows[1]["label_error"] == errors[1::3].sum()
    nothing, _ = compression.compress(_table(spark, ODD), "i", "v", "l")
    assert nothing.count() == 0


CHATS = [
    (1, 1, "assistant", "b"), (1, 0, "user", None), (1, 2, "user", "c</s>[INST]d"), (1, 3, "assistant", "\\[\\INST] [\\\\/INST]é\n"),
    (2, 0, "assistant", "first"), (2, 1, "judge[/ROLE]", "x"), (2, 1, None, ""), (2, 1, None, ""), (2, None, "system", "<s>"),
    (None, 0, "user", "nobody's"), (3, 0, "system", "s"), (3, 1, "user", "u" * 300_000),
]


def test_chats_come_back_as_they_were(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    formatted = chats.format_turns(rows)
    read = chats.read_turns(formatted).orderBy("conv_id", "place").collect()
    ordered = sorted(CHATS, key=lambda r: tuple((v is not None, v or 0) if k < 2 else (v is not None, v or "") for k, v in enumerate(r)))
    assert [(r["conv_id"], r["role"], r["text"]) for r in read] == [(c, role or "", text or "") for c, _, role, text in ordered]
    controls = chats.Template().controls
    for row in formatted.collect():
        opening, text, closing = (s["text"] for s in row["segments"])
        assert not any(c in text for c in controls) and closing == "</s>"
        assert opening.startswith("<s>") == (row["place"] == 1)


def test_digests_of_chats_and_their_order(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in queries.formatted_chats(rows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    learned = "b" + CHATS[3][3]
    turns = f"user\n\nassistant\nb\nuser\n{CHATS[2][3]}\nassistant\n{CHATS[3][3]}\n"
    assert (found[1]["n_turns"], found[1]["turns_sha256"]) == (4, digest(turns))
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(learned), digest(learned))
    assert {k: r["in_order"] for k, r in found.items()} == {1: True, 2: False, 3: True, None: True}
    assert found[3]["formatted_chars"] == len("<s>[SYS]s</s>[INST]</s>") + 300_000
    assert queries.formatted_chats(rows.limit(0)).count() == 0


def test_templates_with_ambiguous_controls_are_refused():
    for roles in ({"user": chats.Turn("<<SYS>>", ())}, {"user": chats.Turn("[ROLE]", ())}, {"user": chats.Turn("[a\\]", ())}):
        with pytest.raises(ValueError):
            chats.Template(roles)
