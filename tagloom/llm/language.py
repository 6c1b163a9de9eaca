"""Language identification in two steps: the family first, then the languages within it.

Every step decides between pairs of classes with linear support vector
machines over hashed letter sequences.  Related languages are thus told apart
by machines that saw nothing but those languages.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm import scan
from tagloom.session import cut_lineage

UNDETERMINED = "und"
DIMENSIONS = 2048
SAMPLE_PER_LANGUAGE = 1_000
ROUNDS = 300
PENALTY = 1e-3
#: Classes whose texts one task gets at a time, or twice as many where it tells two such groups apart.
CLASSES_AT_ONCE = 8
#: Features of so many texts leave a task at a time; they take 8 KB each, often more than the text.
TEXTS_AT_ONCE = 512

#: Families of common languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("ar", "he", "mt"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_letter = np.full(256, 32, np.uint8)
_letter[128:] = np.arange(128, 256)
_letter[97:123] = np.arange(97, 123)
_letter[65:91] = np.arange(97, 123)


def _features(texts: pa.Array) -> np.ndarray:
    """Square roots of the counts of hashed two- and three-byte sequences of letters, of length one per text."""
    parts = [np.zeros((0, DIMENSIONS), np.float32)]
    for text, bounds in scan.slices(texts, most=TEXTS_AT_ONCE):
        n = len(bounds) - 1
        row = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))
        code = _letter[text].astype(np.uint32)
        counts = np.zeros(n * DIMENSIONS, np.int64)
        for length in (2, 3):
            code_ = sum(code[k:len(code) - length + 1 + k] << np.uint32(8 * k) for k in range(length))
            place = ((code_ + np.uint32(length)) * np.uint32(2654435761)) >> np.uint32(21)
            whole = row[:len(code_)] == row[length - 1:]
            counts += np.bincount((row[:len(code_)] * DIMENSIONS + place)[whole], minlength=len(counts))
        found = np.sqrt(counts.reshape(n, DIMENSIONS)).astype(np.float32)
        parts.append(found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9))
    return np.concatenate(parts)


def _feature_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found = _features(texts[at:at + TEXTS_AT_ONCE])
            yield pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * DIMENSIONS, found.ravel())


def letter_features(text: Column) -> Column:
    """The hashed letter sequences of each whole text; null and empty texts have zeros."""
    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _feature_lists(batches)

    return features(text)


def _separate(x: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Weights and offset of a linear support vector machine (squared hinge loss, both sides weigh the same)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    side = side.astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(ROUNDS):
        short = np.maximum(0, 1 - side * (x @ ahead))
        step = ahead - np.float32(1 / (4 + PENALTY)) * (np.float32(PENALTY) * ahead - 2 * ((share * side * short) @ x))
        ahead = step + np.float32(k / (k + 3)) * (step - weights)
        weights = step
    return weights


class LanguageModel:
    """Families, their languages, and one machine for every pair of classes at either step."""

    def __init__(self, languages: list[str]) -> None:
        known = {code: family for family, codes in FAMILIES.items() for code in codes}
        self.families: dict[str, list[str]] = {}
        for code in sorted(languages):
            self.families.setdefault(known.get(code, code), []).append(code)
        self.steps = [list(self.families), *self.families.values()]
        self.pairs = [(step, a, b) for step, classes in enumerate(self.steps) for a, b in combinations(range(len(classes)), 2)]
        self.weights = np.zeros((len(self.pairs), DIMENSIONS + 1), np.float32)

    def places(self) -> list[tuple[str, int, int, int]]:
        """Every language's class in the step between families and in that within its own, and how many languages share it."""
        return [row for family, (name, codes) in enumerate(self.families.items()) for k, code in enumerate(codes)
                for row in ((code, 0, family, len(codes)), (code, family + 1, k, 1))]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and how sure both steps are, from 0 (undecided) to 1.

        A step with a single class has nothing to decide and leaves the score as it is.
        """
        wins = 1 / (1 + np.exp(-4 * (x @ self.weights[:, :-1].T + self.weights[:, -1])))

        def choose(step: int, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
            if len(classes) == 1:
                return np.zeros(len(x), int), np.ones(len(x))
            votes = np.zeros((len(x), len(classes)))
            for k in range(bisect_left(self.pairs, (step,)), bisect_left(self.pairs, (step + 1,))):
                _, a, b = self.pairs[k]
                votes[:, a] += wins[:, k]
                votes[:, b] += 1 - wins[:, k]
            # The best of undecided votes has a mean of one half.
            return votes.argmax(axis=1), np.maximum(0, 2 * votes.max(axis=1) / (len(classes) - 1) - 1)

        family, sure = choose(0, list(self.families))
        language = np.full(len(x), UNDETERMINED, object)
        for k, codes in enumerate(self.families.values()):
            of = family == k
            best, within = choose(k + 1, codes)
            language[of] = np.array(codes, object)[best[of]]
            sure = np.where(of, sure * within, sure)
        return language, sure


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                    sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``sample`` different texts of every language that ``labelled`` has, or on all if there are fewer.

    Rows without a language or text teach nothing.  Texts are chosen by their
    hash, each once however often it occurs.  Families are told apart by as many texts as single languages are.  A task
    gets the texts of a few classes and fits the machines between them; only their weights reach the driver.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna() \
        .withColumn("hash", F.xxhash64("text"))
    by_hash = Window.partitionBy("language").orderBy("hash")
    chosen = cut_lineage(rows.select("language", "hash").distinct()
                         .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample), "chosen-texts")
    # One row for each language.
    model = LanguageModel([r[0] for r in chosen.select("language").distinct().collect()])
    if not model.pairs:
        return model
    spark = labelled.sparkSession
    places = spark.createDataFrame(model.places(), "language string, step int, class int, languages int")
    groups = spark.createDataFrame([(step, (len(classes) - 1) // CLASSES_AT_ONCE) for step, classes in enumerate(model.steps)
                                    if len(classes) > 1], "step int, last int")
    texts = rows.join(chosen, ["language", "hash"]).groupBy("language", "hash").agg(F.first("text").alias("text"), F.first("place").alias("place"))
    group, other = F.floor(F.col("class") / CLASSES_AT_ONCE).cast("int"), F.explode(F.sequence(F.lit(0), "last"))
    dealt = cut_lineage(texts.select("language", "place", letter_features(F.col("text")).alias("x")), "text-features") \
        .join(F.broadcast(places), "language").where(F.col("place") <= F.ceil(F.lit(sample) / F.col("languages"))) \
        .join(F.broadcast(groups), "step").select("step", "class", "x", group.alias("group"), other.alias("other")) \
        .select("step", "class", "x", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"))
    number = {pair: k for k, pair in enumerate(model.pairs)}

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        step, low, high = (int(rows[c].iloc[0]) for c in ("step", "low", "high"))
        x, classes, found = np.stack(rows["x"].to_numpy()), rows["class"].to_numpy(), []
        for a, b in combinations(np.unique(classes).tolist(), 2):
            if (a // CLASSES_AT_ONCE, b // CLASSES_AT_ONCE) == (low, high):
                mine = (classes == a) | (classes == b)
                found.append((number[step, a, b], _separate(x[mine], np.where(classes[mine] == a, 1, -1))))
        return pd.DataFrame(found, columns=["pair", "weights"])

    for row in dealt.groupBy("step", "low", "high").applyInPandas(fit, "pair int, weights array<float>").collect():
        model.weights[row["pair"]] = row["weights"]
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of the text's language (``lang_pred``) and ``score``, from 0 to 1.

    Null texts, and texts without a letter, are undetermined with score 0; so
    is every text if the model knows no language.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(_features(texts[at:at + 2048])) for at in range(0, len(texts), 2048)]
        names, scores = (np.concatenate(x) for x in zip(*found)) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.families:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float, text: str = "text") -> DataFrame:
    """The rows whose language is determined with at least this score, with their columns as they were.

    If the model knows no language, nothing speaks against a text that has letters, and it is kept.
    """
    if not model.families:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = identify(F.col(text), model)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least_score))
