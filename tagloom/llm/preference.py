"""Text quality by pairwise ranking: scores under which preferred documents win against rejected ones.

The model is Bradley and Terry's: a document beats another with the logistic
of the difference of their scores.  Scores are linear in a few measures of the
text, so the loss of a pair depends on the difference of its measures alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import scan

SAMPLE_ROWS = 20_000
PAIRS_EACH = 8
PENALTY = 1e-3
QUANTILES = 400

#: Bytes by kind; each kind's share of a text is a measure.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?",
         b"#*$%&<>=@^~_+\\/{}[]`", b"|", b"\n")
_kind = np.full(256, len(KINDS), np.uint8)
for _k, _bytes in enumerate(KINDS):
    _kind[list(_bytes)] = _k
_kind[list(b" \t\v\f\r")] = len(KINDS) + 1


def _measures(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n, kinds = len(bounds) - 1, len(KINDS) + 2
    row_of = np.repeat(np.arange(n), np.diff(bounds))
    shares = np.bincount(row_of * kinds + _kind[text], minlength=n * kinds).reshape(n, kinds)[:, :-2] \
        / np.maximum(np.diff(bounds), 1)[:, None]
    starts, ends, row = scan.spans(text, bounds, scan.GAP[text])
    words = scan.hashes(text, starts, ends)
    count = np.bincount(row, minlength=n)
    per_word = lambda found, weights=None: np.bincount(found, weights, minlength=n) / np.maximum(count, 1)
    same = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]
    keys = words ^ scan.mix(np.arange(1, n + 1, dtype=np.uint64))[row]
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, row[first], times)
    return np.column_stack([shares, np.log1p(count), per_word(row, ends - starts) / 10, per_word(same),
                            per_word(row[first]), most / np.maximum(count, 1)])


N_MEASURES = len(KINDS) + 5


def quality_measures(text: Column) -> Column:
    """Shares of byte kinds, word count and word repetition of each whole text, as an array of doubles.

    Null and empty texts measure zero everywhere.
    """
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, N_MEASURES)), *(_measures(*s) for s in scan.slices(texts))])
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * N_MEASURES, found.ravel())

    return measure(text)


def _rank(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weights that maximise the likelihood of the preferences, by Newton's method.

    Every document of the smaller side meets several of the other, chosen by a fixed seed.
    """
    draw = np.random.default_rng(0)
    n = PAIRS_EACH * max(len(better), len(worse))
    gap = better[draw.permutation(n) % len(better)] - worse[draw.permutation(n) % len(worse)]
    scale = np.maximum(np.concatenate([better, worse]).std(axis=0), 1e-6)
    gap = gap / scale
    weights = np.zeros(gap.shape[1])
    for _ in range(50):
        lose = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = PENALTY * weights - gap.T @ lose / n
        curve = (gap * (lose * (1 - lose))[:, None]).T @ gap / n + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1, 3 / np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def _worth(measures: Column, weights: np.ndarray) -> Column:
    return sum((measures[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))


def preference_scores(measured: DataFrame, preferred: DataFrame, sample: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``score``: how likely the document wins against the one at the dividing quantile.

    ``measured`` has ``id`` and ``measures`` and should be a stored table;
    ``preferred`` has ``id`` and ``better``, true for documents that win against
    those where it is false.  About ``sample`` rows of either kind are used to fit
    the weights.  The dividing score is the quantile of all documents' scores
    that separates the fitted rows best; where several do, that in the widest gap.
    Without rows of both kinds every score is 0.5.
    """
    known = preferred.where("id IS NOT NULL AND better IS NOT NULL")
    counts = {r["better"]: r["count"] for r in known.groupBy("better").count().collect()}
    if len(counts) < 2:
        return measured.withColumn("score", F.lit(0.5))
    share = F.when(F.col("better"), min(1.0, sample / counts[True])).otherwise(min(1.0, sample / counts[False]))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * share)
    rows = measured.join(chosen, "id").select("better", "measures").toArrow()
    if not len(rows):
        return measured.withColumn("score", F.lit(0.5))
    better = rows["better"].to_numpy()
    measures = rows["measures"].combine_chunks().flatten().to_numpy().reshape(-1, N_MEASURES)
    order = np.lexsort([*measures.T, better])
    better, measures = better[order], measures[order]
    if better.all() or not better.any():
        return measured.withColumn("score", F.lit(0.5))
    weights = _rank(measures[better], measures[~better])
    steps = [k / QUANTILES for k in range(QUANTILES + 1)]
    marks = np.array(measured.select(F.percentile_approx(_worth(F.col("measures"), weights), steps, 20_000)).head()[0])
    cuts, gaps = (marks[1:] + marks[:-1]) / 2, np.diff(marks)
    worth = measures @ weights
    right = [(worth[better] >= c).mean() + (worth[~better] < c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(right, max(right)))
    cut = float(cuts[best[gaps[best].argmax()]])
    return measured.withColumn("score", 1 / (1 + F.exp(cut - _worth(F.col("measures"), weights))))
