"""Grade texts with an ordinal cumulative-link regression on hashed words.

One weight vector, shared by all grades, turns a text into a score; ordered
thresholds cut the score into grades, with P(grade <= k) = sigmoid(threshold_k - score).
From that follow the expected grade and the tail probability of reaching a grade,
which selects documents.

A word counts as much as its evidence allows: the more clearly the rated texts that
hold it lie on one side of a threshold, the closer its weight comes to full size.

The model is fitted on a bounded sample of rated texts. Scoring runs over all texts,
each read whole.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.columns import restored, whole_row

#: Hashed weights, and the most rated texts that a fit uses.
WEIGHTS = 1 << 18
SAMPLE = 12_000
_PASSES, _BATCH, _RATE, _SHRINK = 12, 128, 0.15, 1e-3
#: Small sets get more passes, until the weights have moved about this often.
_STEPS = 1000
#: Evidence, as a squared z-score, at which a word counts half.
_HALF = 12

#: Everything but digits, letters and non-ASCII bytes parts words; A to Z are lower-cased.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-?!()")
_MARK_BYTES = bytes(c if 33 <= c < 127 and not chr(c).isalnum() else 32 for c in range(256))
_CAPITALS = bytes(range(65, 91))


def _level(share: float) -> int:
    return min(10, int(share * 10 + 0.5))


def features(text: str | None) -> set[bytes]:
    """The text's distinct words and runs of marks, and levels for its symbols, capitals, shouts and repeated words."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    words = data.translate(_WORD_BYTES).split()
    found = set(words)
    n = max(1, len(words))
    most = Counter(words).most_common(1)[0][1] if words else 0
    shares = {
        b"symbols": (len(data) - len(data.translate(None, _SYMBOLS))) / n,
        b"capitals": (len(data) - len(data.translate(None, _CAPITALS))) / max(1, len(data)),
        b"shouts": data.count(b"!") / n,
        b"distinct": len(found) / n,
        b"commonest": most / n,
    }
    found.update(data.translate(_MARK_BYTES).split())
    found.update(b"\x00%s %d" % (name, _level(share)) for name, share in shares.items())
    return found


def _slot(feature: bytes) -> int:
    return zlib.crc32(feature) % WEIGHTS


def _trusts(slots: list[np.ndarray], grades: np.ndarray, n_grades: int) -> np.ndarray:
    """How much each word counts, from 0 to 1, by how clearly the texts that hold it lie above or below a threshold.

    The text that speaks most for a word is left out, so no word counts on the word of one text.
    """
    counts, trusts = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for s in slots:
        counts[s] += 1
    for threshold in range(n_grades - 1):
        above, holding = grades > threshold, np.zeros(WEIGHTS)
        for s in (s for s, a in zip(slots, above) if a):
            holding[s] += 1
        share = above.mean() if len(above) else 0.0
        excess = holding - share * counts
        rest = np.maximum(np.abs(excess) - np.where(excess > 0, 1 - share, share), 0)
        evidence = rest**2 / (np.maximum(counts - 1, 1) * max(share * (1 - share), 1e-9))
        trusts = np.maximum(trusts, evidence**3 / (evidence**3 + _HALF**3))
    return trusts


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(slots: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Fit by stochastic gradient descent with a step size per weight; the same input gives the same model."""
    weights, squares = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-8)
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / max(1, len(grades)), 0.01, 0.99)
    cuts = np.log(shares / (1 - shares))
    trusts = _trusts(slots, grades, n_grades)
    slots = [s[trusts[s] > 0] for s in slots]
    chance = np.random.default_rng(7)
    passes = max(_PASSES, _STEPS // max(1, -(-len(slots) // _BATCH)))
    for step in range(passes):
        order = chance.permutation(len(slots))
        for at in range(0, len(order), _BATCH):
            rows = order[at : at + _BATCH]
            flat = np.concatenate([slots[r] for r in rows])
            row = np.repeat(np.arange(len(rows)), [len(slots[r]) for r in rows])
            score = np.bincount(row, weights[flat] * trusts[flat], minlength=len(rows))
            upto = 1 / (1 + np.exp(np.clip(score[:, None] - cuts[None, :], -50, 50)))
            upto = np.hstack([np.zeros((len(rows), 1)), upto, np.ones((len(rows), 1))])
            grade, here = grades[rows], np.arange(len(rows))
            high, low = upto[here, grade + 1], upto[here, grade]
            slope = (1 - high - low) / len(rows)
            used, inverse = np.unique(flat, return_inverse=True)
            change = trusts[used] * np.bincount(inverse, slope[row]) + _SHRINK * weights[used]
            squares[used] += change**2
            weights[used] -= _RATE * change / np.sqrt(squares[used]) / (1 + 3 * step / passes)
            width = np.maximum(high - low, 1e-6) * len(rows)
            push = np.zeros(n_grades + 1)
            np.add.at(push, grade + 1, -high * (1 - high) / width)
            np.add.at(push, grade, low * (1 - low) / width)
            cuts = np.maximum.accumulate(cuts - 0.5 * push[1:-1])
    return OrdinalModel(weights * trusts, cuts)


def train(rated: DataFrame, *, text_col: str = "text", grade_col: str = "grade", n_grades: int, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` rated texts, chosen by hash so that reruns agree.

    ``grade_col`` holds 0 to n_grades - 1; rows with a null or other grade are left out.
    Without rated texts every text gets the same grade.
    """

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique([_slot(f) for f in features(t)]).astype("<i4").tobytes(), na_action=None)

    grade = F.col(grade_col).cast("int")
    known = rated.where((grade >= 0) & (grade < n_grades)).select(F.col(text_col).alias("text"), grade.alias("grade"))
    chosen = known.orderBy(F.xxhash64("text"), "grade").limit(sample)
    rows = chosen.select(hashed("text").alias("slots"), "grade").collect()
    return fit([np.frombuffer(r["slots"], "<i4") for r in rows], np.array([r["grade"] for r in rows], np.int64), n_grades)


class _Known(dict):
    """Weights of the words met so far; forgets them all when full."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = float(self.weights[_slot(word)])
        return value


def grade_texts(docs: DataFrame, model: OrdinalModel, *, text_col: str = "text") -> DataFrame:
    """Add expected_grade and tails, the probabilities of reaching grade 1, 2, ...

    A null text is graded like an empty one. Repeated rows get equal grades.
    """
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def tails(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Known(shared.value.weights).__getitem__
        for texts in batches:
            scores = np.array([sum(map(known, features(t))) for t in texts], float)
            yield pd.Series(list(shared.value.tails(scores)))

    graded = docs.select(whole_row(docs).alias("doc")).withColumn("tails", tails(F.col("doc").getField(text_col)))
    return restored(graded, "doc", columns, F.aggregate("tails", F.lit(0.0), lambda a, p: a + p).alias("expected_grade"), "tails")
