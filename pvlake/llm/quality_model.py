"""Text quality as a logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 18
#: Bytes of a text hashed at a time; a word across a boundary counts as two.
BLOCK = 1 << 20

_SPACE, _LETTER, _SIGN = 0, 1, 2
_KINDS = np.array([_LETTER if chr(c).isalpha() or c > 127 else _SPACE if chr(c) in " \t\n\v\f\r" else _SIGN for c in range(256)], np.uint8)
_STEP = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2^64
_POWERS = np.cumprod(np.full(BLOCK, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(_STEP, -1, 1 << 64), np.uint64))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(0xC2B2AE3D27D4EB4F)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of letters and each other sign or digit in a block of bytes."""
    kinds = _KINDS[data]
    starts = np.flatnonzero((kinds > 0) & ((kinds == _SIGN) | (np.diff(kinds, prepend=_SPACE) != 0)))
    ends = np.flatnonzero((kinds > 0) & ((kinds == _SIGN) | (np.diff(kinds, append=_SPACE) != 0)))
    sums = np.cumsum((data.astype(np.uint64) + _MIX) * _POWERS[:len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = (sums[ends] - before) * _INVERSES[starts] * _MIX
    return (hashes ^ (hashes >> np.uint64(29))) * _MIX


def features(text: bytes | None, bits: int = HASH_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of a UTF-8 text: slots, and counts scaled to length one.

    A word followed by itself is one and the same bigram for every word.
    """
    data, used, counts = np.frombuffer(text or b"", np.uint8), np.zeros(0, np.int32), np.zeros(0)
    at, last = 0, np.zeros(0, np.uint64)
    while at < len(data):
        end = at + BLOCK
        if end < len(data) and len(gaps := np.flatnonzero(_KINDS[data[at:end]] == _SPACE)):
            end = at + int(gaps[-1]) + 1  # a block ends between words
        new = _word_hashes(data[at:end])
        one = np.concatenate([last, new])  # the word before this block begins its first bigram
        two = np.where(one[1:] == one[:-1], _REPEATED, (one[:-1] * _MIX + one[1:]) * _REPEATED)
        found, n = np.unique((np.concatenate([new, two]) >> np.uint64(64 - bits)).astype(np.int32), return_counts=True)
        if at:
            found, where = np.unique(np.concatenate([used, found]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n]), len(found))
        used, counts, at, last = found, n, end, one[-1:]
    return used, counts / max(1.0, float(np.sqrt(np.square(counts, dtype=np.float64).sum())))


@dataclass
class FollowTheRegularisedLeader:
    """Logistic regression with per-coordinate rates and L1/L2 penalties, trained one example at a time."""

    bits: int = HASH_BITS
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << self.bits) + 1)
        self.n = np.zeros((1 << self.bits) + 1)

    def _weights(self, slots: np.ndarray) -> np.ndarray:
        z = self.z[slots]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(self.n[slots])) / self.alpha + self.l2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, 1 << self.bits), np.append(values, 1.0)  # the intercept
        w = self._weights(slots)
        g = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        sigma = (np.sqrt(self.n[slots] + g * g) - np.sqrt(self.n[slots])) / self.alpha
        self.z[slots] += g - sigma * w
        self.n[slots] += g * g

    def weights(self) -> np.ndarray:
        """One weight per slot, the intercept last."""
        return self._weights(np.arange(len(self.z))).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_examples: int = 4000, epochs: int = 3) -> np.ndarray:
    """Learn weights from the texts of labelled documents (label 1: good, 0: bad).

    Fits on the documents of at most ``max_examples`` rows of ``labels``, those
    whose ids hash lowest, so that what the driver holds is bounded whatever the
    size of the tables; of documents that share an id one counts.  Null ids and labels are ignored, and so are labels of
    documents that are not there; without any example all weights are zero and
    every text scores 0.5.
    """
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
             .withColumn("at", F.xxhash64("id")).orderBy("at", "label").limit(max_examples))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(drawn), "id").select("at", "label", "text")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"at": batch["at"], "label": batch["label"], "slots": [f[0] for f in found], "shares": [f[1].astype(np.float32) for f in found]})

    found = sample.mapInPandas(extract, "at long, label int, slots array<int>, shares array<float>")
    rows = found.groupBy("at", "label").agg(F.min(F.struct("slots", "shares")).alias("of")).select("at", "label", "of.*").toPandas()
    rows = rows.sort_values(["at", "label"], kind="stable")
    model = FollowTheRegularisedLeader()
    for _ in range(epochs):
        for slots, values, label in zip(rows["slots"], rows["shares"], rows["label"]):
            model.learn(np.asarray(slots, np.int64), values, label)
    return model.weights()


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability, from 0 to 1, that a text is good.  Null and empty texts get the model's prior."""

    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            logits = np.zeros(len(texts))
            for k, text in enumerate(texts):
                slots, values = features(text)
                logits[k] = weights[slots] @ values + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    return of_batch(text.cast("binary"))
