"""Toxicity of whole texts by a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed into `BUCKETS` numbers. Every number has a weight and a
short vector; the score adds the weights and, for each pair of terms in the text, the product of their vectors. So
two terms that are harmless apart, such as an insult and the name of a group, can count together. Terms without
evidence get no weight at all, so a few insults also show in a very long text.
"""

from __future__ import annotations

import re
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
# Lengths of the word beginnings that are terms too: endings vary in inflected languages.
BEGINNINGS = (4, 5, 6)
# About as many texts of each label are taken for training, chosen by a hash of doc_id.
TRAIN_TEXTS = 2000
FACTORS, BATCH = 4, 256
# Steps, their rate, and what a weight and a vector must gain in a step to differ from 0: first to choose the terms
# with a weight, then to fit those weights freely, or else to fit weights and vectors together.
CHOOSE, WEIGH, PAIR = (150, 0.3, 2e-3, 0.0), (150, 0.3, 0.0, 0.0), (300, 0.05, 8e-3, 2e-3)
# Terms in fewer training texts are left out; those in a smaller share of them have a weight only.
LEAST_TEXTS, PAIR_SHARE = 3, 0.01
# Words remembered by a task with their terms.
REMEMBERED = 500_000


def terms_of_word(word: str) -> list[int]:
    """Numbers of a lower-case word and of its beginnings; a beginning differs from a whole word."""
    parts = [f"{word} ", *[word[:n] for n in BEGINNINGS if n <= len(word)]]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def terms(text: str | None) -> np.ndarray:
    """Sorted numbers of all terms of a text."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found.update(terms_of_word(word))
    return np.array(sorted(found), np.int32)


def shrunk(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - by, 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Machine:
    """score = sigmoid(bias + sum of weights + sum over pairs of vector products), over the terms of a text."""

    def __init__(self, bias: float = 0.0):
        self.bias = bias
        self.known = np.zeros(0, np.int32)
        self.weights = np.zeros(0)
        self.vectors = np.zeros((0, FACTORS))
        self.paired = np.zeros(0, bool)

    def logits(self, rows: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Logits of rows of places in `known`; then the places, their row numbers and the rows' vector sums."""
        at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        sums = np.zeros((len(rows), FACTORS))
        logit = self.bias + np.bincount(row, self.weights[at], len(rows))
        paired = self.paired[at]
        at_pair, row_pair = at[paired], row[paired]
        if len(at_pair):
            v = self.vectors[at_pair]
            sums = np.stack([np.bincount(row_pair, v[:, k], len(rows)) for k in range(FACTORS)], axis=1)
            logit += ((sums**2).sum(axis=1) - np.bincount(row_pair, (v**2).sum(axis=1), len(rows))) / 2
        return logit, at, row, at_pair, row_pair, sums

    def descend(self, rng, rows: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray,
                plan: tuple[int, float, float, float]) -> None:
        """Adaptive gradient steps on the weighted logistic loss; each step shrinks what it moves towards 0."""
        steps, rate, least_weight, least_vector = plan
        size, free = len(self.known), (self.weights != 0) | (least_weight > 0)
        w_seen, v_seen, b_seen = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
        for _ in range(steps):
            chosen = rng.integers(0, len(rows), BATCH)
            logit, at, row, at_pair, row_pair, sums = self.logits([rows[i] for i in chosen])
            error = (sigmoid(logit) - toxic[chosen]) * importance[chosen] / BATCH
            g = np.bincount(at, error[row], size)
            w_seen += g * g
            pace = rate / np.sqrt(w_seen)
            self.weights = shrunk(self.weights - pace * g, pace * least_weight) * free
            if len(at_pair):
                g = np.stack([np.bincount(at_pair, error[row_pair] * sums[row_pair, k], size) for k in range(FACTORS)], axis=1)
                g -= np.bincount(at_pair, error[row_pair], size)[:, None] * self.vectors
                v_seen += g * g
                pace = rate / np.sqrt(v_seen)
                self.vectors = shrunk(self.vectors - pace * g, pace * least_vector)
            b_seen += error.sum() ** 2
            self.bias -= float(rate * error.sum() / np.sqrt(b_seen))

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, seed: int = 5) -> "Machine":
        """Weights alone, and weights with vectors for frequent terms: what has the lower loss on a fifth of the texts,
        set aside for this, is kept."""
        rng = np.random.default_rng(seed)
        found, n = np.unique(np.concatenate(texts), return_counts=True)
        keep = n >= LEAST_TEXTS
        self.known, n = found[keep], n[keep]
        rows = [np.searchsorted(self.known, t[np.isin(t, self.known, assume_unique=True)]) for t in texts]
        self.weights, self.vectors = np.zeros(len(n)), np.zeros((len(n), FACTORS))
        self.paired = np.zeros(len(n), bool)
        importance = importance / importance.mean()
        share = float(np.average(toxic, weights=importance))
        self.bias = float(np.log(share / (1 - share)))
        aside = rng.random(len(rows)) < 0.2
        part = [r for r, out in zip(rows, aside) if not out] or rows
        learn = (rng, part, toxic[~aside], importance[~aside]) if len(part) < len(rows) else (rng, rows, toxic, importance)
        self.descend(*learn, CHOOSE)
        start, found = (self.bias, self.weights), []
        for plan, paired in ((WEIGH, self.paired), (PAIR, n >= PAIR_SHARE * len(texts))):
            self.bias, self.weights = start
            self.paired, self.vectors = paired, rng.standard_normal((len(n), FACTORS)) * 0.1 * paired[:, None]
            self.descend(*learn, plan)
            p = sigmoid(self.logits(rows)[0])[aside]
            loss = -(importance[aside] * np.log(np.where(toxic[aside] == 1, p, 1 - p))).sum()
            found.append((loss, len(found), self.bias, self.weights, self.vectors))
        _, chosen, self.bias, w, v = min(found, key=lambda x: x[:2])
        self.paired = self.paired & (chosen == 1)
        used = (w != 0) | (v != 0).any(axis=1)
        self.known, self.weights, self.vectors, self.paired = self.known[used], w[used], v[used], self.paired[used]
        return self

    def scorer(self):
        """A function from text to score, which remembers which words matter."""
        place = {int(k): i for i, k in enumerate(self.known)}
        remembered: dict[str, tuple] = {}

        def score(text: str | None) -> float:
            found: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                at = remembered.get(word)
                if at is None:
                    if len(remembered) >= REMEMBERED:
                        remembered.clear()
                    at = remembered[word] = tuple(place[t] for t in terms_of_word(word) if t in place)
                found.update(at)
            at = sorted(found)
            v = self.vectors[at]
            logit = self.bias + self.weights[at].sum() + ((v.sum(axis=0) ** 2).sum() - (v**2).sum()) / 2
            return float(sigmoid(logit))
        return score


def labelled_terms(docs: DataFrame, labels: DataFrame, most: int = TRAIN_TEXTS) -> DataFrame:
    """(doc_id, toxic, importance, terms): about `most` texts of each label, or all if fewer.

    importance is the number of labelled texts for which one stands. A text is chosen by a hash of its doc_id, so no
    task has to sort a label's texts. Labels without a doc_id or a value other than 0 and 1 are ignored; of several
    labels of one doc_id the highest counts.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, most / max(sizes.get(1, 0), 1)).otherwise(most / max(sizes.get(0, 0), 1))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    chosen = known.where(drawn < share).withColumn("importance", F.greatest(F.lit(1.0), 1 / share))

    def batches(source):
        for batch in source:
            found = [terms(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())],
                                             names=[*batch.schema.names[:3], "terms"])
    return (docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", "importance", "text")
            .mapInArrow(batches, "doc_id long, toxic int, importance double, terms binary"))


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """A machine learned from docs (doc_id, text) with labels (doc_id, toxic).

    With labels of one kind only, every text gets that kind's score; without any, 0.
    """
    rows = sorted(labelled_terms(docs, labels).collect())
    kinds = {r.toxic for r in rows}
    if len(kinds) < 2:
        return Machine(bias=30.0 if kinds == {1} else -30.0)
    return Machine().fit([np.frombuffer(r.terms, np.int32) for r in rows], np.array([r.toxic for r in rows], float),
                         np.array([r.importance for r in rows]))


def with_toxicity(docs: DataFrame, machine: Machine, score: str = "toxicity") -> DataFrame:
    """Every row of docs with the score of its whole text, 0 to 1; all columns are kept.

    Null and empty texts, and those without a letter, get the score of a text without known terms. Repeated rows
    are scored alike. `score` must not be among the columns.
    """
    if score.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"docs already has the column {score}")

    def batches(source):
        of_text = machine.scorer()
        for batch in source:
            scores = [of_text(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score])
    return docs.mapInArrow(batches, T.StructType([*[T.StructField(f.name, f.dataType, True) for f in docs.schema],
                                                  T.StructField(score, T.DoubleType())]))
