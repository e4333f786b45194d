"""Language of whole texts by a bidirectional gated recurrent network over UTF-8 bytes.

The network reads a text in windows of `WINDOW` bytes from both sides, gives every byte position a
probability for each language, and the text's probabilities are the means over all its positions. It is
trained here, in numpy, by backpropagation through time, on a bounded number of labelled excerpts.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 256
# Windows that go through the network together; about 25 MB of working memory.
TOGETHER = 2048
LETTER = re.compile(r"[^\W\d_]")
# Bounds of the training sample: texts for each language and excerpts (of 256 characters) of each text.
TRAIN_TEXTS = 300
EXCERPTS = 4
TRAIN_WINDOW, TRAIN_BATCH, TRAIN_STEPS, RATE = 64, 256, 240, 0.02


def sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Reader:
    """One direction: gated recurrent units, feature-first arrays, with what backpropagation needs."""

    def __init__(self, rng, classes: int):
        draw = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.weights = {"x": draw(3 * HIDDEN, 256, by=0.3), "u": draw(3 * HIDDEN, HIDDEN, by=HIDDEN**-0.5),
                        "o": draw(classes, HIDDEN, by=HIDDEN**-0.5)}

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits (position, class, row) for codes (position, row)."""
        x, u, o = (self.weights[k] for k in "xuo")
        h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
        out = np.empty((len(codes), len(o), codes.shape[1]), np.float32)
        for t, row in enumerate(codes):
            seen, held = x.take(row, axis=1), u @ h
            gates = sigmoid(seen[:2 * HIDDEN] + held[:2 * HIDDEN])
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(seen[2 * HIDDEN:] + r * held[2 * HIDDEN:])
            if keep is not None:
                keep.append((h, z, r, new, held[2 * HIDDEN:]))
            h = new + z * (h - new)
            np.matmul(o, h, out=out[t])
        return out

    def gradients(self, codes: np.ndarray, kept: list, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the loss gradient at every position's logits."""
        u, o = self.weights["u"], self.weights["o"]
        grad = {k: np.zeros_like(w) for k, w in self.weights.items()}
        d_h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            h, z, r, new, held = kept[t]
            grad["o"] += d_logits[t] @ (new + z * (h - new)).T
            d_h = d_h + o.T @ d_logits[t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * held * r * (1 - r)])
            d_held = np.concatenate([d_gates, d_new * r])
            one_hot = (codes[t][:, None] == np.arange(256)).astype(np.float32)
            grad["x"] += np.concatenate([d_gates, d_new]) @ one_hot
            grad["u"] += d_held @ h.T
            d_h = d_h * z + u.T @ d_held
        return grad


def softmax(logits: np.ndarray) -> np.ndarray:
    """Over the class axis of (position, class, row)."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


class Network:
    def __init__(self, labels: list[str], seed: int = 7):
        self.labels = labels
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Reader(rng, len(labels)), Reader(rng, len(labels))

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (position, class, row) for codes (position, row)."""
        logits = self.ahead.run(codes)
        logits += self.back.run(codes[::-1])[::-1]
        return softmax(logits)

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 11) -> "Network":
        """Adam on the cross-entropy at every position of random windows, languages drawn evenly."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == k) for k in range(len(self.labels))]
        readers, moments = (self.ahead, self.back), {}
        for step in range(1, TRAIN_STEPS + 1):
            target = rng.integers(0, len(groups), TRAIN_BATCH)
            codes = np.zeros((TRAIN_BATCH, TRAIN_WINDOW), np.uint8)
            for i, k in enumerate(target):
                text = texts[groups[k][rng.integers(len(groups[k]))]]
                at = rng.integers(0, max(1, len(text) - TRAIN_WINDOW + 1))
                part = np.frombuffer(text[at:at + TRAIN_WINDOW], np.uint8)
                codes[i, :len(part)] = part
            codes = np.ascontiguousarray(codes.T)
            kept = [[], []]
            logits = self.ahead.run(codes, kept[0]) + self.back.run(codes[::-1], kept[1])[::-1]
            error = softmax(logits)
            error[:, target, np.arange(TRAIN_BATCH)] -= 1
            error *= (codes != 0)[:, None, :] / np.float32(codes.size)
            grads = (readers[0].gradients(codes, kept[0], error), readers[1].gradients(codes[::-1], kept[1], error[::-1]))
            for side, (reader, grad) in enumerate(zip(readers, grads)):
                for name, g in grad.items():
                    m, v = moments.get((side, name), (0, 0))
                    moments[side, name] = m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                    rate = RATE * min(1, 2 * (1 - step / (TRAIN_STEPS + 1)))
                    reader.weights[name] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (text, class) over all byte positions of each text."""
        total = np.zeros((len(texts), len(self.labels)))
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        owner = np.repeat(np.arange(len(texts)), counts)
        codes = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts)), np.uint8)
        codes = codes.reshape(-1, WINDOW)
        for k in range(0, len(codes), TOGETHER):
            part = np.ascontiguousarray(codes[k:k + TOGETHER].T)
            found = self.positions(part)
            found *= (part != 0)[:, None, :]
            np.add.at(total, owner[k:k + TOGETHER], found.sum(axis=0).T)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def labelled_excerpts(docs: DataFrame) -> DataFrame:
    """(lang, excerpts): texts with a label, chosen by a hash of doc_id, at most TRAIN_TEXTS for a language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TRAIN_TEXTS).select("doc_id", "lang"))
    start = lambda k: F.pmod(F.xxhash64("doc_id", k), F.greatest(F.lit(1), F.length("text") - 255)).cast("int") + 1
    return docs.join(F.broadcast(chosen), ["doc_id", "lang"]).select(
        "doc_id", "lang", F.transform(F.sequence(F.lit(1), F.lit(EXCERPTS)),
                                      lambda k: F.substring(F.col("text"), start(k), F.lit(256))).alias("excerpts"))


def train(docs: DataFrame) -> Network:
    """A network for every language among the labelled rows of docs (doc_id, text, lang)."""
    rows = sorted(labelled_excerpts(docs).collect())
    labels = sorted({r.lang for r in rows})
    texts = [(x.encode(), labels.index(r.lang)) for r in rows for x in r.excerpts if LETTER.search(x)]
    network = Network(labels)
    known = sorted({k for _, k in texts})
    if len(known) < len(labels):
        network = Network([labels[k] for k in known])
        texts = [(x, known.index(k)) for x, k in texts]
    return network.fit([x for x, _ in texts], np.array([k for _, k in texts])) if len(network.labels) > 1 else network


def with_language(docs: DataFrame, network: Network, label: str = "lang_pred", score: str = "score") -> DataFrame:
    """Every row of docs with its predicted language and the probability of it, from the text alone.

    A null text, or one without a letter, is `und` with score 0. All columns are kept; `label` and `score`
    must not be among them. A network of one language gives it with score 1, one of none gives `und`.
    """
    taken = {label.lower(), score.lower()} & {c.lower() for c in docs.columns}
    if taken:
        raise ValueError(f"docs already has the columns {sorted(taken)}")

    def batches(source):
        for whole in source:
            at = 0
            while at < whole.num_rows:
                # As many rows as fill about one pass of the network, one row at least.
                batch, size = whole.slice(at, 256), 0
                texts = batch.column("text").to_pylist()
                for n, text in enumerate(texts):
                    size += len(text or "")
                    if n and size > TOGETHER * WINDOW:
                        batch, texts = batch.slice(0, n), texts[:n]
                        break
                at += batch.num_rows
                usable = [i for i, t in enumerate(texts) if t and network.labels and LETTER.search(t)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if usable:
                    means = network.pooled([texts[i].encode() for i in usable])
                    for i, row in zip(usable, means):
                        names[i], scores[i] = network.labels[int(row.argmax())], min(1.0, float(row.max()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(scores)],
                                                 names=[*batch.schema.names, label, score])

    fields = [T.StructField(f.name, f.dataType, True) for f in docs.schema]
    return docs.mapInArrow(batches, T.StructType([*fields, T.StructField(label, T.StringType()),
                                                  T.StructField(score, T.DoubleType())]))
