"""How far the sources of a language differ in their words.

Words are counted by sorting pointers to them: each task lays its texts out in one buffer, notes where every word
begins, and sorts these places by the words there. Equal words then stand together, so one run gives a word's
occurrences and documents in each source. Spark adds the runs of all tasks up and compares the sources.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.tables import broadcast_if_small
from marketspark.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DOCUMENTS, TOP = 10, 10
# Bytes of text sorted together; one longer text is sorted alone.
SHARD = 12_000_000
# Shares (terms times sources) that are compared at once; with many sources, as many terms as sources.
CELLS = 100_000
# Share of a word in a source, in parts of SCALE, each word counted twice more than it occurs.
SCALE, EXTRA = 1_000_000_000, 2

# Bytes of words: ASCII letters, in lower case, and all bytes of other code points; the rest are 0.
LETTERS = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def sorted_words(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Place of each pointer's word in sorted order; equal words share the first one's place.

    Multikey quicksort with eight bytes as one character: pointers are sorted by it, and those with an equal character
    form a part, which is sorted by the next eight bytes until its words end.
    """
    place, left, depth = np.zeros(len(start), np.int64), np.arange(len(start)), 0
    while len(left):
        key, at, rest = np.zeros(len(left), np.uint64), start[left] + depth, length[left] - depth
        for k in range(8):
            key = key << np.uint64(8) | np.where(k < rest, data[np.minimum(at + k, len(data) - 1)], 0).astype(np.uint64)
        order = np.lexsort((key, place[left])) if depth else np.argsort(key)
        left, key = left[order], key[order]
        part, index = place[left], np.arange(len(left))
        new_part = np.append(True, part[1:] != part[:-1])
        new = new_part | np.append(True, key[1:] != key[:-1])
        place[left] = part + np.maximum.accumulate(index * new) - np.maximum.accumulate(index * new_part)
        depth += 8
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(left)))
        left = left[np.repeat((size > 1) & (np.maximum.reduceat(length[left], first) > depth), size)]
    return place


def word_runs(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """(group, term, occurrences, documents) of every term in each group of texts."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = LETTERS[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    inside = data != 0
    start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(start):
        return np.zeros(0, np.int64), [], start, start
    end = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    text = np.searchsorted(np.cumsum(lengths + 1), start, side="right")
    place_of = sorted_words(data, start, end - start)
    # Runs in order of word, group and text.
    by_group = np.argsort(groups, kind="stable")
    turn = np.empty(len(texts), np.int64)
    turn[by_group] = np.arange(len(texts))
    order = np.sort(place_of * len(texts) + turn[text])
    word, row = np.divmod(order, len(texts))
    group = groups[by_group][row]
    new_text = np.append(True, order[1:] != order[:-1])
    run = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])))
    sizes = np.diff(np.append(run, len(order)))
    pointer = np.zeros(len(start), np.int64)
    pointer[place_of] = np.arange(len(start))
    at = pointer[word[run]]
    raw = data.tobytes()
    return group[run], [raw[a:b].decode() for a, b in zip(start[at], end[at])], sizes, np.add.reduceat(new_text.astype(np.int64), run)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) over whole texts; every row counts as a document."""
    def runs(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows):
            names = sorted({r[:2] for r in rows})
            number = {x: k for k, x in enumerate(names)}
            group, found, n, documents = word_runs([r[2] for r in rows], np.array([number[r[:2]] for r in rows]))
            for k in range(0, len(found), 100_000):
                part = slice(k, k + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[g][0] for g in group[part]], pa.string()), pa.array([names[g][1] for g in group[part]], pa.string()),
                     pa.array(found[part], pa.string()), pa.array(n[part], pa.int64()), pa.array(documents[part], pa.int64())],
                    names=["lang", "source", "term", "n", "documents"])
        rows, size = [], 0
        for batch in source:
            for lang, name, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")]):
                rows.append((lang, name, text.encode()))
                size += len(rows[-1][2])
                if size >= SHARD:
                    yield from flush(rows)
                    rows, size = [], 0
        if rows:
            yield from flush(rows)

    counted = docs.mapInArrow(runs, "lang string, source string, term string, n long, documents long")
    # Dealt by term, so that the terms' totals need no further shuffle. A task has summed its rows before.
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, n, lang_n, first): terms in enough documents of a language, with their counts.

    first marks one row of each term.
    """
    term = Window.partitionBy("lang", "term")
    return (term_counts(docs).withColumn("lang_n", F.sum("n").over(term)).withColumn("found", F.sum("documents").over(term))
            .withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
            .where(F.col("found") >= min_documents).drop("found", "documents"))


def share(n: str, total: str) -> Column:
    """Smoothed share of a term that has n of total occurrences, in whole parts of SCALE, exact at any size."""
    return F.expr(f"1 + (cast({n} as decimal(24,0)) + {EXTRA}) * {SCALE} div (cast({total} as decimal(24,0)) + {EXTRA} * terms)")


def divergence(p, q):
    """Of shares p and q, the part of the symmetric chi-square distance that one term adds, rounded down."""
    return (p - q) * (p - q) // (p + q)


def compared(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources over one block of a language's terms."""
    sources = sources.sort_values("source")
    row, names = pd.factorize(terms["term"])
    shares = np.tile(sources["absent"].to_numpy(np.int64), (len(names), 1))
    shares[row, sources["source"].searchsorted(terms["source"]) if len(terms) else []] = terms["p"].to_numpy(np.int64)
    found = [divergence(shares[:, [k]], shares).sum(axis=0) for k in range(len(sources))]
    out = pd.DataFrame({"lang": key[0], "source": np.repeat(sources["source"].to_numpy(), len(sources)),
                        "item": np.tile(sources["source"].to_numpy(), len(sources)), "value": np.concatenate(found)})
    return out[out["source"] != out["item"]]


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of each language, from docs (text, lang, source).

    Part `pair` ranks the other sources by their distance in all terms that enough documents of the language hold; part
    `term` gives the `top` terms that the source has more of than the language. Terms are runs of ASCII letters, in
    lower case, and other non-ASCII characters. A null text, language or source counts as empty, repeated rows count
    each, and texts of any length are read whole. A source without terms is compared with the others all the same, and
    an empty table gives no rows. Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = materialize(kept_terms(docs, min_documents))
    langs = kept.groupBy("lang").agg(F.sum(F.col("first").cast("long")).alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                         .fillna(0, ["terms", "lang_total", "total"]))
    rows = kept.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("p", share("n", "total")).withColumn(
        "q", share("lang_n", "lang_total"))

    value = F.expr("(p - q) * (p - q) div (p + q)")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = (rows.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))

    blocks = materialize(groups.groupBy("lang").agg((F.max("terms") * F.count("*") / F.greatest(F.lit(CELLS), F.count("*") * F.count("*")) + 1).cast("long").alias("blocks")))
    blocks = broadcast_if_small(blocks)
    terms = rows.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p")
    absent = groups.join(blocks, "lang").select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "source",
                                                F.when(F.col("terms") > 0, share("0", "total")).otherwise(1).alias("absent"))
    pairs = (terms.groupBy("lang", "block").cogroup(absent.groupBy("lang", "block"))
             .applyInPandas(compared, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(own)
