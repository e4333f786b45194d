"""Near-duplicate documents by an LSH forest over MinHash signatures of word shingles.

1. Every text becomes its set of distinct five-word shingles. Texts with equal sets form one class,
   which its smallest doc_id stands for, so exact copies cost nothing further on.
2. A class has one signature and `TREES` orders of it. Each order sorts all classes by their hashes in
   that order's sequence. Classes that share the first `BASE_DEPTH` hashes lie in one region, and within
   it those with the longest common prefix lie side by side. In a small region every pair is a candidate;
   in a larger one only the nearest neighbours are, so the depth at which texts are compared grows with
   the region.
3. Candidate pairs are confirmed on the full shingle sets, and links are joined into components.
4. In larger regions, classes that the first pass left outside the leading component are compared with
   all others there, in blocks, so nothing rests on the neighbour limit.

The orders are range-partitioned, which spreads a region of any size over many tasks.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import broadcast_if_small, connected_components
from marketspark.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at similarity 0.75 shares the first three hashes of an order with probability 0.42,
# so it is missed by all 24 orders about twice in a million.
TREES = 24
BASE_DEPTH = 3
DEEP_DEPTH = 8
SMALL_REGION = 8
NEIGHBOURS = 2
# Shingles (8 bytes each) and sets in a block that one task compares, and columns of its dense matrices.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 2048
VOCABULARY = 4096

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
SHINGLE_CODES = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
HASHES = TREES * 4
MULTIPLIERS = _rng.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
PIECE = 1 << 16
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for at least n positions."""
    if not _powers or len(_powers[0]) < n:
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            row = np.full(max(n, PIECE * 2), base, dtype=np.uint64)
            row[0] = 1
            _powers.append(np.multiply.accumulate(row))
        del _powers[:-2]
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; A-Z count as a-z. Long texts are worked off in pieces cut at spaces."""
    raw, out, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(raw):
        end = min(len(raw), at + PIECE)
        while end < len(raw):
            gap = np.flatnonzero(IS_SPACE[raw[end:end + PIECE]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(len(raw), end + PIECE)
        piece = raw[at:end]
        edge = np.flatnonzero(np.diff(~IS_SPACE[piece], prepend=False, append=False))
        start, stop = edge[::2], edge[1::2]
        up, down = powers(len(piece))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[piece] * up[:len(piece)])])
        out.append(mix((sums[stop] - sums[start]) * down[start]))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, no words give none."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + n] * SHINGLE_CODES[k]
    return np.unique(mix(total))


def forest_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every order, its number and first three hashes in one long, and the next eight hashes in another."""
    low, sig = (shingles >> np.uint64(16)).astype(np.uint32), np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for k in range(0, len(low), 8192):
        np.minimum(sig, (MULTIPLIERS[:, None] * low[None, k:k + 8192]).min(axis=1), out=sig)
    # The smallest values lie near zero; spread them before cutting bits off.
    sig = mix(sig.astype(np.uint64))
    rows = np.stack([np.roll(sig, -4 * t)[:BASE_DEPTH + DEEP_DEPTH] for t in range(TREES)])
    base, deep = np.arange(TREES, dtype=np.uint64), np.zeros(TREES, np.uint64)
    for k in range(BASE_DEPTH):
        base = (base << np.uint64(16)) | (rows[:, k] & np.uint64(0xFFFF))
    for k in range(BASE_DEPTH, BASE_DEPTH + DEEP_DEPTH):
        deep = (deep << np.uint64(8)) | (rows[:, k] & np.uint64(0xFF))
    return base.view(np.int64), deep.view(np.int64)


def sketch_batches(batches):
    for batch in batches:
        size, digest, base, deep = [], [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            s = shingle_set(text)
            size.append(len(s))
            digest.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            keys = forest_keys(s) if len(s) else (None, None)
            base.append(keys[0])
            deep.append(keys[1])
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
             pa.array(base, longs), pa.array(deep, longs)], names=["doc_id", "n_shingles", "digest", "base", "deep"])


def set_batches(batches):
    for batch in batches:
        for ids, texts in ((batch.column("doc_id").slice(k, 200), batch.column("text").slice(k, 200))
                           for k in range(0, batch.num_rows, 200)):
            sets = [shingle_set(t).view(np.int64) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def neighbour_batches(batches):
    """Candidate pairs from rows sorted by (base, deep): all of a small region, near neighbours in a larger one."""
    tail = None
    for batch in batches:
        base, node = (batch.column(c).to_numpy() for c in ("base", "node"))
        if tail is not None:
            base, node = np.concatenate([tail[0], base]), np.concatenate([tail[1], node])
        first = 0 if tail is None else len(tail[0])
        left, right = [], []
        # A region is large when the row SMALL_REGION places away, on either side, still lies in it.
        far = np.zeros(len(base), bool)
        same = base[SMALL_REGION:] == base[:-SMALL_REGION] if len(base) > SMALL_REGION else np.zeros(0, bool)
        for k in range(SMALL_REGION + 1):
            far[k:k + len(same)] |= same
        for k in range(1, SMALL_REGION):
            at = np.flatnonzero(base[k:] == base[:-k])
            at = at[(at + k >= first) & ((k <= NEIGHBOURS) | ~far[at + k])]
            left.append(node[at])
            right.append(node[at + k])
        tail = base[-SMALL_REGION:], node[-SMALL_REGION:]
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the wanted documents; only their texts are read through Python."""
    return (texts.join(broadcast_if_small(wanted), "doc_id", "left_semi")
            .mapInArrow(set_batches, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets overlap enough."""
    pairs = materialize(pairs)
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = materialize(shingle_sets(texts, materialize(wanted)))
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return materialize(pairs.join(one, "a").join(two, "b").where(
        common * (100 + SIMILARITY_PERCENT) >= (F.size("sa") + F.size("sb")) * SIMILARITY_PERCENT).select("a", "b"))


def shingles_of_two_documents(one: pd.DataFrame, two: pd.DataFrame) -> np.ndarray:
    """Sorted shingles that a document of one shares with another document of two."""
    found = []
    for rows in (one, two):
        values, first, count = np.unique(np.concatenate(list(rows.shingles)), return_index=True, return_counts=True)
        owner = np.repeat(rows.doc_id.to_numpy(), rows.shingles.map(len))[first]
        found.append((values, owner, count))
    both, i, j = np.intersect1d(found[0][0], found[1][0], assume_unique=True, return_indices=True)
    alone = (found[0][2][i] == 1) & (found[1][2][j] == 1) & (found[0][1][i] == found[1][1][j])
    return both[~alone]


def shared_counts(one: list[np.ndarray], two: list[np.ndarray], both: np.ndarray) -> np.ndarray:
    """How many of the shingles `both` every set of one has in common with every set of two."""
    flat = [np.concatenate(x) for x in (one, two)]
    cells = []
    for sets, values in zip((one, two), flat):
        place = np.minimum(np.searchsorted(both, values), max(0, len(both) - 1))
        rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        hit = both[place] == values if len(both) else np.zeros(len(values), bool)
        cells.append((rows[hit], place[hit]))
    total = np.zeros((len(one), len(two)), np.float32)
    for k in range(0, len(both), VOCABULARY):
        dense = []
        for sets, (rows, place) in zip((one, two), cells):
            part = (place >= k) & (place < k + VOCABULARY)
            dense.append(np.zeros((len(sets), min(VOCABULARY, len(both) - k)), np.float32))
            dense[-1][rows[part], place[part] - k] = 1
        total += dense[0] @ dense[1].T
    return total


def linked_components(frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the outside rows and the other rows of one pair of blocks, one for each component met."""
    one, two = frame[frame.outside], frame[~frame.outside]
    out = [np.zeros((0, 2), np.int64)]
    if len(one) and len(two):
        sizes = [x.shingles.map(len).to_numpy() for x in (one, two)]
        common = shared_counts(list(one.shingles), list(two.shingles), shingles_of_two_documents(one, two))
        near = common * (100 + SIMILARITY_PERCENT) >= (sizes[0][:, None] + sizes[1][None, :]) * SIMILARITY_PERCENT
        components = two.component.to_numpy()
        for row, component in zip(near, one.component):
            met = np.unique(components[row])
            out.append(np.stack([np.full(len(met), component), met], axis=1)[met != component])
    return pd.DataFrame(np.concatenate(out), columns=["a", "b"])


def left_over(orders: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between components that the neighbour limit of large regions has missed.

    Large regions that share classes form a cluster. The classes outside a cluster's leading component are
    its outside rows; they are compared with all its classes, block by block, by matrix products over the
    full shingle sets. No pairs are written out, and a block has a bounded number of shingles and of sets.
    """
    regions = orders.groupBy("base").agg(F.count("*").alias("rows"), F.min("node").alias("b")).where(F.col("rows") > SMALL_REGION)
    meets = materialize(orders.join(broadcast_if_small(materialize(regions.select("base", "b"))), "base")
                        .select(F.col("node").alias("a"), "b").distinct())
    clusters = (connected_components(meets).withColumnRenamed("component", "cluster").join(members, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    clusters = materialize(clusters)
    leading = (clusters.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster")
               .agg(F.max_by("component", F.struct("n", "component")).alias("leading"), F.count("*").alias("parts"))
               .where("parts > 1").select("cluster", "leading"))
    rows = clusters.join(leading, "cluster").withColumn("outside", F.col("component") != F.col("leading"))
    rows = materialize(rows.select(F.col("node").alias("doc_id"), "cluster", "component", "outside"))
    sets = materialize(shingle_sets(texts, rows.select("doc_id")).join(rows, "doc_id"))
    share = F.size("shingles") / BLOCK_SHINGLES + F.lit(1 / BLOCK_SETS)
    sizes = sets.groupBy("cluster").agg(F.ceil(F.sum(F.when(F.col("outside"), share))).cast("int").alias("ones"),
                                        F.ceil(F.sum(share)).cast("int").alias("twos"))
    sets = sets.join(broadcast_if_small(materialize(sizes)), "cluster")
    spot = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = sets.where("outside").withColumn("i", spot("ones")).withColumn("j", every("twos"))
    two = sets.withColumn("outside", F.lit(False)).withColumn("j", spot("twos")).withColumn("i", every("ones"))
    columns = ["cluster", "i", "j", "outside", "component", "doc_id", "shingles"]
    # Dealt by block: rows that lie together by cluster would otherwise stay so, a large cluster in one task.
    return (one.select(columns).unionByName(two.select(columns)).repartition("cluster", "i", "j").groupBy("cluster", "i", "j")
            .applyInPandas(linked_components, "a long, b long").distinct())


def merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links between components."""
    roots = materialize(connected_components(links)).withColumnRenamed("component", "root")
    moved = members.join(roots.withColumnRenamed("node", "component"), "component", "left").select(
        "node", F.coalesce("root", "component").alias("component"))
    return moved.unionByName(roots.select("node", F.col("root").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text; other columns are ignored).

    Two texts are linked when they share at least 75 % of their joint distinct five-word shingles.
    A null text or one without words has n_shingles 0 and is linked with nothing. Rows without a doc_id
    are returned with a null component_id and stay. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, base array<long>, deep array<long>"))
    classes = materialize(sketches.where("digest is not null and doc_id is not null").groupBy("digest")
                          .agg(F.min("doc_id").alias("node")))
    orders = (sketches.join(classes, (sketches.digest == classes.digest) & (sketches.doc_id == classes.node), "left_semi")
              .select(F.col("doc_id").alias("node"), F.explode(F.arrays_zip("base", "deep")).alias("k"))
              .select("k.base", "k.deep", "node"))
    pairs = (orders.repartitionByRange("base", "deep", "node").sortWithinPartitions("base", "deep", "node")
             .mapInArrow(neighbour_batches, "a long, b long").where("a != b").distinct())
    links = confirmed(pairs, docs)
    members = materialize(connected_components(links))
    late = materialize(left_over(orders, members, docs))
    if not late.isEmpty():
        members = materialize(merged(members, late))
    named = (classes.join(members, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
