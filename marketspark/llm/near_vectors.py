"""Near-duplicate embeddings by quantised random projections of the normalised vectors.

`TABLES` times, `PROJECTIONS` Gaussian projections cut into steps of `STEP` give every vector a bucket. Vectors
that share a bucket are compared exactly, by their cosine in double precision. Unit vectors at cosine 0.95 lie
0.32 apart and agree in one projection with probability 0.87, so all tables together miss one such pair in 600;
closer pairs are missed less. Equal vectors are compared once and counted with their number. A bucket of any size
is split into blocks, and each pair of blocks is one small task; only counts and a spanning set of links leave it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.llm.tables import broadcast_if_small, connected_components
from marketspark.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COSINE = 0.95
TABLES, PROJECTIONS, STEP = 24, 10, 2.0
BLOCK_ROWS = 512


def units(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def buckets(vectors: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each unit vector and table; vectors of different lengths never share one."""
    rng = np.random.default_rng(vectors.shape[1])
    steps = vectors @ rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS)) / STEP
    steps = np.floor(steps + rng.random(TABLES * PROJECTIONS)).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    return (steps * rng.integers(-2**62, 2**62, (TABLES, PROJECTIONS))).sum(axis=2) + rng.integers(-2**62, 2**62, TABLES)


def bucket_batches(batches):
    for batch in batches:
        rows = [np.asarray(v) for v in batch.column("embedding").to_pylist()]
        out: list = [None] * len(rows)
        for size in {len(v) for v in rows}:
            at = [i for i, v in enumerate(rows) if len(v) == size]
            for i, row in zip(at, buckets(units(np.stack([rows[i] for i in at])))):
                out[i] = row
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))],
                                         names=[*batch.schema.names, "buckets"])


def block_links(ids, copies, vectors, codes, table, side, two_blocks):
    """(id, links found first in this table, smallest id reachable here) for the rows of one pair of blocks."""
    near = vectors @ vectors.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    if two_blocks:
        near &= side[:, None] != side[None, :]
    a, b = np.nonzero(near)
    if not len(a):
        return None
    new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    count = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
    low = ids.copy()
    while True:
        after = low.copy()
        np.minimum.at(after, a, low[b])
        if (after == low).all():
            break
        low = after
    rows = np.unique(a)
    return ids[rows], count[rows], low[rows]


def link_batches(batches):
    """Works through rows sorted by (table, bucket, low, high), one group at a time."""
    keys = ["table", "bucket", "low", "high"]
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        held = last_group(rows, keys)
        yield from group_links(rows.slice(0, rows.num_rows - held.num_rows), keys)
    if held is not None:
        yield from group_links(held, keys)


def group_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    values = np.stack([rows.column(k).to_numpy() for k in keys])
    return np.flatnonzero(np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(axis=0)]))


def last_group(rows: pa.Table, keys: list[str]) -> pa.Table:
    return rows.slice(group_starts(rows, keys)[-1]) if rows.num_rows else rows


def group_links(rows: pa.Table, keys: list[str]):
    """One batch with what block_links finds in each of the complete groups of rows."""
    if not rows.num_rows:
        return
    rows = rows.combine_chunks()
    starts = [*group_starts(rows, keys), rows.num_rows]
    ids, copies, side, table, low, high = (rows.column(c).to_numpy() for c in ("vec_id", "copies", "block", "table", "low", "high"))
    found = []
    for a, b in zip(starts, starts[1:]):
        if b - a > 1:
            part = rows.slice(a, b - a)
            wide = lambda c: part.column(c).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
            got = block_links(ids[a:b], copies[a:b], units(wide("embedding")), wide("buckets"), table[a], side[a:b], low[a] != high[a])
            if got:
                found.append(got)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["vec_id", "links", "reached"])


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding; others are ignored).

    Vectors that are null, empty or zero, or hold null or non-finite values, link with nothing, nor do vectors of
    different lengths. Rows without a vec_id are returned with no links, a null component_id, and stay.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    key = F.when(usable, F.sha2(F.array_join(F.transform("embedding", lambda x: (x + 0).cast("string")), " "), 256))
    vectors = materialize(vectors.withColumn("key", key))
    classes = materialize(vectors.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    rows = materialize(classes.drop("key").mapInArrow(
        bucket_batches, classes.drop("key").schema.add("buckets", T.ArrayType(T.LongType()))))
    spread = rows.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = (spread.groupBy("table", "bucket").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
             .select("table", "bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    spread = (spread.join(broadcast_if_small(materialize(large)), ["table", "bucket"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    keys = ["table", "bucket", "low", "high"]
    found = materialize(spread.select(*keys, "block", "vec_id", "copies", "embedding", "buckets")
                        .repartition(*keys).sortWithinPartitions(*keys)
                        .mapInArrow(link_batches, "vec_id long, links long, reached long"))
    members = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links"))
    named = (classes.select("key", "copies", F.col("vec_id").alias("node")).join(members, "node", "left")
             .join(counts, "node", "left")
             .select("key", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (vectors.select("vec_id", "key").join(named, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
