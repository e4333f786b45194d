"""Mixing of sources to target weights by Poisson replication.

Each source has a mean repetition rate, its target share of the mixture over its present share. A document's
count is drawn from the Poisson distribution of that rate by inverting it at a hash of the document, so the
same document always gets the same count, on any number of executors and after any retry.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import broadcast_if_small
from marketspark.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMOOTHING = 0.7


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """(first count, cumulative probabilities from it on); what lies outside has less than 1e-16 of the mass."""
    low = max(0, math.floor(rate - 9 * math.sqrt(rate) - 9))
    high = math.ceil(rate + 9 * math.sqrt(rate) + 40)
    steps = np.log(rate / np.arange(low + 1, high + 1))
    logs = np.concatenate([[low * math.log(rate) - rate - math.lgamma(low + 1)], steps])
    return low, np.cumsum(np.exp(np.cumsum(logs)))


def poisson_counts(shares: pd.Series, rates: pd.Series) -> pd.Series:
    """The smallest count whose cumulative probability exceeds the share, for each row."""
    out = np.zeros(len(shares), dtype=np.int64)
    rates = rates.fillna(0).to_numpy()
    for rate in np.unique(rates[rates > 0]):
        rows = np.flatnonzero(rates == rate)
        low, table = poisson_table(float(rate))
        out[rows] = low + np.searchsorted(table, shares.to_numpy()[rows], side="right")
    return pd.Series(out)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                 smoothing: float = SMOOTHING) -> DataFrame:
    """(source, rate): mean repetitions for each source, a null source included.

    weights are relative target shares of documents; sources not named get none. Without weights, a source's
    share is its number of documents to the power `smoothing`, which lifts small sources. The mixture has
    about `size` times as many rows as docs.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        target = F.pow("n", F.lit(smoothing))
    else:
        target = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]),
                                         F.coalesce("source", F.lit(""))), F.lit(0.0)).cast("double") if weights else F.lit(0.0)
    counts = counts.withColumn("target", target)
    total = counts.agg(F.sum("n").alias("n"), F.sum("target").alias("target")).first()
    if not total.target:
        return counts.select("source", F.lit(0.0).alias("rate"))
    return counts.select("source", (F.col("target") / total.target * total.n * size / F.col("n")).alias("rate"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0,
          copy: str = "copy") -> DataFrame:
    """docs, each row repeated by its count, in a random order over all partitions; `copy` numbers repetitions.

    Rows with the same doc_id get the same count; for rows without one, those with the same text do. A document of any
    length or a null text counts as one row. All columns are kept, whatever their names; `copy` must not be among them.
    See source_rates for the weights.
    """
    if copy.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"docs already has the column {copy}")
    rates = broadcast_if_small(materialize(source_rates(docs, weights, size)).withColumnRenamed("source", "rated"))
    draw = lambda number: F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(number), "text")).otherwise(F.xxhash64(F.lit(number), "doc_id"))
    count = F.pandas_udf(poisson_counts, "long")
    # Rows travel as one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("of"),
                       (F.shiftrightunsigned(draw(seed), 11) / F.lit(float(2**53))).alias("share"), draw(seed + 1).alias("place"))
    return (rows.join(rates, F.col("of").eqNullSafe(F.col("rated")), "left")
            .withColumn("count", count("share", "rate")).where("count > 0")
            .select("row", "place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("copy"))
            .select("row", "copy", F.xxhash64("place", "copy").alias("order")).repartition("order").sortWithinPartitions("order")
            .select(*[F.col(f"row.`{c}`") for c in docs.columns], F.col("copy").alias(copy)))
