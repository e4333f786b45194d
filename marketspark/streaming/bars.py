"""Continuous bar ingest: landed vendor payloads as a stream, merged into the bar table by key.

Each micro-batch is decoded with the batch decoders. Rejected payloads and bars
go to quarantine folders with a reason. Accepted bars are merged into a table of
winning raw bars partitioned by timeframe and period: only the partitions the
batch touches are read, merged with the batch (earliest fetch, then smallest
payload id, wins, even when it arrives later) and replaced by dynamic partition
overwrite. The merge is idempotent, so a batch that runs again after a restart
leaves the same table. The canonical view adds typical price and returns along
each complete series when read, so a late bar also corrects its successor.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.operators import universe as uni
from marketspark.sources import payloads as pl, store
from marketspark.session import materialize
from marketspark.sources.bars import first_loaded, with_bar_returns

KEY = ["symbol", "timeframe", "timestamp"]
RAW_COLUMNS = [*KEY, "open", "high", "low", "close", "volume", "source", "fetched_at", "payload_id", "period"]
CANONICAL = ["symbol", "timeframe", "timestamp", "open", "high", "low", "close", "volume", "vwap", "returns",
             "log_returns", "data_source", "asset_class", "index_membership"]


def candidates(payloads: DataFrame) -> DataFrame:
    bars = pl.decoded_bars(payloads)
    price_ok = F.lit(True)
    for c in ("open", "high", "low", "close"):
        price_ok = price_ok & F.col(c).isNotNull() & ~F.isnan(c)
    reason = (F.when(~price_ok, "missing_or_non_numeric_price").when(F.col("symbol").isNull(), "missing_symbol")
              .when(F.col("timeframe").isNull(), "unknown_timeframe")
              .when(F.col("timestamp").isNull(), "unparsable_time"))
    return bars.withColumn("reason", reason)


def winners(bars: DataFrame) -> DataFrame:
    w = first_loaded(bars, KEY, ["open", "high", "low", "close", "volume", "source"],
                     order=("fetched_at", "payload_id"))
    return w.withColumn("period", store.period_of("timeframe", "timestamp")).select(*RAW_COLUMNS)


RAW_SCHEMA = ("symbol string, open double, high double, low double, close double, volume bigint, source string, "
              "fetched_at timestamp, payload_id bigint, timestamp timestamp, timeframe string, period string")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def ensure_raw_table(spark: SparkSession, path: str) -> None:
    """Create the (empty) raw bar table on first use."""
    try:
        read_raw(spark, path).limit(1).collect()
    except AnalysisException:
        (spark.createDataFrame([], RAW_SCHEMA).select(*RAW_COLUMNS).write.partitionBy("timeframe", "period")
         .parquet(path))


def make_ingest_writer(out_dir: str):
    raw_path = f"{out_dir}/raw_bars"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        bad_payloads = pl.payload_rejections(batch).withColumn("batch_id", F.lit(batch_id))
        bad_payloads.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(f"{out_dir}/quarantine/payloads")
        cand = candidates(batch)
        bad = cand.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(f"{out_dir}/quarantine/bars")
        new = winners(cand.where(F.col("reason").isNull())).persist()
        parts = store.touched_partitions(new)
        if parts:
            stored = read_raw(spark, raw_path)
            cond = store.partition_filter(parts, ("timeframe", "period"))
            merged = winners(stored.where(cond).select(*RAW_COLUMNS).unionByName(new.select(*RAW_COLUMNS)))
            merged = materialize(merged)
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("timeframe", "period").parquet(raw_path))
        new.unpersist()
        batch.unpersist()

    return write


def start_bar_stream(spark: SparkSession, payloads_path: str, out_dir: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    ensure_raw_table(spark, f"{out_dir}/raw_bars")
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(payloads_path)
    writer = stream.writeStream.foreachBatch(make_ingest_writer(out_dir)).option(
        "checkpointLocation", f"{out_dir}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def bar_table(spark: SparkSession, out_dir: str, universe: DataFrame) -> DataFrame:
    """The canonical bar table over everything merged so far, returns along each complete series."""
    raw = read_raw(spark, f"{out_dir}/raw_bars")
    u = uni.clean_universe(universe).select("symbol", F.col("asset_class").alias("_ac"),
                                            F.col("index_membership").alias("_im"))
    d = raw.join(u, "symbol", "left").select(
        *KEY, "open", "high", "low", "close", "volume",
        ((F.col("high") + F.col("low") + F.col("close")) / 3).alias("vwap"), F.col("source").alias("data_source"),
        F.coalesce("_ac", F.lit("N/A")).alias("asset_class"), F.coalesce("_im", F.lit("N/A")).alias("index_membership"))
    return with_bar_returns(d).select(*CANONICAL)

