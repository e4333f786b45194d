"""Result tables to which repeated runs of a job append, all tables of a run at once.

Each attempt writes its rows to a folder of its own in every table and ends with one record in `runs`.
Readers see recorded attempts only, so a run that fails halfway shows nowhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS = "run string, attempt string"


def recorded_runs(spark: SparkSession, folder: str) -> dict[str, str]:
    """The attempt that counts for each run; one row per run is read."""
    # Two attempts at one run can both be recorded if they ran side by side. One of them counts.
    runs = spark.read.schema(RUNS).parquet(f"{folder}/runs")
    return {r.run: r.attempt for r in runs.groupBy("run").agg(F.min("attempt").alias("attempt")).collect()}


def append_run(spark: SparkSession, folder: str, tables: dict[str, DataFrame], run: str | None = None) -> None:
    """Append rows to every table below `folder`, or to none. A named run that is recorded is not written again."""
    spark.createDataFrame([], RUNS).write.mode("ignore").parquet(f"{folder}/runs")
    attempt = uuid.uuid4().hex
    if run is not None and run in recorded_runs(spark, folder):
        return
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{table}/{attempt}")
    spark.createDataFrame([(run or attempt, attempt)], RUNS).coalesce(1).write.mode("append").parquet(f"{folder}/runs")


def read_results(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows of all recorded runs in one table. At least one run must have been recorded."""
    return spark.read.parquet(*[f"{folder}/{table}/{attempt}" for attempt in sorted(recorded_runs(spark, folder).values())])
