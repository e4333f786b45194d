"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (`bars`, `payloads`, `messages`, ...) from a folder of Parquet files.

    All landed times are UTC, and dates, months and minutes are cut in UTC, so the
    session time zone is pinned to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
