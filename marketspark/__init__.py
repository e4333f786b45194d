"""marketspark: market-data ETL, analytics and order-book jobs on Apache Spark.

The library turns landed vendor payloads, bar files and exchange feeds into
clean OHLCV tables, risk and pair analytics, data-quality reports and live
order-book quotes. Every job is a DataFrame plan: operators take and return
DataFrames, and the `plans` package wires them to tables on disk.
"""

__all__ = ["session"]
