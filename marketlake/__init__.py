"""marketlake: market-data feed processing and portfolio risk on Spark.

The package turns landed feed frames and keyed record topics into flat and
typed tables, keeps running and windowed counts over streams, and computes
returns, Value at Risk and related risk figures for many portfolios at once.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
