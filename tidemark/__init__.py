"""tidemark: market time-series analytics on Spark.

Turns raw trade prints and candles for any number of instruments into dollar
bars, technical indicators, barrier labels with overlap-aware weights, model
signals and strategy performance tables.  Every operator takes and returns a
Spark DataFrame; ordered per-instrument work runs on fixed-size row chunks so
that one very active instrument is spread over many tasks.
"""

__all__ = ["session"]
