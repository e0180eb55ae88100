"""kestrel: DataFrame-first analytics for call records, friend graphs, daily prices and
naive Bayes classification, built on Spark SQL and Spark ML.

Every operator takes and returns DataFrames; the whole jobs in ``kestrel.plans`` read
Parquet tables from a folder, write their side tables under the session's shared
checkpoint folder and return their main result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
