"""quantfold: Spark-native operators for market, portfolio, credit, fraud and news analytics.

Every operator is a plain function from DataFrames to a DataFrame, so it composes with
``df.transform`` and runs wherever the session runs. ``quantfold.plans`` holds the
ready-made jobs that read a folder of Parquet tables and return one result each.
"""

__version__ = "0.1.0"
