"""ledgerframe: rule-based maintenance of account-style tables on Spark.

Every operator is a function from DataFrames to a DataFrame. Jobs in
``ledgerframe.plans`` bind operators to a folder of Parquet tables, and
``ledgerframe.streaming`` runs the stateful jobs as Structured Streaming
queries that resume from their checkpoints.
"""

__version__ = "0.1.0"
