"""quarry: reporting, cleaning, profiling, feature and model jobs on Spark.

Every operator takes DataFrames and column names and returns a DataFrame,
a Column or a fitted model.  The jobs in ``quarry.plans`` compose them into
the end-to-end reports and model runs; ``quarry.streaming`` holds their
incremental variants.
"""

__all__ = ["context", "functions", "operators", "plans", "sources", "streaming"]
