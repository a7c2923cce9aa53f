"""searchlake: turn raw property-search logs into analysis-ready Parquet with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers (``sources``, ``sinks``), the load jobs and
reports built from them (``plans``) and continuous versions of the load
(``streaming``). Every operator is plain PySpark: callers pass the session,
the input DataFrames and all paths.
"""

__version__ = "0.1.0"
