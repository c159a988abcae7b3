"""Predefined queries over a directory of Parquet tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. A plan that runs a
file-based or streaming job returns the job's output. Output files are retained if the session sets
``spark.gramloom.outputDir``; otherwise they last only for the run. The ``*_SQL`` constant next to
a plan is the equivalent DuckDB query, and the tests compare their results.
"""
