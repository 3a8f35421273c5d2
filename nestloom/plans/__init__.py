"""The jobs and queries of the credit data set, built from the operators.

Every query is a function ``(spark, data_dir) -> DataFrame`` over the tables
stored in ``data_dir``; jobs that write take their output folders as
arguments.
"""
