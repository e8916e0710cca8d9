"""End-to-end batch jobs over the source tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take
``store_dir``, the directory for their stages and outputs; it defaults to a temporary directory that
lasts as long as the Spark application. Each ``*_sql`` module is a DuckDB SQL reference implementation
of the corresponding job module, and the tests validate the jobs against it.
"""
