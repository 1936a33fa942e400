"""Batch jobs. Each takes a SparkSession and a source directory of tables, and returns its main result as a DataFrame.

Jobs that write tables or reports also accept an output directory. Without one they write to scratch space, which is
kept until the application exits. Each ``NAME_sql`` module is a DuckDB SQL reference implementation of the jobs in
``NAME``; the tests compare job output against it.
"""
