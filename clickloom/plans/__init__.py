"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write files also take an output directory. Where a result can be expressed in SQL,
``sql/`` contains a single-node reference query that the tests compare the job against.
"""
