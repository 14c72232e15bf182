"""Named queries. Each takes a SparkSession and a directory of raw tables and returns a DataFrame.

Queries that run a job write its output to a new directory in the shared scratch space and return
the stored result. To persist the output in your own data lake, call the job directly.
"""
