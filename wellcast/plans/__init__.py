"""Batch jobs over the pump tables.

Every job takes a session and the folder of input tables and returns a DataFrame. Jobs that store
something also take ``output_dir``; without it they use a new folder in the cluster's shared one.
A ``.sql`` file beside a job states the same result for DuckDB, and the tests compare the two.
"""
