"""Predefined queries: each takes a session and a Parquet table directory and returns a DataFrame.

They bind operators and jobs to the tables. Queries that write files use a new directory under
``spark.checkpoint.dir``; call the job directly to choose the output path. Each module has a
``_sql`` counterpart with equivalent DuckDB SQL, written independently as a reference for the tests.
"""
