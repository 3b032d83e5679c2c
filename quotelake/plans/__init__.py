"""Predefined queries over a lake export. Each takes ``(spark, export_dir)`` and returns a DataFrame.

Reports read the export's tables directly. Queries that run a job restore the required layers into a
new lake in the shared scratch directory, run the job there and return its stored output.

Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL, and the tests compare their results.
"""
