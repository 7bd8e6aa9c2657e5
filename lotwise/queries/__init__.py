"""Predefined queries. Each takes ``(spark, folder)``, reads the tables in that folder and returns a DataFrame.

The input folder is never written to. A query that changes auction state runs its job against a new
store in the shared scratch folder, which makes it a dry run of that job.

Each ``*_sql`` module holds DuckDB SQL equivalents of the matching module's queries, for cross-checking results.
"""
