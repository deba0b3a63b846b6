"""Predefined queries. Each takes `(spark, data_dir)`, reads input tables from `data_dir` and returns a DataFrame.

Queries that write data use a temporary warehouse; call the jobs in `offerlake.plans` to persist the results.
The `sql` directory holds reference queries in DuckDB SQL, used to verify the results independently.
"""
