"""Predefined jobs, each a function that takes `(spark, data)` and returns a DataFrame.

`data` is the directory containing the shop's tables, or a `Shop` that also specifies the target lake. Each `_sql`
module holds the DuckDB SQL reference queries that the tests use to verify the corresponding module's results.
"""
