"""Scalar expressions.

Each function takes and returns Spark SQL expression strings, so expressions can be composed and
passed to Catalyst in one call. `to_named_columns` converts them to columns for `select` and `agg`.
"""
