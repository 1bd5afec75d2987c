"""Predefined jobs. Each takes a SparkSession and a data directory (see `sources.extracts`) and returns a DataFrame.

Jobs that write output create a new warehouse in the cluster's shared directory, so they never modify their input. To
load a persistent warehouse, call the same `churnhouse.warehouse` functions on it.

Each module has a companion `<module>_sql` with independent DuckDB SQL reference implementations, used by the tests.
"""
