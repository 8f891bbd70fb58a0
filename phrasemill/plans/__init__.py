"""Predefined queries that each take a SparkSession and a data folder and return a DataFrame.

The folder holds the tables that ``sources.tables.DataFolder`` describes. A query that writes
tables puts them in a new folder under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with brute-force reference queries in DuckDB SQL.
The tests compare the Spark results against these.
"""
