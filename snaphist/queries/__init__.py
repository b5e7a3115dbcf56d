"""Predefined queries over the company registry. Each takes a SparkSession and the input table folder.

An `Inputs` instance can be passed instead of the folder; use `Warehouse.overlay` to query a warehouse's history.
Queries that write data also take an `output` location, which defaults to a new scratch folder.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL that the tests use as a reference.
"""
