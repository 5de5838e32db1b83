"""Predefined queries over a Parquet export, each a function of ``(spark, data_dir)``.

Reports read the export in place. Jobs that write data run in a sandbox restored from the export and return their
output. Each module has a matching ``*_sql.py`` with the equivalent DuckDB SQL, which the tests use as a reference.
"""
