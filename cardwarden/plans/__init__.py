"""Predefined jobs over a folder of Parquet tables; each is a function of ``(spark, folder)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL queries, which the tests
use as the reference for job output.
"""
