"""Jobs: each reads the raw tables below a folder and returns one result.

Every job is a function ``job(spark, tables_dir) -> DataFrame`` composed from
the operators.  Where DuckDB SQL can state the result, a constant ending in
``_SQL`` sits beside the job; it reads the raw tables as views named after
them and serves as an independent check in the tests.
"""
