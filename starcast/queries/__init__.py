"""All jobs, each exposed as a function of (spark, data_dir) over the tables in `sources.tables`.

Queries write their tables, models and documents to a new directory under spark.checkpoint.dir. Each
`*_sql` module is a brute-force DuckDB SQL reference implementation of its sibling module, used by the tests.
"""
