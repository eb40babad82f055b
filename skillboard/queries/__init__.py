"""Built-in queries over a directory containing the four input tables.

Every public function in the modules of this package takes `(spark, data_dir)` and returns a
DataFrame. `sql/` contains DuckDB SQL reference implementations for most of them.
"""
