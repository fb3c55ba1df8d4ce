"""Predefined queries over a directory of Parquet tables, each a function of `(spark, tables)`.

They run the library's jobs on the flow and census datasets with standard settings. Job output is written to a
new directory under the session's `spark.checkpoint.dir`; call the job directly to choose the output path.
Each module's `_sql` counterpart independently reimplements the exact queries in DuckDB SQL, as a test reference.
"""
