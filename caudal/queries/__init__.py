"""Built-in queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir` and never modify the
input dataset. Most have a DuckDB SQL equivalent in the `sql` directory.
"""
