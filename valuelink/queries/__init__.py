"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and never modify the inputs;
call the jobs directly to choose the output location. Each module has a matching ``_sql`` module that implements the
same queries independently in DuckDB SQL, using the default settings; the tests compare the two.
"""
