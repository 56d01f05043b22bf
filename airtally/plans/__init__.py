"""Built-in jobs over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Input tables are never modified. Jobs that persist data write to a new lake in the session's shared directory.
"""
