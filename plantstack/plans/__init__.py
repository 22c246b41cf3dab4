"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with equivalent DuckDB queries, and the tests compare their results.
"""
