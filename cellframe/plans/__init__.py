"""Job definitions. Each job takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that accept ``output_dir`` also write tables there before returning. If it is omitted, the
tables are written to a new directory under ``spark.checkpoint.dir``.
"""
