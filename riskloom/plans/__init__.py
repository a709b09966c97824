"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Jobs that depend on a date, the rules or a model take ``settings``.
"""
