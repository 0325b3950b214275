"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its main result. Jobs that
write tables also take ``out_dir`` and overwrite their own tables there on a rerun. If ``out_dir``
is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
