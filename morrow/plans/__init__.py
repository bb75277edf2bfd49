"""Batch jobs. Each takes a Spark session and the landing zone directory, and returns its main result.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Their tables can be read with ``morrow.sources.tables.load_table``.
"""
