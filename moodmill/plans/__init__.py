"""The study's jobs and reports.

Functions that take ``(spark, data_dir)`` read the tables in ``data_dir`` and return a DataFrame.
Jobs that publish tables also take an ``output_dir``.
"""
