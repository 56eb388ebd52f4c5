"""Batch jobs that build and maintain the warehouse.

Jobs that take `(spark, data_dir)` read their input tables from `data_dir` and return a DataFrame. Any
output is written under `output_dir`, which defaults to a new folder in the shared workspace.
"""
