"""Structured Streaming jobs over the sales feed.

Sales can arrive days late and be corrected at any time. The jobs therefore avoid watermarks, which
would drop late data, and Spark's state store, which grows unbounded without a watermark. State is
kept in Parquet tables partitioned by day or ID, and each micro-batch reads and rewrites only the
affected partitions. Each table, or group of tables updated together, commits the batch ID with its
rows, so replaying a batch after a restart is idempotent.

Each job provides a `*_writer`, which can be started with any trigger, and a function taking
`(spark, data_dir, output_dir)`, which processes all available input and returns the stored result.
Calling that function again with the same `output_dir` resumes from the checkpoint.
"""
