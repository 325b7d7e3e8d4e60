"""Structured Streaming jobs over the landing directory; see `flagfall.sources.landing.Landing.stream_trips`.

Each job is a class that takes a directory for its tables and checkpoint. ``start`` takes the stream
of raw rows, and restarting with the same directory resumes from the checkpoint.

No job sets a watermark. Duplicates and reversals arrive months late, and one meter with its clock set
to next year would advance the watermark past every correctly dated trip. Since state never expires,
Spark's state store holds only daily or hourly aggregates. State that grows with the number of trips is
kept in Parquet tables partitioned by pickup date, and each batch reads only the affected partitions.
"""
