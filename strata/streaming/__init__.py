"""Checkpointed Structured Streaming jobs over streams of deliveries.

A delivery stream reads a folder of Parquet files, each with the rows of one or more deliveries
(source files), taken in arrival order. Jobs give the same result whatever number of deliveries a
micro-batch holds: type 1 merges rank rows by their stored arrival columns, deduplication looks
up keys among the rows it has passed, and the watermarked count computes each delivery's watermark
from the deliveries before it.
"""
