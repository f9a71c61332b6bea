"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive days late and must still be processed, which rules out watermarks, and a state
store without a watermark grows unbounded. These jobs therefore keep their state in date-partitioned
warehouse tables: each micro-batch reads and rewrites only the affected partitions.
Results are independent of arrival order, batching and restarts.
"""
