"""Structured Streaming jobs that update tables incrementally as new files arrive.

None of them uses a watermark, because corrections arrive months late and must still be processed.
Spark's state stores would grow without bound, so each stream persists its state in tables instead,
and each micro-batch rewrites only the affected partitions.
"""
