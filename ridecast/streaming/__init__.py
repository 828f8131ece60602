"""Structured Streaming versions of the loads and summaries.

Trips can arrive weeks late and must not be dropped, which rules out watermarks. Without a watermark,
Spark's aggregation state would grow without bound. These streams are therefore stateless: each micro-batch
is merged into the affected partitions of the target table exactly once.
"""
