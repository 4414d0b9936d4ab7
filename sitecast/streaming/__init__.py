"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive weeks late and none may be dropped, so no watermark can be used to evict state from a state store.
State is instead kept in the output tables, which are partitioned by date. Each micro-batch is aggregated
independently and merged into the few partitions it affects, so its cost does not grow with table history.
"""
