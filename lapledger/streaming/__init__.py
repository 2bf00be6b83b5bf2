"""Structured Streaming jobs that incrementally update tables as feed data arrives.

They apply the same operators as the batch jobs. Timing data can arrive weeks late and must not be
dropped, so there are no watermarks. Aggregations keep a small state row per key in RocksDB. Jobs
that need full row history are stateless and join each micro-batch against their stored rows.
"""
