"""Structured Streaming jobs that incrementally maintain persisted tables.

Rows can arrive weeks late and must still be processed, so there are no watermarks: the RocksDB state store
retains every key. Results are independent of arrival order, micro-batch boundaries and redelivery.
"""
