"""Batch job orchestration: quality gates, publishing, logging and metrics around the transformation."""
