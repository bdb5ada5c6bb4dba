"""Data sinks. All output is written to a hidden staging path and committed with a single rename."""
